import math
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm import sharding
from tests.llm.corpus import table


def places(sharded_df):
    return sorted((row.shard, row.slot, row.doc_id) for row in sharded_df.collect())


@pytest.mark.parametrize("count", [1, 5, 1003])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, count):
    assignments = places(
        sharding.shuffle_into_shards(table(spark, [(i, "same") for i in range(count)]))
    )
    assert [row[:2] for row in assignments] == sorted(
        (i % 8, i // 8) for i in range(count)
    )
    assert sorted(row[2] for row in assignments) == list(range(count))


def test_shuffle_depends_only_on_rows_and_seed(spark):
    docs = table(spark, [(i, None) for i in range(400)])
    baseline = places(sharding.shuffle_into_shards(docs))
    assert places(sharding.shuffle_into_shards(docs.repartition(7))) == baseline
    assert (
        len(set(places(sharding.shuffle_into_shards(docs, seed=1))) & set(baseline)) < 8
    )
    shard, slot, doc_id = np.array(baseline).T
    assert (
        max(abs(np.corrcoef(doc_id, column)[0, 1]) for column in (shard, slot)) < 0.16
    )


def test_duplicate_rows_are_spread_across_shards(spark):
    assignments = places(
        sharding.shuffle_into_shards(table(spark, [(i, "x") for i in range(800)] * 2))
    )
    same_shard_pairs = 1600 - len({(shard, doc_id) for shard, _, doc_id in assignments})
    assert same_shard_pairs == pytest.approx(100, abs=35)


def test_heavily_duplicated_rows_do_not_cause_partition_skew(spark, monkeypatch):
    communication_row = sharding.communication_row

    def fail_on_skew(partition_sizes, *args):
        if partition_sizes.max() > 8 * partition_sizes.mean():
            raise ValueError(f"one partition holds {partition_sizes.max()} rows")
        return communication_row(partition_sizes, *args)

    monkeypatch.setattr(sharding, "communication_row", fail_on_skew)
    rows = [(i, "x") for i in range(1000)] + [(-1, "hot")] * 1001 + [(None, None)] * 999
    docs = table(spark, rows)
    assignments = places(sharding.shuffle_into_shards(docs))
    assert [row[:2] for row in assignments] == sorted(
        (i % 8, i // 8) for i in range(3000)
    )
    assert Counter(row[2] for row in assignments) == Counter(row[0] for row in rows)
    copies_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id == -1
    )
    assert list(copies_per_shard.values()) == pytest.approx([125] * 8, abs=35)
    assert places(sharding.shuffle_into_shards(docs.repartition(7))) == assignments


def test_frequent_rows_with_same_string_representation_remain_distinct(spark):
    rows = [(["a, b"],)] * 30 + [(["a", "b"],)] * 20
    sharded_df = sharding.shuffle_into_shards(
        spark.createDataFrame(rows, "tags array<string>")
    )
    assert Counter(tuple(row.tags) for row in sharded_df.collect()) == {
        ("a, b",): 30,
        ("a", "b"): 20,
    }


def test_rows_are_shuffled_only_twice(spark, capsys):
    sharding.shuffle_into_shards(table(spark, [(i, "x") for i in range(9)])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(
        table(spark, [(i, str(i)) for i in range(30)]), shards=3
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert places(spark.read.parquet(str(tmp_path / "shards"))) == places(sharded_df)


def test_independently_computed_matrix_rows_match_marginals_for_large_counts():
    partition_sizes = np.array([5, 0, 7, 2, 6]) * 10**9
    segment_sizes = np.array([10, 1, 9]) * 10**9
    matrix = np.array(
        [
            sharding.communication_row(partition_sizes, segment_sizes, row, 7)
            for row in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == partition_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == segment_sizes.tolist()


def test_counts_follow_hypergeometric_distribution():
    partition_sizes = np.array([2, 3, 4])
    segment_sizes = np.array([4, 3, 2])
    num_draws = 3000
    frequencies = Counter(
        tuple(sharding.communication_row(partition_sizes, segment_sizes, 1, seed))
        for seed in range(num_draws)
    )
    assert len(frequencies) == 9
    for counts, observed in frequencies.items():
        expected = (
            num_draws
            * math.prod(map(math.comb, segment_sizes, counts))
            / math.comb(9, 3)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_counts_are_sampled_once_per_partition_across_batches(monkeypatch):
    partition_sizes = np.array([50, 0, 70])
    segment_sizes = np.array([40, 40, 40])
    sampled_partitions = []
    communication_row = sharding.communication_row

    def spy_communication_row(partition_sizes, segment_sizes, row, seed):
        sampled_partitions.append(row)
        return communication_row(partition_sizes, segment_sizes, row, seed)

    monkeypatch.setattr(sharding, "communication_row", spy_communication_row)
    partitions = np.repeat(np.arange(3), partition_sizes)
    ranks = np.concatenate([np.arange(size) + 1 for size in partition_sizes])
    batches = zip(np.array_split(partitions, 17), np.array_split(ranks, 17))
    segments = np.concatenate(
        list(
            sharding.assign_to_segments(batches, partition_sizes, segment_sizes, seed=3)
        )
    )
    assert sampled_partitions == [0, 2]
    assert np.bincount(segments).tolist() == segment_sizes.tolist()
    assert (
        np.bincount(segments[:50]).tolist()
        == communication_row(partition_sizes, segment_sizes, 0, 3).tolist()
    )
