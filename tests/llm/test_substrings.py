import itertools
import os
import random
from functools import partial

import numpy as np
import pytest

from spokehouse.llm import substrings
from spokehouse.llm.exchange import Exchange
from spokehouse.llm.substrings import remove_repeated_passages
from spokehouse.llm.suffixes import longest_previous_factors, sort_suffixes
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table


def brute_force_substring_dedup(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = [True] * length
        runs = itertools.groupby(range(len(data)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, kept_bytes, kept_bytes.decode(errors="ignore"), [
            (run[0], run[-1] + 1) for run in removed_runs
        ]


def assert_equals_brute_force(spark, rows, length, **options):
    result = remove_repeated_passages(table(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, bytes(r.kept_bytes), r.text, list(map(tuple, r.removed)))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, length), key=repr
    )


@pytest.mark.parametrize(
    "length, bucket_bytes", [(50, 8 << 20), (50, 4000), (9, 20_000)]
)
def test_result_matches_brute_force(spark, monkeypatch, length, bucket_bytes):
    monkeypatch.setattr(substrings, "Exchange", partial(Exchange, fan_out=16))
    rng = random.Random(length)
    original = generate_text(rng, 80)
    passage = generate_text(rng, 12)
    long_text = generate_text(rng, 12_000)
    texts = [*EDGE_CASE_TEXTS, long_text, apply_random_edits(rng, long_text, 300)]
    texts += ["ab" * 400, "ba" * 90, "é" * 70, "x" + "é" * 40, "\0" * 99, "\0" * 80]
    texts += [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 6)}{rng.choice('éèĩ')}{passage}{rng.choice('éè')}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 5)} a phrase shorter than a passage {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    rows = [(doc_id - 20, text) for doc_id, text in enumerate(texts)]
    rows += [rows[50], (60, original), (2**40, original), (None, original)]
    assert_equals_brute_force(spark, rows, length, bucket_bytes=bucket_bytes)


def test_match_requires_min_bytes_within_one_earlier_document(spark):
    rows = [
        (1, "abcde abcde"),
        (2, "xyz"),
        (3, "uvw"),
        (4, "abcd xyzuv"),
        (5, "-abcde-"),
    ]
    result = remove_repeated_passages(table(spark, rows), min_bytes=5)
    assert sorted(map(tuple, result["doc_id", "text"].collect())) == [
        *rows[:4],
        (5, "--"),
    ]


def test_periodic_text_fragments_are_deduplicated_before_sorting(monkeypatch):
    suffix_counts = []

    def spy_sort_suffixes(data, starts, depth):
        suffix_counts.append(len(starts))
        return sort_suffixes(data, starts, depth)

    monkeypatch.setattr(substrings, "sort_suffixes", spy_sort_suffixes)
    fragments = np.zeros(2000, substrings._fragment_type(50))
    fragments["doc_id"], fragments["count"], fragments["bytes"][:, :59] = (
        [7, 3] * 1000,
        10,
        97,
    )
    matches = zip(*map(np.concatenate, zip(*substrings._iter_matches(fragments, 50))))
    assert sorted(matches) == [
        (fragment_index, 0, 59) for fragment_index in range(0, 2000, 2)
    ]
    assert suffix_counts == [20]


def test_longest_previous_factors_match_brute_force():
    text = bytes(random.Random(1).choices(b"\0a\xff", k=300))
    depth = 12
    starts = np.arange(len(text) - depth + 1)
    order, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in starts]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert longest_previous_factors(order, lcp).tolist() == [
        max(
            (len(os.path.commonprefix([prefixes[i], p])) for p in prefixes[:i]),
            default=0,
        )
        for i in order
    ]


def test_start_offsets_are_unique_for_duplicate_rows(spark, monkeypatch):
    captured_rows = []
    starts_by_document = substrings._starts_by_document

    def spy_starts_by_document(*args):
        captured_rows.extend(starts_by_document(*args).collect())
        return starts_by_document(*args)

    monkeypatch.setattr(substrings, "_starts_by_document", spy_starts_by_document)
    text = generate_text(random.Random(5), 40)
    docs = table(
        spark, [(1, text), *[(2, text)] * 400, *[(2, f"{text}!")] * 3]
    ).repartition(5)
    cleaned_df = remove_repeated_passages(docs, bucket_bytes=20_000).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (1, text),
        *[(2, "")] * 400,
        *[(2, "!")] * 3,
    ]
    assert captured_rows and all(
        len(row.starts) == len(set(row.starts)) for row in captured_rows
    )


def test_multi_hop_exchange_detects_later_copy_of_row_in_two_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "Exchange", partial(Exchange, fan_out=2))
    rng = random.Random(6)
    originals = [(2 * n, generate_text(rng, 12)) for n in range(40)]
    copies = [(doc_id + 1, text) for doc_id, text in originals]
    partitions = spark.sparkContext.parallelize([originals, originals + copies], 2)
    docs = spark.createDataFrame(partitions.flatMap(list), "doc_id bigint, text string")
    cleaned_df = remove_repeated_passages(docs, bucket_bytes=3000).select(
        "doc_id", "text"
    )
    expected = originals * 2 + [(doc_id, "") for doc_id, _ in copies]
    assert sorted(map(tuple, cleaned_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    "counts, total", [([1, 1], 1), ([1, 2], 2), ([2, 1], 2), ([3, 0, 2], 4)]
)
def test_combining_occurrences_with_same_doc_id_preserves_other_document_counts(
    counts, total
):
    occurrences = np.zeros(len(counts), substrings._SIGHTING)
    occurrences["doc_id"], occurrences["documents"] = 5, counts
    combined, _ = substrings._combine_anchor_occurrences(
        occurrences, np.zeros(len(counts), np.int64)
    )
    assert combined["documents"].sum() == total
