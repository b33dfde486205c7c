"""Verification of near-duplicate candidates against their full shingle sets.

Candidate pairs are never materialized. Documents are partitioned into tiles of bounded size. Each
tile compares all of its documents and emits one edge per document.

1. Each candidate (a ``follower``) is assigned a representative (its ``leader``): the best-connected
   document that it shares a cell with. Each representative is compared with its group, tile by
   tile. This splits the group into two subgroups (identified by ``side``): members connected to the
   representative (``tied``) and unmatched members.
2. Subgroups that share a cell are compared, unless step 1 already resolved them. A document is
   pruned if it has too many exclusive shingles to reach the threshold with any of their members.

A large cluster of duplicates therefore takes linear time, except for members that are neither
matched nor pruned. Those are compared with the whole cluster, since any member could be their only
match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import label_connected_components, map_chunks
from spokehouse.llm.bloom import BloomFilter
from spokehouse.llm.exchange import BLOCK_SCHEMA, Exchange
from spokehouse.llm.shingles import Similarity
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

# Overhead added to each text's size, so a tile's byte limit also bounds its document count.
_BYTES_PER_DOCUMENT = 2048
_BUCKET_BYTES = 8 << 20
# Keeps the pruning bound conservative under floating-point error.
_SLACK = 1 - 1e-6
# A shingle, the key of one text that contains it, and whether it is known to occur in others.
_HOLDING = np.dtype([("shingle", "<u8"), ("key", "<i8"), ("is_shared", "?")])
# Columns that a tile returns for each candidate. The key distinguishes texts with the same id.
_FOLLOWER = ["id", "key", "leader", "weight"]


def verify_candidate_cells(
    cells: DataFrame, texts: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all that exact comparison within ``cells`` would."""
    leaders = materialize(_choose_representatives(cells), "leaders")
    prefilter = BloomFilter.build(leaders, F.xxhash64("id")).might_contain(
        F.xxhash64("id")
    )
    metadata = {
        "key": F.xxhash64("id", "text"),
        "weight": F.octet_length("text").cast("long") + _BYTES_PER_DOCUMENT,
    }
    followers = (
        texts.dropna()
        .where(prefilter)
        .join(leaders, "id")
        .distinct()
        .withColumns(metadata)
    )
    followers = materialize(followers, "followers")
    n_partitions = F.ceil(F.sum("weight") / tile_bytes).alias("parts")

    groups = materialize(followers.groupBy("leader").agg(n_partitions), "groups")
    follower_rows = leaders.join(groups, "leader").select(
        "leader", _hash_partition_id().alias("part"), "id"
    )
    leader_rows = groups.select(
        "leader", F.explode(_all_partition_ids("parts")), F.col("leader").alias("id")
    )
    tiles = follower_rows.union(leader_rows).select(
        F.xxhash64("leader", "part").alias("tile"), "id"
    )
    first_pass = materialize(_confirm_tiles(tiles, followers, similarity), "links")

    is_matched = F.bool_or(F.col("root") == F.col("leader")).alias("tied")
    subgroups = (
        first_pass.groupBy(*_FOLLOWER, "n_shingles")
        .agg(is_matched)
        .join(groups, "leader")
    )
    subgroups = materialize(
        subgroups.withColumn("side", F.xxhash64("leader", "tied")), "sides"
    )
    group_pairs = materialize(_candidate_group_pairs(cells, subgroups), "meetings")
    eligible = materialize(
        _filter_by_min_overlap(subgroups, group_pairs, followers, similarity), "hopeful"
    )
    second_pass = _confirm_tiles(
        _assign_comparison_tiles(eligible, group_pairs, n_partitions),
        followers,
        similarity,
    )
    return first_pass.union(second_pass).select(
        F.col("root").alias("a"), F.col("id").alias("b")
    )


def _choose_representatives(cells: DataFrame) -> DataFrame:
    """Assign each candidate its neighbor that is in the most cells, which is often the original."""
    scores = cells.groupBy("id").agg(
        F.struct(F.count("*").alias("cells"), "id").alias("best")
    )
    best_per_cell = (
        cells.join(scores, "id").groupBy("cell").agg(F.max("best").alias("best"))
    )
    leader_candidates = salted_join(cells, best_per_cell, ["cell"], ["id"])
    return leader_candidates.groupBy("id").agg(F.max("best")["id"].alias("leader"))


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("id"), F.col("parts"))


def _all_partition_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _confirm_tiles(
    seats: DataFrame, followers: DataFrame, similarity: Similarity
) -> DataFrame:
    """Label each ``(tile, id)`` in ``seats`` with its component's ``root``, a leader if possible."""

    def verify_tile(members: pa.Table) -> pa.Table:
        is_leader = pc.is_in(members["id"], members["leader"]).to_numpy()
        members = members.take(np.lexsort((members["key"].to_numpy(), ~is_leader)))
        shingles = similarity.sets(members["text"].combine_chunks())
        src, dst = similarity.links(shingles)
        non_empty = shingles.lengths()[src] > 0
        root = members["id"].take(
            label_connected_components(len(members), src[non_empty], dst[non_empty])
        )
        result = members.select(_FOLLOWER).append_column(
            "n_shingles", pa.array(shingles.lengths())
        )
        return result.append_column("root", root)

    schema = ", ".join(f"{name} bigint" for name in [*_FOLLOWER, "n_shingles", "root"])
    return (
        seats.distinct()
        .join(followers, "id")
        .groupBy("tile")
        .applyInArrow(verify_tile, schema)
    )


def _candidate_group_pairs(cells: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Return subgroup pairs ``(side, other)`` that share a cell and are not yet fully compared."""
    left = (
        cells.join(subgroups, "id")
        .select("cell", "side", "leader", "tied", "parts")
        .distinct()
    )
    right = left.drop("parts").toDF("cell", "other", "other_leader", "other_tied")
    cross_group = F.col("leader") != F.col("other_leader")
    unresolved = (F.col("parts") > 1) & ~(F.col("tied") & F.col("other_tied"))
    return (
        left.join(right, "cell")
        .where(cross_group | unresolved)
        .select("side", "other")
        .distinct()
    )


def _filter_by_min_overlap(
    subgroups: DataFrame,
    group_pairs: DataFrame,
    followers: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Keep members of paired subgroups that share enough shingles for their smallest candidate."""
    paired = subgroups.join(group_pairs, "side", "semi")
    n_buckets = (paired.agg(F.sum("weight")).first()[0] or 0) // _BUCKET_BYTES + 1
    exclusive_counts = _count_exclusive_shingles(
        followers.join(paired, "id", "semi"), similarity, n_buckets
    )
    size = F.col("n_shingles")
    threshold = similarity.threshold * _SLACK
    n_shared = size - F.coalesce("own", F.lit(0))
    members = paired.join(exclusive_counts, "key", "left").where(
        n_shared >= threshold * size
    )
    members = materialize(members, "members")

    min_sizes = members.groupBy(F.col("side").alias("other")).agg(
        F.min(size).alias("partner")
    )
    candidate_sizes = group_pairs.join(min_sizes, "other").groupBy("side")
    candidate_sizes = candidate_sizes.agg(F.min("partner").alias("partner"))
    has_min_overlap = n_shared * (1 + threshold) >= threshold * (
        size + F.col("partner")
    )
    eligible = salted_join(members, candidate_sizes, ["side"], ["id"]).where(
        has_min_overlap
    )
    return eligible.select("side", "id", "weight")


def _count_exclusive_shingles(
    followers: DataFrame, similarity: Similarity, n_buckets: int
) -> DataFrame:
    """Count, for each ``key``, the shingles that occur in that text and in no other."""
    exchange = Exchange(_HOLDING, n_buckets, _deduplicate_shingles)

    def emit_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles = similarity.sets(chunk["text"])
        records = np.zeros(len(shingles.values), _HOLDING)
        records["shingle"] = shingles.values
        records["key"] = chunk["key"].to_numpy()[shingles.row_numbers()]
        return exchange.pack(records, shingles.values)

    def count_exclusive(holdings: np.ndarray) -> pa.Table:
        holdings, _ = _deduplicate_shingles(holdings, np.zeros(len(holdings)))
        keys, counts = np.unique(
            holdings["key"][~holdings["is_shared"]], return_counts=True
        )
        return pa.table({"key": keys, "own": counts})

    blocks = map_chunks(
        followers.sortWithinPartitions("key"), emit_shingles, BLOCK_SCHEMA
    )
    partial_counts = exchange.apply(blocks, count_exclusive, "key bigint, own bigint")
    return partial_counts.groupBy("key").agg(F.sum("own").alias("own"))


def _deduplicate_shingles(
    holdings: np.ndarray, ways: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, first_idx, counts = np.unique(
        holdings["shingle"], return_index=True, return_counts=True
    )
    distinct = holdings[first_idx]
    distinct["is_shared"] |= counts > 1
    return distinct, ways[first_idx]


def _assign_comparison_tiles(
    members: DataFrame, group_pairs: DataFrame, n_partitions: Column
) -> DataFrame:
    """Return ``(tile, id)`` rows, with one tile per pair of partitions of two paired subgroups."""
    sizes = members.groupBy("side").agg(n_partitions)
    pair_sizes = group_pairs.join(sizes, "side").join(
        sizes.toDF("other", "other_parts"), "other"
    )
    assignments = salted_join(members, pair_sizes, ["side"], ["id"])
    assignments = assignments.withColumn(
        "other_part", F.explode(_all_partition_ids("other_parts"))
    )
    blocks = F.array(
        F.xxhash64("side", _hash_partition_id()), F.xxhash64("other", "other_part")
    )
    return assignments.select(F.xxhash64(F.sort_array(blocks)).alias("tile"), "id")
