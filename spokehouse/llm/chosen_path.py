"""Candidate generation for a set similarity join, using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. Each set
is represented by its MinHash signature (the ``tokens`` column). Each tree node selects a few
signature positions by hashing its path and partitions its sets by their values there, so similar
sets tend to share a node. Small nodes are compared exhaustively and large ones are split again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    RaggedArray,
    expand_counts,
    label_connected_components,
    mix64,
    slices_by_weight,
    to_utf8_bytes,
)
from spokehouse.session import materialize

NUM_MINHASHES = 128
# Extending paths needs no shuffle, so node sizes are only counted once per round of several levels.
LEVELS_PER_ROUND = 4
ROUNDS = 16

_SUBTREES = 4
# At this mean similarity, splitting a node replicates its sets faster than it separates them.
_DENSE_NODE_SIMILARITY = 0.5
_ROWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class Forest:
    """A forest of ``trees`` chosen-path trees, tuned for a target ``similarity``.

    Two sets in a small node are a candidate pair if at least ``min_agreement`` MinHashes match.
    """

    trees: int
    similarity: float
    min_agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float) -> Forest:
        """Return the smallest forest that achieves ``recall`` for pairs at this ``similarity``.

        Recall is computed at maximum depth. It is higher for more similar pairs and for pairs
        that reach a small node earlier.
        """
        if not (0.5 <= similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in [0.5, 1] and recall in (0, 1)")
        n_matches = np.arange(NUM_MINHASHES + 1)
        binom_coeffs = np.array([float(math.comb(NUM_MINHASHES, k)) for k in n_matches])
        pmf = (
            binom_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (NUM_MINHASHES - n_matches)
        )
        tree = cls(
            1, similarity, int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 2))
        )
        p_survival = np.ones(NUM_MINHASHES + 1)
        for level in reversed(range(ROUNDS * LEVELS_PER_ROUND)):
            p_miss = 1 - p_survival * n_matches / NUM_MINHASHES
            int_fanout, frac_fanout = divmod(tree.fanout(level), 1)
            p_survival = 1 - p_miss**int_fanout * (
                1 - frac_fanout + frac_fanout * p_miss
            )
        pmf[: tree.min_agreement] = 0
        n_trees = next(
            n for n in count(1) if pmf @ (1 - (1 - p_survival) ** n) >= recall
        )
        return replace(tree, trees=n_trees)

    def fanout(self, level: int) -> float:
        """Return the expected number of signature positions that a node selects at ``level``.

        In the first round, a similar pair shares one child on average. Few nodes go deeper, so
        a higher fanout is affordable there: they start several new subtrees, in which even a pair
        at ``min_agreement`` shares one child on average. Recall then barely drops with depth.
        """
        if level < LEVELS_PER_ROUND:
            return 1 / self.similarity
        return (
            NUM_MINHASHES
            / self.min_agreement
            * (_SUBTREES if level == LEVELS_PER_ROUND else 1)
        )

    def branch(
        self, signatures: np.ndarray, rows: np.ndarray, nodes: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route ``signatures[rows]`` from their ``nodes`` to one child per selected position."""
        parent_idx, child_idx = expand_counts(
            (self.fanout(level) + mix64(nodes) / 2.0**64).astype(np.intp)
        )
        path_hash = mix64(nodes[parent_idx] + child_idx.astype(np.uint64) + 1)
        rows = rows[parent_idx]
        return rows, mix64(
            path_hash ^ signatures[rows, (path_hash % NUM_MINHASHES).astype(np.intp)]
        )


def compute_minhash_signatures(sets: RaggedArray) -> pa.Array:
    """Return a signature of ``NUM_MINHASHES`` 16-bit MinHash values for each set of hashes."""
    signatures = np.zeros((len(sets.lengths()), NUM_MINHASHES), np.uint16)
    non_empty = np.flatnonzero(sets.lengths())
    elements = (sets.values >> 32).astype(np.uint32)
    starts = sets.offsets[non_empty]
    for pos, multiplier in enumerate(
        mix64(np.arange(1, NUM_MINHASHES + 1)).astype(np.uint32) | 1
    ):
        signatures[non_empty, pos] = np.minimum.reduceat(elements * multiplier, starts)
    return pa.array([row.tobytes() for row in signatures], pa.binary())


def find_candidate_cells(
    sets: DataFrame, forest: Forest, max_node_size: int
) -> DataFrame:
    """Group similar ``(id, tokens)`` rows of ``sets`` into candidate cells, as ``(cell, id)``.

    A node with at most ``max_node_size`` sets produces one cell per connected component of its
    candidate pairs. A larger node is split again, unless it is dense with near-duplicates or at
    maximum depth. In that case it becomes one cell, without being collected into a single task.
    """
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(forest.trees)), lambda tree: F.xxhash64(tree)
    )
    frontier = sets.withColumn("nodes", roots)
    small_nodes = []
    dense_nodes = []
    for levels in batched(range(ROUNDS * LEVELS_PER_ROUND), LEVELS_PER_ROUND):
        paths = _expand_frontier(frontier, forest, levels)
        sizes = materialize(
            paths.groupBy("node").count().where(F.col("count") > 1), "node-sizes"
        )
        shared_nodes = materialize(paths.join(sizes, "node"), "nodes")
        small_nodes.append(shared_nodes.where(F.col("count") <= max_node_size))
        large_nodes = shared_nodes.where(F.col("count") > max_node_size)
        dense_flags = materialize(
            _detect_dense_nodes(large_nodes, sets, max_node_size), "crowds"
        )
        dense_nodes.append(
            large_nodes.join(dense_flags.where("is_crowd"), "node", "semi")
        )
        to_split = large_nodes.join(
            dense_flags.where(~F.col("is_crowd")), "node", "semi"
        )
        if dense_flags.where(~F.col("is_crowd")).isEmpty():
            break
        frontier = (
            to_split.groupBy("id")
            .agg(F.collect_set("node").alias("nodes"))
            .join(sets, "id")
        )
    else:
        dense_nodes.append(to_split)
    cells = _compare_exhaustively(reduce(DataFrame.union, small_nodes), sets, forest)
    return cells.union(
        reduce(DataFrame.union, dense_nodes).select("node", "id")
    ).distinct()


def _detect_dense_nodes(
    large_nodes: DataFrame, sets: DataFrame, sample_size: int
) -> DataFrame:
    """Flag dense nodes from about ``sample_size`` sets each. Misclassification only costs time."""

    def classify_node(members: pa.Table) -> pa.Table:
        signatures = _signature_matrix(
            members.sort_by("draw")["tokens"].combine_chunks()
        )
        is_dense = (
            np.mean(signatures == np.roll(signatures, 1, axis=0))
            >= _DENSE_NODE_SIMILARITY
        )
        return pa.table({"node": members["node"][:1], "is_crowd": [is_dense]})

    hashed = large_nodes.withColumn("draw", F.xxhash64("node", "id"))
    sample = hashed.where(F.pmod("draw", "count") < sample_size).join(sets, "id")
    return sample.groupBy("node").applyInArrow(
        classify_node, "node bigint, is_crowd boolean"
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return to_utf8_bytes(signatures).values.view(np.uint16).reshape(-1, NUM_MINHASHES)


def _expand_frontier(
    frontier: DataFrame, forest: Forest, levels: Sequence[int]
) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_counts = pc.list_value_length(batch["nodes"]).to_numpy()
            for span in slices_by_weight(node_counts, _ROWS_PER_BATCH):
                chunk = batch[span]
                signatures, (rows, _) = _signature_matrix(
                    chunk["tokens"]
                ), expand_counts(node_counts[span])
                nodes = chunk["nodes"].flatten().to_numpy().astype(np.uint64)
                for level in levels:
                    rows, nodes = forest.branch(signatures, rows, nodes, level)
                yield pa.record_batch(
                    {"node": nodes.view(np.int64), "id": chunk["id"].take(rows)}
                )

    return frontier.select("id", "tokens", "nodes").mapInArrow(
        expand, "node bigint, id bigint"
    )


def _compare_exhaustively(
    nodes: DataFrame, sets: DataFrame, forest: Forest
) -> DataFrame:
    def compare_batch(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        node_ids = members["node"].to_numpy()
        ids = members["id"].to_numpy()
        signatures = _signature_matrix(members["tokens"].combine_chunks())
        left_idx = np.arange(len(node_ids))
        pairs = [np.zeros((2, 0), np.int64)]
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < len(node_ids)]
            left_idx = left_idx[node_ids[left_idx] == node_ids[left_idx + offset]]
            if not len(left_idx):
                break
            n_matches = (signatures[left_idx] == signatures[left_idx + offset]).sum(
                axis=1
            )
            matched_idx = left_idx[n_matches >= forest.min_agreement]
            pairs.append(np.stack([matched_idx, matched_idx + offset]))
        components = label_connected_components(
            len(node_ids), *np.concatenate(pairs, axis=1)
        )
        # Derive the cell id from its members, so the same cell gets the same id in every tree.
        cell_ids = np.zeros(len(node_ids), np.uint64)
        np.add.at(cell_ids, components, mix64(mix64(ids) + 1))
        cells = pa.table({"cell": cell_ids[components].view(np.int64), "id": ids})
        return cells.filter(np.bincount(components)[components] > 1)

    n_batches = nodes.count() // _ROWS_PER_BATCH + 1
    members = nodes.join(sets, "id").select("node", "id", "tokens")
    by_batch = members.groupBy(F.pmod("node", F.lit(n_batches)))
    return by_batch.applyInArrow(compare_batch, "cell bigint, id bigint")
