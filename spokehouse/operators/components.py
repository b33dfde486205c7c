"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with its ``component`` id.

    Each iteration merges every node into the lowest-hash node known to be connected to it.
    This shrinks the graph by a constant factor regardless of topology, so even a chain converges
    in a logarithmic number of iterations. Node ids are strings; if connected ids sort close
    together, one or two iterations suffice. A component's id is one of its node ids.
    """
    edges = materialize(edges, "edges")
    contractions = []
    while not edges.isEmpty():
        merge_targets = materialize(
            _find_merge_targets(edges, seed=len(contractions)), "contraction"
        )
        contractions.append(merge_targets)
        for end in ("a", "b"):
            edges = edges.join(merge_targets.toDF(end, "into"), end).withColumn(
                end, F.col("into")
            )
            edges = edges.drop("into")
        non_loop_edges = edges.where(F.col("a") != F.col("b"))
        normalized = non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(normalized.distinct(), "edges")

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for merge_targets in reversed(contractions):
        joined = merge_targets.join(labels.toDF("into", "component"), "into", "left")
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``, using union-find within each Arrow batch."""

    def find_root(parent: dict, node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def find_batch_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parent = {}
            for a, b, a_rank, b_rank in batch.itertuples(index=False):
                low, high = sorted(
                    [find_root(parent, (a_rank, a)), find_root(parent, (b_rank, b))]
                )
                parent[high] = low
            roots = [
                (node_id, *find_root(parent, (rank, node_id)))
                for rank, node_id in parent
            ]
            yield pd.DataFrame(roots, columns=["node", "rank", "into"])

    ranks = {f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
    ranked = (
        edges.repartitionByRange("a", "b").sortWithinPartitions("a").withColumns(ranks)
    )
    by_node = ranked.mapInPandas(
        find_batch_roots, "node string, rank bigint, into string"
    ).groupBy("node")
    return by_node.agg(F.min(F.struct("rank", "into"))["into"].alias("into"))
