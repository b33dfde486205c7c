"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. Chosen-path trees partition the rest
into candidate cells, and every edge is then verified on the full shingle sets.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import map_chunks
from spokehouse.llm.chosen_path import (
    Forest,
    find_candidate_cells,
    compute_minhash_signatures,
)
from spokehouse.llm.columns import row_hash
from spokehouse.llm.confirmation import verify_candidate_cells
from spokehouse.llm.shingles import Similarity
from spokehouse.operators.components import connected_components
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = 0.9999,
    node_limit: int = 128,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    ``kept``. There are no false positives, and a pair exactly at the threshold is found with
    probability at least ``recall``.

    Texts without words and rows with a null ``doc_id`` match nothing and are kept. Rows that share
    a ``doc_id`` are treated as one document with the edges of all its texts.
    """
    forest = Forest.for_recall(similarity.threshold, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    eligible = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    exact_groups = eligible.groupBy("fingerprint", "tokens").agg(
        F.min("id"), F.count("*")
    )
    exact_groups = materialize(
        exact_groups.toDF("fingerprint", "tokens", "id", "copies"), "classes"
    )
    canonical_ids = exact_groups.where(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("a")
    )
    exact_pairs = salted_join(
        eligible.select("fingerprint", "id"), canonical_ids, ["fingerprint"], ["id"]
    )

    signatures = exact_groups.select("id", "tokens")
    cells = materialize(find_candidate_cells(signatures, forest, node_limit), "cells")
    pairs = verify_candidate_cells(cells, texts, similarity, tile_bytes).union(
        exact_pairs.select("a", "id")
    )
    labelled = sketches.join(_label_components(pairs), "id", "left")
    component_id = F.coalesce("smallest", "id")
    return labelled.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, with all its columns.

    For a duplicate id, the row with the smallest hash is kept, regardless of input order.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    with_id = docs.where(F.col("doc_id").isNotNull())
    with_id = with_id.select(
        "doc_id", row_hash(docs).alias("hash"), F.struct("*").alias("row")
    )
    # Apply the window before the join, so duplicate ids are reduced ahead of their shared shuffle.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash"))
    unique_by_id = with_id.withColumn("nth", row_number).where(F.col("nth") == 1)
    deduplicated = unique_by_id.join(
        materialize(duplicate_ids, "later-copies"), "doc_id", "anti"
    )
    return deduplicated.select("row.*").union(docs.where(F.col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles = similarity.sets(chunk["text"])
        fingerprints = pa.array(
            [xxhash.xxh128_digest(row) for row in shingles.rows()], pa.binary()
        )
        columns = [
            chunk["id"],
            pa.array(shingles.lengths()),
            fingerprints,
            compute_minhash_signatures(shingles),
        ]
        return pa.record_batch(columns, ["id", "n_shingles", "fingerprint", "tokens"])

    schema = "id bigint, n_shingles bigint, fingerprint binary, tokens binary"
    return map_chunks(texts, sketch_chunk, schema)


def _label_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, smallest)``: each matched document and the minimum id in its component."""
    edges = pairs.where(F.col("a") != F.col("b"))
    nodes = connected_components(
        edges.select(*(F.col(name).cast("string") for name in "ab"))
    )
    nodes = materialize(
        nodes.select(F.col("node").cast("long").alias("id"), "component"), "groups"
    )
    min_ids = nodes.groupBy("component").agg(F.min("id").alias("smallest"))
    return salted_join(nodes, min_ids, ["component"], ["id"]).drop("component")
