"""Remove boilerplate lines shared by many documents, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import (
    WHITESPACE,
    ascii_lower,
    join_on_row_key,
    let,
    row_key_columns,
    text_or_empty,
)
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``docs``, adding ``n_lines`` (before removal) and ``n_dropped``.

    Lines are normalised by trimming ASCII whitespace and lower-casing A to Z. If a normalised line
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents,
    every occurrence is dropped, including the first. Other lines keep their content and order.

    A null or empty text counts as one empty line and is returned empty. Rows that share a
    ``doc_id`` count as one document, as do all rows with a null one; each row is still cleaned
    separately.

    Only hashes and positions are aggregated and joined. Text is shuffled at most once, for the
    join with the positions to drop.
    """
    occurrences = materialize(_hashed_lines(docs, min_length), "lines")
    doc_counts = (
        occurrences.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    common_lines = doc_counts.where(F.col("count") >= min_documents).select("line_hash")
    to_drop = salted_join(
        occurrences, common_lines, ["line_hash"], ["doc_id", "text_hash"]
    )
    to_drop = to_drop.groupBy("doc_id", "text_hash")
    # n_dropped temporarily holds the positions to drop, and becomes their count below.
    joined = join_on_row_key(
        docs, to_drop.agg(F.collect_set("position").alias("n_dropped"))
    )
    drop_positions = F.coalesce("n_dropped", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    lines = F.split(text_or_empty(), "\n")
    return joined.withColumns(
        {
            "text": let(lines, rebuild_text),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.size(drop_positions).cast("long"),
        }
    )


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    split_docs = docs.select(
        *row_key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "doc_id", "text_hash", F.posexplode("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    # With a 128-bit hash, no collisions are expected even among a trillion distinct lines.
    line_hash = F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash")
    eligible_lines = lines.where(F.length(stripped) >= min_length)
    return eligible_lines.select("doc_id", "text_hash", "position", line_hash)
