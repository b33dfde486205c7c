"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the Unicode version."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of an array that ``body`` iterates over.
    """
    return F.transform(F.array(value), body)[0]


def count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by windows of ``width`` that begin at the sorted ``starts``."""

    def compute_increments(offsets: Column) -> Column:
        return F.transform(
            offsets, lambda x, i: F.least(x - F.get(offsets, i - 1), F.lit(width))
        )

    return F.aggregate(
        let(starts, compute_increments), F.lit(0), lambda acc, x: acc + x
    )


def row_key_columns() -> list[Column]:
    """Return the key ``(doc_id, text_hash)``, which distinguishes rows with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a hash of all columns. Null flags are included because Spark's hash skips nulls."""
    columns = []
    for field in df.schema:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        columns.append(
            column if isinstance(field.dataType, NumericType) else column.cast("string")
        )
    return F.xxhash64(F.lit(seed), *columns, *(column.isNull() for column in columns))


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs`` on ``row_key_columns``, a unique key of ``results``."""
    new_cols = [name for name in results.columns if name not in ("doc_id", "text_hash")]
    # Hash before the join, so the text is only shuffled if the output needs it.
    keyed = (
        docs.drop(*new_cols)
        .select(F.struct("*").alias("row"), *row_key_columns())
        .alias("doc")
    )
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id"))
    same_text = F.col("doc.text_hash") == F.col("found.text_hash")
    return keyed.join(results.alias("found"), same_id & same_text, "left").select(
        "row.*", *new_cols
    )
