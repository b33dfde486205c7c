"""Merge a batch into stored rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class OnSchemaChange(Enum):
    """Schema evolution policy for when the batch and the stored rows have different columns."""

    FAIL = "fail"
    """Reject the batch."""
    SYNC = "sync"
    """Add new columns and drop those missing from the batch."""
    APPEND = "append"
    """Add new columns and keep those missing from the batch, with their stored values."""


def replace_groups(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Delete every stored row whose key is in the batch, and insert the batch."""
    unmatched = stored.join(batch.select(*key), list(key), "left_anti")
    return unmatched.unionByName(batch, allowMissingColumns=True)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    on_schema_change: OnSchemaChange = OnSchemaChange.FAIL,
) -> DataFrame:
    """Insert new keys and update existing ones. Nulls in the batch overwrite stored values.

    Keys must be non-null and unique on both sides. Columns in ``insert_only`` keep their stored
    value, even if null, when a row is updated.
    """
    key = list(key)
    added = [name for name in batch.columns if name not in stored.columns]
    removed = [name for name in stored.columns if name not in batch.columns]
    if (added or removed) and on_schema_change is OnSchemaChange.FAIL:
        raise ValueError(
            f"The batch adds the columns {added} and lacks the columns {removed}"
        )
    is_append = on_schema_change is OnSchemaChange.APPEND
    columns = stored.columns + added if is_append else batch.columns
    preserved_cols = {*insert_only, *(removed if is_append else [])}
    if not preserved_cols:
        return replace_groups(stored, batch, key).select(*columns)

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            *key, F.struct(*(c for c in rows.columns if c not in key)).alias(alias)
        )

    def merge_column(name: str) -> Column:
        old, new = F.col("_stored"), F.col("_batch")
        if name in added or name in removed:
            return (new if name in added else old)[name]
        preferred, fallback = (old, new) if name in preserved_cols else (new, old)
        return F.when(preferred.isNotNull(), preferred[name]).otherwise(fallback[name])

    joined = pack_values(stored, "_stored").join(
        pack_values(batch, "_batch"), key, "full"
    )
    return joined.select(
        *(name if name in key else merge_column(name).alias(name) for name in columns)
    )


def last_write_wins(
    writes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate writes by key, keeping the last one according to ``order``.

    Ties are broken by the highest remaining column values, left to right, with nulls lowest. The
    ``earliest`` columns instead come from the write in which they are lowest. The result can be
    merged with further writes, and is unaffected by duplicates or arrival order.
    """
    value_cols = [
        name for name in writes.columns if name not in {*key, *order, *earliest}
    ]
    deduplicated = writes.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last"),
        *(F.min(F.struct(*earliest))[name].alias(name) for name in earliest),
    )
    return deduplicated.select(*key, "_last.*", *earliest).select(*writes.columns)
