"""Deduplicate rows by keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(rows: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Return the row with the greatest ``time`` for each key. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle. String values
    force Spark to use a sort aggregate. Since strings such as names rarely change, they are
    first used as grouping keys in a hash aggregate, leaving only a few rows to sort.
    """
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in key
    ]
    if string_cols:
        rows = _aggregate_latest(rows, [*key, *string_cols], time)
    return _aggregate_latest(rows, key, time)


def _aggregate_latest(rows: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    latest_values = [
        F.max_by(name, time).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*latest_values).select(*rows.columns)
