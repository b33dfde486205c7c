"""Pivot hourly aggregates into one row per day to reduce shuffle size.

A station's key is far larger than a count, so keys would dominate a shuffle of hourly rows.
Grouping by ``date`` instead, with one array slot per UTC hour, reduces the row count by a factor
of 24. Each slot is an ordinary aggregate, so map-side partial aggregation still applies, and
row size does not depend on how often a station reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock


def with_date_and_hour(rows: DataFrame, time: Column | str) -> DataFrame:
    return rows.withColumns(
        {"date": clock.utc_date(time), "hour": clock.hour_of_day(time)}
    )


def pivot_hours(
    rows: DataFrame, key: Sequence[str], *daily: Column, **aggregates: str
) -> DataFrame:
    """Group by ``key`` and ``date``, evaluating each SQL aggregate per ``hour`` into an array.

    The ``daily`` aggregates are evaluated over the whole day.
    """
    per_hour = {
        name: sql + " FILTER (WHERE hour = {hour})" for name, sql in aggregates.items()
    }
    return combine(rows, key, *daily, **per_hour)


def combine(
    days: DataFrame, key: Sequence[str], *daily: Column, **aggregates: str
) -> DataFrame:
    """Group pivoted rows by ``key`` and ``date``, with aggregates such as ``sum(x[{hour}])``."""
    arrays = [
        F.expr(
            f"array({', '.join(sql.format(hour=hour) for hour in range(24))})"
        ).alias(name)
        for name, sql in aggregates.items()
    ]
    return days.groupBy(*key, "date").agg(*arrays, *daily)


def last_non_null(array_col: str) -> Column:
    """Return the last non-null element of a 24-hour array."""
    return F.expr(
        f"coalesce({', '.join(f'{array_col}[{hour}]' for hour in reversed(range(24)))})"
    )


def unpivot_hours(days: DataFrame, array_col: str, *other_cols: str) -> DataFrame:
    """Return one row per non-null element of ``array_col``, with its ``date_hour_utc``.

    ``array_col`` and the arrays in ``other_cols`` are replaced by their elements for that hour.
    """
    exploded = days.select("*", F.posexplode_outer(array_col).alias("_hour", "_value"))
    elements = {name: F.col(name)[F.col("_hour")] for name in other_cols}
    elements |= {
        array_col: F.col("_value"),
        "date_hour_utc": clock.hour_start("date", "_hour"),
    }
    return (
        exploded.where(F.col("_value").isNotNull())
        .withColumns(elements)
        .drop("_hour", "_value")
    )
