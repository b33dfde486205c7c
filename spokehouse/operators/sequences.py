"""Order-dependent operators for time series of any length.

A window over a whole series would sort all of it in one task. These operators partition each
series by day, then link the days using at most two boundary rows per day. Timestamps must be
unique and non-null within a series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.clock import DAY, longer_than, period_number


def with_row_number(
    rows: DataFrame,
    series: Sequence[str],
    time: str,
    output_col: str,
    period: timedelta = DAY,
) -> DataFrame:
    """Add a bigint ``output_col`` that numbers each series' rows from 1, in time order.

    Each ``period`` of a series is sorted in one task, so use a shorter period for dense series.
    """
    rows = rows.withColumn("_lane", period_number(time, period))
    bucket_key = [*series, "_lane"]
    running_count = F.sum("count").over(Window.partitionBy(*series).orderBy("_lane"))
    offsets = (
        rows.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - F.col("count")).alias("_before"))
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(time)
    )
    return rows.join(offsets, bucket_key).select(
        *rows.columns[:-1], row_number.alias(output_col)
    )


def collapse_runs(
    rows: DataFrame,
    series: Sequence[str],
    time: str,
    value_cols: Sequence[str],
    max_gap: timedelta | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_cols``, at most ``max_gap`` apart, into runs.

    Comparison is null-safe. Returns one row per run with the series and value columns,
    ``first_at``, ``last_at``, the number of ``rows``, and ``next_at`` (the next row's timestamp,
    or null). ``keep`` filters the completed runs; passing it here excludes unwanted runs from the
    second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    # Spark sorts on a prefix of the first key, so put the most selective column first.
    order = Window.partitionBy(*reversed(series), "_lane").orderBy("first_at")
    continues_run = F.struct(*value_cols).eqNullSafe(
        F.lag(F.struct(*value_cols)).over(order)
    )
    if max_gap is not None:
        continues_run &= ~longer_than(F.lag("last_at").over(order), "first_at", max_gap)

    day_bucket = period_number(time, DAY).alias("_lane")
    bucketed = rows.select(
        *series, *value_cols, day_bucket, F.col(time).alias("first_at")
    )
    by_day = bucketed.repartition(*reversed(series), "_lane").withColumn(
        "last_at", F.col("first_at")
    )
    daily_runs = _collapse_daily_runs(by_day, order, continues_run)

    # Only a day's first and last runs can span midnight. Move them to one window partition per
    # series for merging. The other runs are complete and stay in their daily partition.
    is_boundary = F.col("_opens_day") | F.col("next_at").isNull()
    segments = daily_runs.where(is_boundary | keep).withColumn(
        "_lane", F.when(~is_boundary, F.col("_lane"))
    )
    boundary_cols = {
        "_starts": F.when(F.col("_opens_day") & continues_run, 0).otherwise(1),
        "next_at": F.coalesce("next_at", F.lead("first_at").over(order)),
    }
    run_id = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        segments.withColumns(boundary_cols)
        .withColumn("_run", run_id)
        .groupBy(*series, "_lane", "_run", *value_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rows").alias("rows"),
            F.max_by("next_at", "last_at").alias("next_at"),
        )
        .where(keep)
        .drop("_lane", "_run")
    )


def _collapse_daily_runs(
    rows: DataFrame, order: WindowSpec, continues_run: Column
) -> DataFrame:
    """Collapse runs within each day. A run extends until the next run starts or the day ends.

    Only those boundary rows are needed, which avoids an aggregation.
    """
    boundary_cols = {
        "_row": F.row_number().over(order),
        "_before": F.lag("first_at").over(order),
        "_starts": ~continues_run,
        "_closes_day": F.lead("first_at").over(order).isNull(),
    }
    boundaries = rows.withColumns(boundary_cols).where(
        F.col("_starts") | F.col("_closes_day")
    )
    next_boundary = F.lead(F.struct("_starts", "_row", "_before", "first_at")).over(
        order
    )
    next_starts_run = F.col("_next._starts")
    next_row = F.col("_next._row")
    last_at = F.when(next_starts_run, F.col("_next._before")).otherwise(
        F.col("_next.first_at")
    )
    last_row = F.when(next_starts_run, next_row - 1).otherwise(next_row)
    run_cols = {
        "last_at": F.coalesce(last_at, "first_at"),
        "rows": F.coalesce(last_row, "_row") - F.col("_row") + 1,
        "next_at": F.when(next_starts_run, F.col("_next.first_at")),
        "_opens_day": F.col("_row") == 1,
    }
    return (
        boundaries.withColumn("_next", next_boundary)
        .where("_starts")
        .withColumns(run_cols)
    )
