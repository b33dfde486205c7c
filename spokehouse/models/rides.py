"""Estimated rides per network and hour.

The feeds report bike counts per station rather than individual trips, so rides are inferred
from the change in those counts between consecutive reported hours.

Most reports depend on this model, so it minimises shuffling: readings are aggregated map-side
into one row per station and day, and are only exploded back into hours in the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import NETWORK_HOUR_KEY, STATION_KEY, bikes_docked
from spokehouse.operators import slots


def hourly_flows(snapshots: DataFrame, since: datetime | None = None) -> DataFrame:
    """Compute arrivals, departures and rides from ``since`` onwards, matching a full rebuild."""
    return _compute_flows(
        snapshots.withColumn("bikes_docked", bikes_docked()), "snapshot_ts_utc", since
    )


def bikes_moved_hourly(docked: DataFrame, since: datetime | None = None) -> DataFrame:
    """Estimate rides from ``since`` onwards, using only the station hours in ``docked``."""
    return to_ride_estimates(_compute_flows(docked, "date_hour_utc", since))


def to_ride_estimates(flows: DataFrame) -> DataFrame:
    """Project flows to the schema of the stored ride table."""
    return flows.select(*NETWORK_HOUR_KEY, "bikes_moved_estimate")


def station_days(snapshots: DataFrame) -> DataFrame:
    """Return one row per station and ``date`` with the latest reading for each of its 24 hours.

    ``levels`` holds the docked bike counts and ``times`` their timestamps. Both are null for
    hours without a reading. ``closing`` is the day's last non-null level.
    """
    readings = slots.with_date_and_hour(snapshots, "snapshot_ts_utc")
    days = slots.pivot_hours(
        readings.withColumn("bikes_docked", bikes_docked()),
        STATION_KEY,
        levels="max_by(bikes_docked, snapshot_ts_utc)",
        times="max(snapshot_ts_utc)",
    )
    return _with_closing_level(days)


def combine_days(days: DataFrame) -> DataFrame:
    """Merge rows with the same station and date, keeping the latest reading for each hour."""
    merged = slots.combine(
        days,
        STATION_KEY,
        levels="max_by(levels[{hour}], times[{hour}])",
        times="max(times[{hour}])",
    )
    return _with_closing_level(merged)


def explode_station_days(days: DataFrame) -> DataFrame:
    """Explode station days into one row per reported hour, partitioned for per-station windows."""
    hours = slots.unpivot_hours(days.repartition(*STATION_KEY), "levels")
    return hours.select(
        *STATION_KEY, "date_hour_utc", F.col("levels").alias("bikes_docked")
    )


def aggregate_network_flows(days: DataFrame) -> DataFrame:
    """Aggregate station days with a ``previous_closing`` column into flows per network and hour.

    An hour is omitted if no station has an earlier reading to compare against.
    """

    def level_delta(level: Column, hour: Column) -> Column:
        last_known_level = F.try_element_at(
            F.array_compact(F.slice("levels", 1, hour)), F.lit(-1)
        )
        return level - F.coalesce(
            F.get("levels", hour - 1), last_known_level, "previous_closing"
        )

    totals = slots.combine(
        days.withColumn("deltas", F.transform("levels", level_delta)),
        ["network_id"],
        gross="sum(abs(deltas[{hour}]))",
        net="sum(deltas[{hour}])",
    )
    return split_flows(slots.unpivot_hours(totals, "gross", "net"))


def split_flows(hourly_totals: DataFrame) -> DataFrame:
    """Derive arrivals, departures and rides from each network hour's ``gross`` and ``net`` change.

    A ride appears as a departure at one station and an arrival at another. Offsetting changes
    within an hour can hide either, so the larger of the two is used as the estimate.
    """
    gross, net = F.col("gross"), F.col("net")
    arrivals = ((gross + net) / 2).cast("int")
    departures = ((gross - net) / 2).cast("int")
    return hourly_totals.select(
        *NETWORK_HOUR_KEY,
        arrivals.alias("arrivals"),
        departures.alias("departures"),
        F.greatest(arrivals, departures).alias("bikes_moved_estimate"),
    )


def _compute_flows(levels: DataFrame, time: str, since: datetime | None) -> DataFrame:
    # Only each station's last level before ``since`` is needed. Bucket all earlier readings into
    # the preceding hour so that partial aggregation reduces them before the shuffle.
    bucket_time = F.col(time)
    if since is not None:
        previous_hour = clock.ceil_time(since, clock.HOUR) - clock.HOUR
        bucket_time = F.greatest(bucket_time, clock.instant(previous_hour))
    bucketed = slots.with_date_and_hour(levels, bucket_time)
    days = _with_closing_level(
        slots.pivot_hours(bucketed, STATION_KEY, levels=f"max_by(bikes_docked, {time})")
    )
    window = Window.partitionBy(*STATION_KEY).orderBy("date")
    return aggregate_network_flows(
        days.withColumn("previous_closing", F.lag("closing").over(window))
    )


def _with_closing_level(days: DataFrame) -> DataFrame:
    return days.withColumn("closing", slots.last_non_null("levels"))
