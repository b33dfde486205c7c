"""Fleet size estimates and station reporting coverage per network.

Nearly every bike is docked when demand is lowest, so a high quantile of the hourly totals estimates
the fleet size. Hours with low station coverage are excluded because they would bias it downwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import meets_min_ratio
from spokehouse.functions.stations import NETWORK_DAY_KEY, STATION_KEY
from spokehouse.models.rides import station_days
from spokehouse.operators import slots
from spokehouse.session import materialize

WINDOW_DAYS = 7
QUANTILE = 0.99
MIN_COVERAGE = 0.7


def _hourly_totals(daily_levels: DataFrame) -> DataFrame:
    """Aggregate hourly docked bike totals and reporting station counts per network and day."""
    agg_exprs = {"total": "sum(levels[{hour}])", "reporting": "count(levels[{hour}])"}
    return slots.combine(daily_levels, ["network_id"], **agg_exprs)


def _materialize_station_days(snapshots: DataFrame) -> DataFrame:
    """Materialize station days, which every report reads twice, to scan the snapshots only once."""
    return materialize(
        station_days(snapshots).select(*STATION_KEY, "date", "levels"), "station-days"
    )


def _estimate_fleet_size(
    grouped_totals: GroupedData, quantile: float, min_coverage: float
) -> DataFrame:
    """Compute each group's interpolated quantile of hourly totals that meet ``min_coverage``.

    Each group spans only a few days, so its hours can be collected into an array.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("The quantile must lie between 0 and 1")
    hours = F.flatten(F.collect_list(F.arrays_zip("total", "reporting"))).alias("hours")
    covered_hours = F.filter(
        "hours", lambda h: meets_min_ratio(h["reporting"], "stations", min_coverage)
    )
    position = (F.col("hours_used") - 1) * quantile
    lower, upper = (
        F.get("hours", round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return (
        grouped_totals.agg(hours)
        .withColumn("hours", F.sort_array(F.array_compact(covered_hours["total"])))
        .withColumn("hours_used", F.size("hours").cast("long"))
        .withColumn("fleet_size", lower + (upper - lower) * (position % 1.0))
        .drop("hours")
    )


def fleet_size_estimate(
    snapshots: DataFrame,
    as_of: datetime,
    window_days: int = WINDOW_DAYS,
    quantile: float = QUANTILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Estimate each network's fleet size from hours that start in the window before ``as_of``."""
    recent_snapshots = clock.filter_since(
        snapshots, "snapshot_ts_utc", clock.first_hour_in_window(as_of, window_days)
    )
    daily_levels = _materialize_station_days(
        recent_snapshots.where(F.col("snapshot_ts_utc") < clock.instant(as_of))
    )
    station_counts = daily_levels.groupBy("network_id").agg(
        F.count_distinct("station_id").alias("stations")
    )
    grouped_totals = (
        _hourly_totals(daily_levels)
        .join(station_counts, "network_id")
        .groupBy("network_id", "stations")
    )
    return _estimate_fleet_size(grouped_totals, quantile, min_coverage)


def fleet_size_rolling(
    snapshots: DataFrame,
    window_days: int = WINDOW_DAYS,
    quantile: float = QUANTILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Estimate each network's fleet size over a trailing window for every date it reported."""
    daily_levels = _materialize_station_days(snapshots)
    day = F.col("day")
    last_window_end = F.date_add(day, window_days - 1)

    # Carry each station day forward only until the station's next reporting day. A station then
    # appears at most once per date, so a plain count equals a distinct count.
    next_day = F.lead(day).over(Window.partitionBy(*STATION_KEY).orderBy(day))
    station_counts = (
        daily_levels.withColumnRenamed("date", "day")
        .withColumn("until", F.least(last_window_end, F.date_sub(next_day, 1)))
        .withColumn("date", F.explode(F.sequence(day, "until")))
        .groupBy(*NETWORK_DAY_KEY)
        .agg(F.count("*").alias("stations"), F.max(day).alias("day"))
        .where(day == F.col("date"))
        .drop("day")
    )
    totals = _hourly_totals(daily_levels).withColumnRenamed("date", "day")
    windowed_totals = totals.withColumn(
        "date", F.explode(F.sequence(day, last_window_end))
    )
    grouped_totals = windowed_totals.join(station_counts, NETWORK_DAY_KEY).groupBy(
        *NETWORK_DAY_KEY, "stations"
    )
    return _estimate_fleet_size(grouped_totals, quantile, min_coverage)


def hourly_station_coverage(
    snapshots: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Compute the share of expected stations reporting each hour, including hours with no data.

    A station is expected from its first reported hour to its last. The expected count is a running
    sum over start and end events, which avoids exploding each station's range into hourly rows.
    """
    daily_levels = _materialize_station_days(snapshots)
    hour = F.col("hour")
    epoch_hour = clock.period_number("date_hour_utc", clock.HOUR)
    hours_by_station = slots.unpivot_hours(daily_levels, "levels").groupBy(*STATION_KEY)
    active_ranges = hours_by_station.agg(
        F.min(epoch_hour).alias("first"), F.max(epoch_hour).alias("last")
    )
    boundary_deltas = F.create_map("first", F.lit(1), F.col("last") + 1, F.lit(-1))
    totals = slots.unpivot_hours(_hourly_totals(daily_levels), "reporting").withColumn(
        "hour", epoch_hour
    )
    events = (
        active_ranges.select(
            "network_id", F.explode(boundary_deltas).alias("hour", "change")
        )
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("network_id", hour)
        .agg(F.sum("change").alias("change"), F.sum("reporting").alias("reports"))
        .fillna(0)
    )

    network_window = Window.partitionBy("network_id").orderBy(hour)
    intervals = events.withColumns(
        {
            "stations_expected": F.sum("change").over(network_window),
            "next": F.lead(hour).over(network_window),
        }
    ).where(F.col("stations_expected") > 0)
    all_hours = intervals.withColumn(
        "at", F.explode(F.sequence(hour, F.col("next") - 1))
    )
    reporting_count = F.when(F.col("at") == hour, F.col("reports")).otherwise(0)
    return all_hours.select(
        "network_id",
        F.timestamp_seconds(F.col("at") * (clock.HOUR // clock.SECOND)).alias(
            "date_hour_utc"
        ),
        "stations_expected",
        reporting_count.alias("stations_reporting"),
        (reporting_count / F.col("stations_expected")).alias("coverage"),
        meets_min_ratio(reporting_count, "stations_expected", min_coverage).alias(
            "meets_threshold"
        ),
    )
