"""The five dashboard marts.

None depends on the system clock. Lookback windows are relative to ``as_of`` and have no upper
bound, so snapshots from a feed whose clock runs ahead are not dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import (
    decimal_mean,
    decimal_sum,
    percentage,
    rounded_ratio,
)
from spokehouse.functions.stations import NETWORK_DAY_KEY, STATION_KEY, in_service
from spokehouse.operators.latest import latest

RECENT_DAYS = 30
DAILY_HISTORY_DAYS = 90


def get_hourly_rides(moved: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return ``rides`` per network and hour, with ``date`` and ``hour_of_day`` columns."""
    return clock.filter_since(moved, "date_hour_utc", since).select(
        "network_id",
        "date_hour_utc",
        clock.utc_date("date_hour_utc").alias("date"),
        clock.hour_of_day("date_hour_utc").alias("hour_of_day"),
        F.col("bikes_moved_estimate").alias("rides"),
    )


def aggregate_daily_rides(moved: DataFrame, since: datetime | None = None) -> DataFrame:
    """Sum ``rides`` per network and day, and count the contributing ``hours``."""
    grouped = get_hourly_rides(moved, since).groupBy(*NETWORK_DAY_KEY)
    return grouped.agg(F.sum("rides").alias("rides"), F.count("*").alias("hours"))


def hourly_ride_trend(
    moved: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute the mean, exact median and range of recent rides by network and hour of day."""
    recent = get_hourly_rides(moved, clock.first_hour_in_window(as_of, days))
    return recent.groupBy("network_id", "hour_of_day").agg(
        rounded_ratio(F.sum("rides"), F.count("*")).alias("avg_rides"),
        F.median("rides").alias("median_rides"),
        F.min("rides").alias("min_rides"),
        F.max("rides").alias("max_rides"),
        F.count("*").alias("sample_count"),
    )


def rides_by_day_of_week(
    moved: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Aggregate recent rides by network, day of week and hour of day."""
    grouped = get_hourly_rides(moved, clock.first_hour_in_window(as_of, days)).groupBy(
        "network_id",
        clock.day_of_week("date").alias("day_of_week"),
        "hour_of_day",
        clock.day_name("date").alias("day_name"),
    )
    return grouped.agg(
        F.sum("rides").alias("total_trips"),
        F.avg("rides").alias("avg_trips_per_hour"),
        F.count("*").alias("sample_size"),
    )


def daily_weather_rides(
    moved: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    days: int = DAILY_HISTORY_DAYS,
) -> DataFrame:
    """Join each network's daily rides to its daily weather, including forecast hours.

    Days without weather data are kept, with zero rain and null means. ``week_of_year`` is the ISO
    week while ``year`` is the calendar year, so the pair does not identify a week at New Year.
    """
    since = clock.first_midnight_in_window(as_of, days)
    daily_weather = (
        clock.filter_since(weather, "date_hour_utc", since)
        .groupBy("network_id", clock.utc_date("date_hour_utc").alias("date"))
        .agg(
            decimal_sum("precip_mm").alias("rain_mm"),
            decimal_mean("wind_mps").alias("wind_mps"),
            decimal_mean("temp_c").alias("temp_c"),
            decimal_mean("rel_humidity_pct").alias("humidity_pct"),
        )
    )
    daily = (
        aggregate_daily_rides(moved, since)
        .drop("hours")
        .join(daily_weather, NETWORK_DAY_KEY, "left")
    )
    return daily.fillna({"rain_mm": 0.0}).withColumns(
        {
            "day_of_week": clock.day_of_week("date"),
            "week_of_year": F.weekofyear("date"),
            "year": F.year("date"),
        }
    )


def station_digest(snapshots: DataFrame, by_day: bool = True) -> DataFrame:
    """Reduce snapshots to the subset needed by latest-state queries.

    Keeps the latest complete (both counts present) and incomplete snapshot per station and name.
    This preserves every name a station has had, its latest snapshot and its latest complete one.
    With ``by_day``, these are kept per ``date``, so a corrected day can be updated incrementally.
    """
    extra_keys = {"counted": F.col("capacity").isNotNull()}
    if by_day:
        extra_keys["date"] = clock.utc_date("snapshot_ts_utc")
    latest_snapshots = latest(
        snapshots.withColumns(extra_keys),
        [*STATION_KEY, "name", *extra_keys],
        "snapshot_ts_utc",
    )
    return latest_snapshots.drop("counted")


def station_status_current(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest status, excluding those out of service or with a null count."""
    latest_snapshots = latest(snapshots, STATION_KEY, "snapshot_ts_utc")
    return latest_snapshots.where(in_service()).select(
        *STATION_KEY,
        F.col("name").alias("station_name"),
        "bikes_available",
        "capacity",
        percentage("bikes_available", "capacity").alias("occupancy_pct"),
        F.col("snapshot_ts_utc").alias("last_updated_utc"),
        "latitude",
        "longitude",
    )


def get_latest_station_info(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest non-null ``station_name`` and ``capacity``, or null if none."""
    capacity_ts = F.when(F.col("capacity").isNotNull(), F.col("snapshot_ts_utc"))
    # Including the name in the grouping key avoids a sort-based aggregation over the snapshots.
    latest_by_name = snapshots.groupBy(*STATION_KEY, "name").agg(
        F.max("snapshot_ts_utc").alias("used_at"),
        F.max(capacity_ts).alias("measured_at"),
        F.max_by("capacity", capacity_ts).alias("capacity"),
    )
    name_ts = F.when(F.col("name").isNotNull(), F.col("used_at"))
    return latest_by_name.groupBy(*STATION_KEY).agg(
        F.max_by("name", name_ts).alias("station_name"),
        F.max_by("capacity", "measured_at").alias("capacity"),
    )


def compute_station_downtime(
    docked: DataFrame, snapshots: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Count the recent hours each station was empty or full, using its latest known capacity.

    Hours with an unknown count have zero docked bikes and so count as empty. Stations with null
    or zero capacity are excluded.
    """
    stations = get_latest_station_info(snapshots).where(F.col("capacity") != 0)
    # Pre-aggregate hours by occupancy level so the join has only a few rows per station.
    recent = clock.filter_since(
        docked, "date_hour_utc", clock.first_hour_in_window(as_of, days)
    )
    hours_by_level = recent.groupBy(*STATION_KEY, "bikes_docked").agg(
        F.count("*").alias("hours")
    )

    def sum_hours_at(level: Column | int) -> Column:
        return F.sum(
            F.when(F.col("bikes_docked") == level, F.col("hours")).otherwise(0)
        )

    return (
        hours_by_level.join(stations, STATION_KEY)
        .groupBy(*STATION_KEY, "station_name", "capacity")
        .agg(
            F.sum("hours").alias("total_hours"),
            sum_hours_at(0).alias("hours_empty"),
            sum_hours_at(F.col("capacity")).alias("hours_full"),
        )
        .withColumn("hours_problem", F.col("hours_empty") + F.col("hours_full"))
        .withColumn("downtime_pct", percentage("hours_problem", "total_hours"))
    )


def station_problem_summary(
    docked: DataFrame, snapshots: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return stations that were recently empty or full, with one row per name they have had.

    ``snapshots`` is scanned twice, so pass a materialized ``station_digest`` for large inputs.
    """
    names = snapshots.select(*STATION_KEY, "name").dropna(subset="name").distinct()
    problem_stations = compute_station_downtime(docked, snapshots, as_of, days).where(
        F.col("hours_problem") > 0
    )
    display_columns = {
        "station_name": F.col("name"),
        "empty_pct": percentage("hours_empty", "total_hours"),
        "full_pct": percentage("hours_full", "total_hours"),
    }
    return (
        problem_stations.join(names, STATION_KEY, "left")
        .withColumns(display_columns)
        .drop("name", "capacity")
    )
