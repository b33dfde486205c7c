"""Warehouse models, each built independently from the raw tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.clock import first_hour_in_window, first_midnight_in_window
from spokehouse.functions.stations import STATION_KEY
from spokehouse.models import hourly, marts, rides
from spokehouse.operators.checks import require_one_row_per_hour
from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries.inputs import AS_OF, docked, moved, snapshots, weather
from spokehouse.session import materialize


def stg_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view of the raw readings with warehouse column names and derived capacity.

    Every model reads this instead of the raw table, so feed changes are handled in one place.
    """
    snapshots(spark, data_dir).createOrReplaceTempView("stg_station_snapshot")
    return spark.table("stg_station_snapshot")


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view of the raw hourly weather with warehouse column names.

    The hour column is named as in the hourly tables, so it can be used directly as a join key.
    """
    weather(spark, data_dir).createOrReplaceTempView("stg_weather_hourly")
    return spark.table("stg_weather_hourly")


def bikes_docked_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return docked bikes and capacity from the latest reading per station and hour.

    Feeds refresh at different rates, so this resamples them to the hourly grain used by reports.
    """
    audit = partial(require_one_row_per_hour, series=STATION_KEY, time="date_hour_utc")
    return Warehouse.scratch(spark).publish(
        "bikes_docked_hourly", docked(spark, data_dir), audit
    )


def bikes_moved_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rides per network and hour from changes in docked bikes.

    The feeds contain no trip data, so all demand metrics depend on this estimate.
    """
    estimates = rides.to_ride_estimates(moved(spark, data_dir))
    return Warehouse.scratch(spark).publish("bikes_moved_hourly", estimates)


def station_hourly_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly arrivals and departures per station, with the hours each delta spans.

    Use this to trace a network's ride estimate to stations and to spot spikes caused by data gaps.
    """
    station_days = rides.station_days(snapshots(spark, data_dir))
    return hourly.compute_station_deltas(rides.explode_station_days(station_days))


def station_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy per station and hour.

    Unlike bike counts, occupancy is comparable across stations of different sizes.
    """
    return hourly.station_hourly_occupancy(snapshots(spark, data_dir))


def hourly_ride_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean, median and range of rides by hour of day over the last 30 days.

    This daily profile is the basis for shift and capacity planning.
    """
    recent_rides = moved(
        spark, data_dir, first_hour_in_window(as_of, marts.RECENT_DAYS)
    )
    trend = marts.hourly_ride_trend(recent_rides, as_of)
    return Warehouse.scratch(spark).publish("hourly_ride_trend", trend)


def rides_by_day_of_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the last 30 days of rides by day of week and hour of day.

    This separates weekday commuter peaks from weekend leisure riding.
    """
    recent_rides = moved(
        spark, data_dir, first_hour_in_window(as_of, marts.RECENT_DAYS)
    )
    weekly_profile = marts.rides_by_day_of_week(recent_rides, as_of)
    return Warehouse.scratch(spark).publish("rides_by_day_of_week", weekly_profile)


def daily_weather_rides(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join the last 90 days of rides to daily rain, wind, temperature and humidity.

    This shows whether weather explains a low-ridership day, and it feeds the correlation report.
    """
    recent_rides = moved(
        spark, data_dir, first_midnight_in_window(as_of, marts.DAILY_HISTORY_DAYS)
    )
    daily_df = marts.daily_weather_rides(recent_rides, weather(spark, data_dir), as_of)
    return Warehouse.scratch(spark).publish("daily_weather_rides", daily_df)


def station_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bikes, capacity and occupancy from the latest reading of each open station.

    A station that stops reporting keeps its last state, so check ``last_updated_utc`` before use.
    """
    status = marts.station_status_current(snapshots(spark, data_dir))
    return Warehouse.scratch(spark).publish("station_status_current", status)


def station_problem_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stations that were empty or full in the last 30 days, worst first.

    Riders found no bike or no dock at these stations, so they benefit most from rebalancing.
    """
    recent_hours = docked(
        spark, data_dir, first_hour_in_window(as_of, marts.RECENT_DAYS)
    )
    digest = materialize(
        marts.station_digest(snapshots(spark, data_dir), by_day=False), "digest"
    )
    summary = marts.station_problem_summary(recent_hours, digest, as_of)
    return Warehouse.scratch(spark).publish("station_problem_summary", summary)
