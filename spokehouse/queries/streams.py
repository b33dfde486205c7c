"""Queries that run a streaming job over all available input files and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans.ingest import BATCH_ORDER, POLL_ORDER, STATION_FEED, WEATHER_FEED
from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries.inputs import AS_OF
from spokehouse.sources.raw import RawFolder
from spokehouse.streaming import hourly, landing, monitoring
from spokehouse.streaming.runner import Stream


def _run_available_now(
    spark: SparkSession, data_dir: str, job: Callable, *settings: object
) -> Warehouse:
    runner = Stream(job.__name__, RawFolder(spark, data_dir), Warehouse.scratch(spark))
    job(runner, *settings)
    return runner.warehouse


def stream_station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station polls as they arrive, keeping the latest poll's values for each reading.

    Unlike the batch job, this tracks processed files and handles out-of-order polls.
    """
    warehouse = _run_available_now(spark, data_dir, landing.ingest_polls, STATION_FEED)
    return warehouse.read("station_snapshot").drop(*POLL_ORDER)


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather polls as they arrive, replacing each hour's forecast once it is observed."""
    warehouse = _run_available_now(spark, data_dir, landing.ingest_polls, WEATHER_FEED)
    weather_df = warehouse.read("weather_hourly").drop(*POLL_ORDER)
    return weather_df.withColumn(
        "is_forecast", F.col("ts_utc") > F.col("loaded_at_utc")
    )


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream of readings, dropping those over 48 hours late.

    Consumers can count or sum the result without handling duplicate deliveries.
    """
    return _run_available_now(spark, data_dir, landing.deduplicate_readings).read(
        "distinct_readings"
    )


def stream_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings from a stream with duplicates and corrections, keeping the last delivery."""
    warehouse = _run_available_now(spark, data_dir, landing.upsert_readings)
    return warehouse.read("current_readings").drop(*BATCH_ORDER)


def stream_docked_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the station-hour table from a stream, accepting readings up to 48 hours late."""
    return _run_available_now(spark, data_dir, hourly.docked_hourly).read(
        "live_docked_hourly"
    )


def stream_moved_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly rides from a stream, correcting hours affected by late-arriving readings."""
    return _run_available_now(spark, data_dir, hourly.moved_hourly).read(
        "live_moved_hourly"
    )


def stream_rides_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a join of hourly rides and hourly weather from two streams."""
    return _run_available_now(spark, data_dir, hourly.rides_with_weather).read(
        "rides_with_weather"
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live status board: each station's latest reading with its red or green alert."""
    return _run_available_now(spark, data_dir, monitoring.station_status)[
        "status_board"
    ].serve()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a station becomes empty, becomes full or recovers.

    Alerts based on these events fire once per outage rather than once per reading.
    """
    return _run_available_now(spark, data_dir, monitoring.status_changes).read(
        "status_changes"
    )


def stream_feed_silence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect periods of over 30 minutes in which no readings were loaded for a network.

    The freshness check only reports the current state; this keeps a history of all feed outages.
    """
    return _run_available_now(spark, data_dir, monitoring.feed_silence, as_of).read(
        "feed_silences"
    )
