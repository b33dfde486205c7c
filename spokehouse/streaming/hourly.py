"""Streaming jobs that maintain the hourly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.stations import (
    NETWORK_HOUR_KEY,
    READING_KEY,
    STATION_HOUR_KEY,
)
from spokehouse.models.hourly import aggregate_station_hours
from spokehouse.models.rides import combine_days, aggregate_network_flows, station_days
from spokehouse.models.staging import stage_snapshots, stage_weather
from spokehouse.operators.latest import latest
from spokehouse.operators.merge import last_write_wins
from spokehouse.session import run_concurrently
from spokehouse.sources.table import Table
from spokehouse.streaming.runner import Stream, is_late
from spokehouse.streaming.timeline import Timeline

_COUNT_COLUMNS = [*READING_KEY, "bikes_available", "capacity"]
_WEATHER_OUTPUT_COLUMNS = ["temp_c", "precip_mm", "wind_mps"]


def docked_hourly(stream: Stream) -> None:
    """Maintain ``live_docked_hourly`` and quarantine late readings."""
    table = stream.warehouse["live_docked_hourly"]
    is_late_reading = is_late("loaded_at_utc")

    def keep_latest(
        existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return latest(existing_df.unionByName(updates_df), key, "last_snapshot_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = aggregate_station_hours(
            stage_snapshots(batch_df.where(~is_late_reading))
        )
        updates_df = hourly_df.select(
            *STATION_HOUR_KEY, "bikes_docked", "capacity", "last_snapshot_ts"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(updates_df, keep_latest),
            lambda: stream.set_aside(batch_df.where(is_late_reading), batch_id),
        )

    stream.run(stream.read("station_snapshot"), process_batch)


def moved_hourly(stream: Stream) -> None:
    """Maintain ``live_moved_hourly`` from on-time readings."""
    on_time_df = stream.read("station_snapshot").where(~is_late("loaded_at_utc"))
    counts_df = stage_snapshots(on_time_df).select(*_COUNT_COLUMNS)
    rides_table = stream.warehouse["live_moved_hourly"]
    stream.run(
        counts_df,
        lambda snapshots, batch_id: _update_rides(stream, rides_table, snapshots),
    )


def _update_rides(stream: Stream, rides_table: Table, snapshots: DataFrame) -> set[str]:
    """Update the rides table from new readings and return the rewritten partitions.

    A reading affects its own hour and the station's next reported hour. The days containing
    those hours are re-aggregated from the stored station days.
    """
    workspace = stream.workspace
    timeline = Timeline(
        workspace["station_days"], workspace["station_heads"], "closing", combine_days
    )
    affected_partitions = timeline.insert(station_days(snapshots))
    return rides_table.merge(
        aggregate_network_flows(timeline.log.read_partitions(affected_partitions))
    )


def rides_with_weather(stream: Stream) -> None:
    """Update ``rides_with_weather`` whenever readings or weather data arrive.

    A stream-stream outer join would buffer an unmatched hour until the watermark passed and could
    not update it afterwards. Instead, both sides are stored, and the weeks affected by either
    side are rejoined.
    """
    rides_table = stream.workspace["live_moved_hourly"]
    weather_table = stream.workspace["weather_hourly"]

    def keep_last_loaded(
        existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return last_write_wins(
            existing_df.unionByName(updates_df), key, ["loaded_at_utc"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def select_events(event_type: str) -> DataFrame:
            return batch_df.where(F.col(event_type).isNotNull()).select(
                f"{event_type}.*"
            )

        ride_weeks, weather_weeks = run_concurrently(
            batch_df.sparkSession,
            lambda: _update_rides(stream, rides_table, select_events("reading")),
            lambda: weather_table.merge(select_events("weather"), keep_last_loaded),
        )
        weeks = ride_weeks | weather_weeks
        joined_df = _join_weather(
            rides_table.read_partitions(weeks), weather_table.read_partitions(weeks)
        )
        stream.warehouse["rides_with_weather"].replace_partitions(weeks, joined_df)

    snapshots = stage_snapshots(stream.read("station_snapshot"))
    reading_events = snapshots.select(F.struct(*_COUNT_COLUMNS).alias("reading"))
    weather_events = stream.read("weather_hourly").select(
        F.struct("*").alias("weather")
    )
    stream.run(
        reading_events.unionByName(weather_events, allowMissingColumns=True),
        process_batch,
    )


def _join_weather(hourly_rides: DataFrame, raw_weather: DataFrame) -> DataFrame:
    weather = stage_weather(raw_weather).withColumn("found", F.lit(True))
    return hourly_rides.join(weather, NETWORK_HOUR_KEY, "left").select(
        *NETWORK_HOUR_KEY,
        F.col("bikes_moved_estimate").alias("rides"),
        F.col("found").isNotNull().alias("has_weather"),
        *_WEATHER_OUTPUT_COLUMNS,
    )
