"""Staging models that standardise raw column names for downstream use. Values are unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import instant
from spokehouse.functions.stations import STATION_KEY, capacity
from spokehouse.sources.schemas import WEATHER_MEASURES

# SQL predicate that selects the raw readings to stage.
IS_STAGED = "station_id IS NOT NULL"


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Stage readings that have a station id, deriving capacity from the bike and dock counts."""
    return raw.where(IS_STAGED).select(*snapshot_columns())


def snapshot_columns() -> list[Column | str]:
    return [
        *STATION_KEY,
        "name",
        "snapshot_ts_utc",
        F.col("free_bikes").alias("bikes_available"),
        F.col("empty_slots").alias("docks_available"),
        capacity("free_bikes", "empty_slots").alias("capacity"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    ]


def stage_weather(raw: DataFrame) -> DataFrame:
    """Stage weather with one row per network and hour, including forecast hours."""
    return raw.where(F.col("ts_utc").isNotNull()).select(
        "network_id",
        F.col("ts_utc").alias("date_hour_utc"),
        *WEATHER_MEASURES,
        "loaded_at_utc",
    )


def is_forecast(as_of: datetime) -> Column:
    """Return whether a staged weather hour is later than ``as_of`` or its load time."""
    return F.col("date_hour_utc") > F.least("loaded_at_utc", instant(as_of))
