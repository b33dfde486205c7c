"""Key columns of the data model and expressions derived from a station's bike and dock counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.numeric import clamp

# Feeds assign station IDs independently, so an ID is only unique within its network.
STATION_KEY = ["network_id", "station_id"]
READING_KEY = [*STATION_KEY, "snapshot_ts_utc"]
STATION_HOUR_KEY = [*STATION_KEY, "date_hour_utc"]
NETWORK_HOUR_KEY = ["network_id", "date_hour_utc"]
NETWORK_DAY_KEY = ["network_id", "date"]


def capacity(
    bikes_col: str = "bikes_available", docks_col: str = "docks_available"
) -> Column:
    """Return bikes plus free docks, or null if either is null or the sum overflows."""
    return F.try_add(bikes_col, docks_col)


def bikes_docked() -> Column:
    """Return the bike count clamped to [0, capacity], or 0 if the capacity is null."""
    has_capacity = F.col("capacity").isNotNull()
    return F.when(
        has_capacity, clamp("bikes_available", 0, F.col("capacity"))
    ).otherwise(0)


def in_service() -> Column:
    """Check whether a reading comes from a station that is open and reports both counts."""
    return F.col("capacity") > 0


def is_unavailable() -> Column:
    """Check whether an in-service station has no available bikes or no free docks."""
    return (F.col("bikes_available") <= 0) | (F.col("docks_available") <= 0)


def availability() -> Column:
    """Classify an in-service station as ``empty``, ``full`` or ``ok``."""
    bikes = F.col("bikes_available")
    return (
        F.when(bikes <= 0, "empty")
        .when(bikes >= F.col("capacity"), "full")
        .otherwise("ok")
    )


def alert_colour() -> Column:
    """Return ``red`` if the station needs rebalancing, otherwise ``green``."""
    return F.when(availability() == "ok", "green").otherwise("red")
