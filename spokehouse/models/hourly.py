"""Aggregate snapshots to one row per station and hour.

Snapshots are pre-aggregated to one row per station and day before any shuffle. Rows per station
are then bounded by the date range, so a window partitioned by station is safe at any reporting
frequency. A day's hourly rows are adjacent, so their keys compress well in later shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import percentage, safe_divide
from spokehouse.functions.stations import (
    STATION_KEY,
    STATION_HOUR_KEY,
    bikes_docked,
    capacity,
)
from spokehouse.operators import slots

# Each 32-bit count is encoded as a positive integer; 0 is reserved for null.
_CODES, _CODE_OF_ZERO = 2**32 + 1, 2**31 + 1
# Timestamps are offsets from the middle of the hour, so they fit in 64 bits with an encoded count.
_HALF_HOUR_MICROS = clock.HOUR // clock.MICROSECOND // 2


def aggregate_station_hours(
    snapshots: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return the latest snapshot per station and reported hour, starting from ``since``.

    The latest snapshot is used even if its counts are null. Each row has the bike and dock counts,
    ``capacity``, ``bikes_docked``, ``last_snapshot_ts`` and the hour's number of ``snapshots``.
    """
    start = since and clock.ceil_time(since, clock.HOUR)
    recent = clock.filter_since(snapshots, "snapshot_ts_utc", start)
    # Snapshots with a null timestamp are grouped under hour 0 of a null date.
    with_hour = slots.with_date_and_hour(recent, "snapshot_ts_utc").fillna({"hour": 0})
    encoded_counts = {
        "bikes": _encode_timed_count("bikes_available"),
        "docks": _encode_timed_count("docks_available"),
    }
    hourly_aggs = {
        "bikes": "max(bikes)",
        "docks": "max(docks)",
        "snapshots": "count(*)",
    }
    pivoted = slots.pivot_hours(
        with_hour.withColumns(encoded_counts), STATION_KEY, **hourly_aggs
    )
    hourly = slots.unpivot_hours(pivoted, *hourly_aggs).select(
        *STATION_HOUR_KEY,
        _decode_count("bikes").alias("bikes_available"),
        _decode_count("docks").alias("docks_available"),
        _decode_timestamp("bikes").alias("last_snapshot_ts"),
        "snapshots",
    )
    return hourly.withColumn("capacity", capacity()).withColumn(
        "bikes_docked", bikes_docked()
    )


def bikes_docked_hourly(
    snapshots: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return docked bikes and capacity from the latest snapshot per station and hour."""
    return aggregate_station_hours(snapshots, since).select(
        *STATION_HOUR_KEY, "bikes_docked", "capacity"
    )


def station_hourly_occupancy(snapshots: DataFrame) -> DataFrame:
    """Compute occupancy per station and hour, as a non-null ratio and as a percentage."""
    return aggregate_station_hours(snapshots).select(
        *STATION_HOUR_KEY,
        "snapshots",
        "bikes_docked",
        "capacity",
        safe_divide("bikes_docked", F.greatest("capacity", F.lit(0))).alias(
            "occupancy_ratio"
        ),
        percentage("bikes_docked", "capacity").alias("occupancy_pct"),
    )


def compute_station_deltas(station_hours: DataFrame) -> DataFrame:
    """Compute the change in docked bikes since each station's previous hour, across any gaps."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("date_hour_utc")
    elapsed_hours = clock.elapsed(
        F.lag("date_hour_utc").over(station_window), "date_hour_utc", clock.HOUR
    )
    deltas = station_hours.select(
        *STATION_HOUR_KEY,
        "bikes_docked",
        (F.col("bikes_docked") - F.lag("bikes_docked").over(station_window)).alias(
            "delta"
        ),
        elapsed_hours.cast("int").alias("hours_since_previous"),
    )
    delta = F.col("delta")
    return deltas.withColumns(
        {"arrivals": _clip_at_zero(delta), "departures": _clip_at_zero(-delta)}
    )


def _encode_timed_count(count_col: str) -> Column:
    """Pack a timestamp and count into one long that is largest for the hour's latest snapshot.

    ``max`` over it needs half the buffer fields of ``max_by``, so a full day of aggregates stays
    within Spark's codegen limits.
    """
    micros = F.pmod(F.unix_micros("snapshot_ts_utc"), F.lit(2 * _HALF_HOUR_MICROS))
    code = F.coalesce(F.col(count_col).cast("long") + _CODE_OF_ZERO, F.lit(0))
    return F.coalesce((micros - _HALF_HOUR_MICROS) * _CODES + code, F.lit(0))


def _decode_count(encoded_col: str) -> Column:
    code = F.pmod(encoded_col, F.lit(_CODES))
    return F.when(code > 0, code - _CODE_OF_ZERO).cast("int")


def _decode_timestamp(encoded_col: str) -> Column:
    offset_micros = F.expr(
        f"({encoded_col} - pmod({encoded_col}, {_CODES})) div {_CODES}"
    )
    return F.timestamp_micros(
        F.unix_micros("date_hour_utc") + _HALF_HOUR_MICROS + offset_micros
    )


def _clip_at_zero(delta: Column) -> Column:
    return F.when(delta < 0, 0).otherwise(delta)
