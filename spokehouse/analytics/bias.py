"""Bias of the published ride estimate relative to the underlying readings.

The estimate is biased in both directions. It overcounts because a reading with an unknown count is
treated as an empty station, creating false departures and arrivals. It undercounts because only
one reading per hour is used, so departures and arrivals within the hour cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import (
    NETWORK_HOUR_KEY,
    READING_KEY,
    STATION_KEY,
    STATION_HOUR_KEY,
    bikes_docked,
    in_service,
)

# Sentinel bike counts that feeds send for an unknown value and for a sensor fault.
FAULT_CODES = [-1, 255]


def ride_estimate_bias(snapshots: DataFrame) -> DataFrame:
    """Compute the published and corrected ride estimates per network and day.

    The correction subtracts ``phantom_rides``, which disappear when invalid readings are skipped,
    and adds ``hidden_rides``, which appear when every valid reading is compared with the previous
    one. All three estimates come from a single scan.
    """
    station_window = Window.partitionBy(*STATION_KEY).orderBy("date_hour_utc")
    previous_closing = F.lag("closing").over(station_window)
    forward_filled = F.last("closing", ignorenulls=True).over(station_window)
    deltas = _aggregate_station_hours(snapshots).withColumns(
        {"own": F.col("closing"), "closing": forward_filled}
    )
    deltas = deltas.withColumns(
        {
            "published": F.col("level") - F.lag("level").over(station_window),
            "sound": F.col("own") - previous_closing,
            "entry": F.col("opening") - previous_closing,
        }
    )

    def sum_columns(*cols: Column | str) -> Column:
        return sum(F.coalesce(F.sum(col), F.lit(0)) for col in cols)

    def estimate_rides(gross: Column, net: Column) -> Column:
        return ((gross + F.abs(net)) / 2).cast("long")

    known_deltas = deltas.dropna(how="all", subset=["published", "gross"])
    hourly_estimates = known_deltas.groupBy(*NETWORK_HOUR_KEY).agg(
        *(
            estimate_rides(sum_columns(F.abs(name)), sum_columns(name)).alias(name)
            for name in ("published", "sound")
        ),
        estimate_rides(
            sum_columns(F.abs("entry"), "gross"), sum_columns("entry", "net")
        ).alias("fine"),
    )
    published_rides = F.sum("published")
    valid_rides = F.sum("sound")
    corrected_rides = F.sum("fine")
    return hourly_estimates.groupBy(
        "network_id", clock.utc_date("date_hour_utc").alias("date")
    ).agg(
        published_rides.alias("rides"),
        (published_rides - valid_rides).alias("phantom_rides"),
        (corrected_rides - valid_rides).alias("hidden_rides"),
        corrected_rides.alias("corrected_rides"),
    )


def _aggregate_station_hours(snapshots: DataFrame) -> DataFrame:
    """Aggregate readings to one row per station and hour.

    Each row has the published bike count (``level``), the first and last valid counts, and the
    gross and net change across valid readings.
    """
    is_valid = in_service() & ~F.col("bikes_available").isin(FAULT_CODES)
    readings = snapshots.select(
        *READING_KEY,
        clock.truncate_to_hour("snapshot_ts_utc").alias("date_hour_utc"),
        bikes_docked().alias("level"),
        is_valid.alias("is_sound"),
    )
    hour_window = Window.partitionBy(*STATION_HOUR_KEY).orderBy(
        "is_sound", "snapshot_ts_utc"
    )
    valid_level = F.when(F.col("is_sound"), F.col("level"))
    valid_ts = F.when(F.col("is_sound"), F.col("snapshot_ts_utc"))
    deltas = readings.withColumn(
        "delta", valid_level - F.lag(valid_level).over(hour_window)
    )
    return deltas.groupBy(*STATION_HOUR_KEY).agg(
        F.max_by("level", "snapshot_ts_utc").alias("level"),
        F.min_by("level", valid_ts).alias("opening"),
        F.max_by("level", valid_ts).alias("closing"),
        F.sum(F.abs("delta")).alias("gross"),
        F.sum("delta").alias("net"),
    )
