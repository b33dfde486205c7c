"""Approximate aggregations over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import sketches
from spokehouse.queries.inputs import moved, snapshots


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of station occupancy by network and hour of day.

    A mean of 50% can hide many empty and full stations, which the tail quantiles reveal.
    """
    return sketches.occupancy_quantiles(snapshots(spark, data_dir))


def approx_hourly_ride_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and peak hourly rides by hour of day across all networks.

    This gives individual networks a benchmark, computed over too much data for an exact median.
    """
    return sketches.pooled_ride_trend(moved(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of reporting and unavailable stations per day and rolling week.

    This tracks feed coverage and the extent of outages in a single scan.
    """
    return sketches.active_stations(snapshots(spark, data_dir))
