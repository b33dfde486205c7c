"""Fleet sizes and reporting coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import fleet
from spokehouse.queries.inputs import AS_OF, snapshots


def fleet_size_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window_days: int = fleet.WINDOW_DAYS,
    quantile: float = fleet.QUANTILE,
    min_coverage: float = fleet.MIN_COVERAGE,
) -> DataFrame:
    """Estimate each network's fleet size as a high quantile of its hourly docked bike totals.

    Feeds do not report fleet size, but nearly all bikes are docked when demand is lowest.
    Only hours that meet ``min_coverage`` are used.
    """
    snapshots_df = snapshots(spark, data_dir)
    return fleet.fleet_size_estimate(
        snapshots_df, as_of, window_days, quantile, min_coverage
    )


def fleet_size_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's daily fleet size over a rolling seven-day window.

    Step increases indicate bike deliveries; a gradual decline indicates theft or a repair backlog.
    """
    return fleet.fleet_size_rolling(snapshots(spark, data_dir))


def hourly_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of stations reporting per network and hour.

    Network totals are unreliable for hours with low coverage.
    """
    return fleet.hourly_station_coverage(snapshots(spark, data_dir))
