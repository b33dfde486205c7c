"""Ridership peaks, off-peak periods, trends and anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import demand
from spokehouse.functions.clock import first_hour_in_window, first_midnight_in_window
from spokehouse.models.marts import DAILY_HISTORY_DAYS, RECENT_DAYS
from spokehouse.queries.inputs import AS_OF, moved


def demand_peaks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the hours of the day by demand, separately for weekdays and weekends.

    This shows whether a network's observed peaks match the rush hours assumed in planning.
    """
    return demand.demand_peaks(
        moved(spark, data_dir, first_hour_in_window(as_of, RECENT_DAYS)), as_of
    )


def maintenance_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the six-hour window of the day with the lowest demand for each network.

    Taking docks or bikes out of service in this window affects the fewest rides.
    """
    return demand.maintenance_windows(
        moved(spark, data_dir, first_hour_in_window(as_of, RECENT_DAYS)), as_of
    )


def weekly_ride_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return ride totals and week-over-week change for the last ten weeks.

    Check ``days``: a week that is still in progress or had an outage looks like a decline.
    """
    return demand.weekly_ride_trend(
        moved(spark, data_dir, demand.weekly_trend_start(as_of)), as_of
    )


def ridership_growth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each network's ridership trend over the last 90 days."""
    rides_df = moved(
        spark, data_dir, first_midnight_in_window(as_of, DAILY_HISTORY_DAYS)
    )
    return demand.ridership_growth(rides_df, as_of)


def ridership_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each network's mean ridership.

    Compare the date with known campaigns, price changes or expansions to identify the cause.
    """
    return demand.ridership_level_shift(moved(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose ride counts are outliers for their network and time slot.

    These are either real events worth investigating or bad counts that should be excluded.
    """
    return demand.demand_anomalies(moved(spark, data_dir))
