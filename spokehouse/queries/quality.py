"""Data quality, source freshness and feed health queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import bias, feeds
from spokehouse.plans import quality
from spokehouse.plans.incremental import DOCKED_LOOKBACK
from spokehouse.plans.warehouse import Warehouse, open_sources
from spokehouse.queries.inputs import AS_OF, raw, snapshots


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen declared data quality checks and return the failure count for each.

    All checks run even if one fails, so a single report covers every failure.
    """
    report = quality.run_checks(
        quality.get_models_to_test(open_sources(spark, data_dir))
    )
    return Warehouse.scratch(spark).publish("test_report", report)


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the data quality checks, so failures can be traced."""
    failed_rows = quality.failed_check_rows(
        quality.get_models_to_test(open_sources(spark, data_dir))
    )
    return Warehouse.scratch(spark).publish("failed_check_rows", failed_rows)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each network's station and weather data against the freshness thresholds.

    A stalled feed raises no error by itself; its dashboards just stop updating.
    """
    report = quality.source_freshness(open_sources(spark, data_dir), as_of)
    return Warehouse.scratch(spark).publish("freshness_report", report)


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load delays and count readings that miss the hourly table's lookback window.

    This shows whether the lookback is long enough and which networks need reprocessing.
    """
    readings = raw(spark, data_dir, "station_snapshot")
    return feeds.late_snapshot_report(readings, DOCKED_LOOKBACK.span)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in each station's readings and flag the network-wide ones.

    ``scope`` indicates whether to contact a station technician or the feed operator.
    """
    return feeds.feed_gaps(snapshots(spark, data_dir))


def stuck_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a day or more in which a station's counts did not change.

    Such a station passes every data quality check but is likely closed or has a failed sensor.
    """
    return feeds.stuck_stations(snapshots(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reading keys, distinguishing exact duplicates from conflicting values.

    This explains rejected batches and shows where a value depends on delivery order.
    """
    return feeds.duplicate_key_report(raw(spark, data_dir, "station_batches"))


def reported_capacity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose reported capacity differs from available bikes plus free docks.

    The difference is usually due to broken docks or bikes, which the derived capacity cannot show.
    """
    return feeds.reported_capacity_mismatches(raw(spark, data_dir, "station_polls"))


def feed_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each field in the station and weather responses, per network."""
    polls = raw(spark, data_dir, "station_polls"), raw(spark, data_dir, "weather_polls")
    return feeds.feed_field_coverage(*polls)


def ride_estimate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spurious rides (from invalid counts) and missed rides in each day's estimate."""
    return bias.ride_estimate_bias(snapshots(spark, data_dir))
