"""Shared query inputs and default timestamps."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import hourly, rides, staging
from spokehouse.plans.warehouse import Warehouse, open_sources
from spokehouse.sources.raw import PointInTimeSources
from spokehouse.sources.schemas import OPTIONAL_TABLES, RAW_SCHEMAS

log = logging.getLogger(__name__)

# Default report time, and the time of the first run in a two-run replay.
AS_OF = datetime(2026, 1, 19, 12, tzinfo=UTC)
EARLIER_RUN = datetime(2026, 1, 15, 10, 25, tzinfo=UTC)


def raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    sources = open_sources(spark, data_dir)
    if table_name in OPTIONAL_TABLES and not sources.has(table_name):
        log.warning("There is no %s in %s; it is taken as empty", table_name, data_dir)
        return spark.createDataFrame([], RAW_SCHEMAS[table_name]).limit(0)
    return sources.read(table_name)


def output_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Return the warehouse for a query's side outputs and log its location.

    Uses ``path`` if given, otherwise a new scratch directory.
    """
    warehouse = Warehouse(spark, path) if path else Warehouse.scratch(spark)
    log.info("Storing tables in %s", warehouse.root)
    return warehouse


def snapshots(
    spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
) -> DataFrame:
    """Return the staged snapshots, optionally only those visible to a run at ``loaded_before``."""
    sources = open_sources(spark, data_dir)
    run_sources = (
        PointInTimeSources(sources, loaded_before) if loaded_before else sources
    )
    return staging.stage_snapshots(run_sources.read("station_snapshot"))


def weather(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return staging.stage_weather(
        open_sources(spark, data_dir).read("weather_hourly", since)
    )


def docked(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return hourly.bikes_docked_hourly(snapshots(spark, data_dir), since)


def moved(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return rides.hourly_flows(snapshots(spark, data_dir), since)
