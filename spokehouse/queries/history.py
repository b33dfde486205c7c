"""The current station dimension and its SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import history
from spokehouse.plans.history import backfill_station_history, snapshot_stations
from spokehouse.plans.warehouse import Warehouse, open_sources
from spokehouse.queries.inputs import snapshots

SNAPSHOT_RUNS = (
    datetime(2025, 12, 20, tzinfo=UTC),
    datetime(2026, 1, 5, tzinfo=UTC),
    datetime(2026, 1, 15, tzinfo=UTC),
    datetime(2026, 1, 20, tzinfo=UTC),
)
AUDIT_MONDAYS = tuple(
    datetime(2025, 10, 13, tzinfo=UTC) + timedelta(weeks=n) for n in range(15)
)


def latest_station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, capacity and location from its latest complete snapshot.

    Reports join to this dimension, and each history run compares against it to detect changes.
    """
    return history.latest_station_attributes(snapshots(spark, data_dir))


def station_capacity_history(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = SNAPSHOT_RUNS
) -> DataFrame:
    """Return the SCD Type 2 history of capacity, name and location recorded at ``run_times``.

    It preserves what was known at each run, even if the source data is corrected later.
    """
    warehouse = Warehouse.scratch(spark)
    snapshot_stations(warehouse, open_sources(spark, data_dir), run_times)
    return warehouse.read("station_capacity_history")


def station_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the complete SCD Type 2 history from all station snapshots.

    This covers the period before the first history run and captures changes reverted between runs.
    """
    return backfill_station_history(
        Warehouse.scratch(spark), snapshots(spark, data_dir)
    )


def station_attributes_as_of(
    spark: SparkSession, data_dir: str, audit_times: Sequence[datetime] = AUDIT_MONDAYS
) -> DataFrame:
    """Return every station's attributes as of each audit time.

    Use this point-in-time lookup to validate historical reports.
    """
    versions_df = history.build_station_versions(snapshots(spark, data_dir))
    return history.station_attributes_as_of(versions_df, audit_times)
