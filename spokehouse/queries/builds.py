"""Full warehouse builds, and incremental updates replayed over two runs.

In a replay, the first run sees snapshots loaded before ``earlier_run`` and the second sees all.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.clock import first_midnight_in_window, filter_since
from spokehouse.functions.stations import STATION_HOUR_KEY
from spokehouse.models import hourly, marts, rides
from spokehouse.operators.merge import OnSchemaChange
from spokehouse.plans import build, gates, incremental
from spokehouse.plans.warehouse import Warehouse, open_sources
from spokehouse.queries.inputs import AS_OF, EARLIER_RUN, moved, raw, snapshots, weather
from spokehouse.sources.raw import PointInTimeSources

# Computes a table's rows from the staged snapshots and a start time (None for the full history).
_Model = Callable[[DataFrame, datetime | None], DataFrame]


def build_all_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild all nine models and return their row counts.

    Use a full refresh to initialize a warehouse or to correct drift from incremental runs.
    """
    sources = open_sources(spark, data_dir)
    full_build = build.Build(
        Warehouse.scratch(spark), sources, as_of, full_refresh=True
    )
    full_build.run()
    return full_build.row_counts()


def refresh_all_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Replay two scheduled builds and return control totals for the three incremental tables.

    The second run recomputes only the lookback windows. Use the totals to reconcile the result
    with a full refresh.
    """
    warehouse = Warehouse.scratch(spark)
    sources = open_sources(spark, data_dir)
    build.Build(warehouse, PointInTimeSources(sources, earlier_run), earlier_run).run()
    build.Build(warehouse, sources, as_of).run()
    return build.compute_control_totals(warehouse)


def build_with_test_gates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build all models with data quality gates and return the status per network and model.

    A failed test skips downstream models for that network only, which keeps bad data off the
    dashboards without blocking the other networks.
    """
    return gates.build_with_gates(
        Warehouse.scratch(spark), open_sources(spark, data_dir), as_of
    )


def _replay_incremental(
    spark: SparkSession,
    data_dir: str,
    earlier_run: datetime,
    name: str,
    first: _Model,
    second: _Model | None = None,
    on_schema_change: OnSchemaChange = OnSchemaChange.SYNC,
) -> DataFrame:
    table = Warehouse.scratch(spark)[name]
    lookback = build.MODELS[name].lookback
    earlier_df = snapshots(spark, data_dir, earlier_run)
    full_df = snapshots(spark, data_dir)
    incremental.update(table, partial(first, earlier_df), lookback)
    incremental.update(
        table, partial(second or first, full_df), lookback, on_schema_change
    )
    return table.read()


def _replay_with_prior_hour(
    spark: SparkSession,
    data_dir: str,
    earlier_run: datetime,
    name: str,
    *models: _Model,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    sources = open_sources(spark, data_dir)
    for run_sources, model in zip(
        (PointInTimeSources(sources, earlier_run), sources), models, strict=True
    ):
        incremental.update_with_prior_hour(
            warehouse, name, run_sources, model, build.MODELS[name].lookback
        )
    return warehouse.read(name)


def docked_hourly_incremental(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return the station-hour table after an incremental update with a 48-hour lookback.

    Update cost does not grow with history, but late-arriving data outside the lookback is missed.
    """
    return _replay_incremental(
        spark, data_dir, earlier_run, "bikes_docked_hourly", hourly.bikes_docked_hourly
    )


def moved_hourly_incremental(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return hourly rides after an incremental update with a 72-hour lookback.

    This is the scheduled build's default. It is cheap, but undercounts at the window boundary.
    """

    def estimate_rides(readings: DataFrame, since: datetime | None) -> DataFrame:
        return rides.to_ride_estimates(
            rides.hourly_flows(filter_since(readings, "snapshot_ts_utc", since))
        )

    return _replay_incremental(
        spark, data_dir, earlier_run, "bikes_moved_hourly", estimate_rides
    )


def moved_hourly_incremental_exact(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return hourly rides after a 72-hour update seeded with each station's last prior hour.

    Keeping one extra row per station makes the recomputed hours match a full refresh.
    """
    models = rides.hourly_flows, rides.hourly_flows
    return _replay_with_prior_hour(
        spark, data_dir, earlier_run, "bikes_moved_hourly", *models
    )


def daily_weather_rides_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Return daily rides and rainfall after updating the latest two stored dates and later ones.

    Only days that may have been incomplete are recomputed; older days stay as published.
    """

    def compute_daily_rides(
        run_time: datetime, readings: DataFrame, since: datetime | None
    ) -> DataFrame:
        since = since or first_midnight_in_window(run_time, marts.DAILY_HISTORY_DAYS)
        flows_df = rides.hourly_flows(readings, since)
        return marts.daily_weather_rides(
            flows_df, weather(spark, data_dir, since), run_time
        )

    models = partial(compute_daily_rides, earlier_run), partial(
        compute_daily_rides, as_of
    )
    daily_df = _replay_with_prior_hour(
        spark, data_dir, earlier_run, "daily_weather_rides", *models
    )
    return daily_df.select("network_id", "date", "rides", "rain_mm")


def _with_free_docks(readings: DataFrame, since: datetime | None) -> DataFrame:
    """Compute a revised station-hour model with ``docks_available`` instead of ``capacity``."""
    hourly_df = hourly.aggregate_station_hours(readings, since)
    return hourly_df.select(*STATION_HOUR_KEY, "bikes_docked", "docks_available")


def docked_sync_columns(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return the station-hour table after a schema change, dropping the removed column.

    The table schema is synced to the model without rewriting history.
    """
    models = hourly.bikes_docked_hourly, _with_free_docks
    return _replay_incremental(
        spark,
        data_dir,
        earlier_run,
        "bikes_docked_hourly",
        *models,
        OnSchemaChange.SYNC,
    )


def docked_append_columns(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return the station-hour table after a schema change, retaining the removed column.

    Consumers of the old column keep working while the new one is populated.
    """
    models = (hourly.bikes_docked_hourly, _with_free_docks)
    policy = OnSchemaChange.APPEND
    return _replay_incremental(
        spark, data_dir, earlier_run, "bikes_docked_hourly", *models, policy
    )


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return the hours where incremental ride counts differ from a full refresh.

    Run a full refresh when the differences become frequent or large.
    """
    incremental_df = moved_hourly_incremental(spark, data_dir, earlier_run)
    return incremental.find_ride_drift(incremental_df, moved(spark, data_dir))


def docked_hourly_late_repair(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Merge all snapshots loaded since ``earlier_run`` and return the changed station hours.

    This picks up late-arriving data that the lookback misses after a long outage, at far lower
    cost than a full refresh.
    """
    table = Warehouse.scratch(spark)["bikes_docked_hourly"]
    table.replace(hourly.bikes_docked_hourly(snapshots(spark, data_dir, earlier_run)))
    raw_df = raw(spark, data_dir, "station_snapshot")
    return incremental.repair_docked_hours(table, raw_df, loaded_since=earlier_run)
