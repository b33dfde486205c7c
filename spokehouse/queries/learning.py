"""Forecasting, risk prediction and station clustering queries trained on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc
from spokehouse.functions.stations import STATION_KEY
from spokehouse.learning import demand, deployment, outage, repairs, targets, usage
from spokehouse.models import hourly
from spokehouse.models.rides import to_ride_estimates
from spokehouse.operators.districts import DISTRICT_M
from spokehouse.operators.latest import latest
from spokehouse.queries.inputs import (
    AS_OF,
    docked,
    moved,
    output_warehouse,
    raw,
    snapshots,
    weather,
)
from spokehouse.session import materialize, run_concurrently

# Backtests train on data before this cutoff and are evaluated on the rest.
TRAIN_UNTIL = datetime(2026, 1, 12, tzinfo=UTC)
TARGET_ROUNDS = 8


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    train_until: datetime = TRAIN_UNTIL,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the last week's actual and predicted hourly rides, and write ``demand_outlook``.

    The week is held out from training, so its errors indicate how reliable the outlook is.
    """
    rides = materialize(to_ride_estimates(moved(spark, data_dir)), "rides")
    weather_df = weather(spark, data_dir)
    store = output_warehouse(spark, warehouse)
    backtest, _ = run_concurrently(
        spark,
        lambda: demand.predict_rides(rides, weather_df, train_until),
        lambda: store["demand_outlook"].replace(
            demand.demand_outlook(rides, weather_df, as_of)
        ),
    )
    return backtest


def demand_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict rides for every future hour that has a weather forecast."""
    return demand.demand_outlook(
        moved(spark, data_dir), weather(spark, data_dir), as_of
    )


def station_outage_risk(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the risk that a healthy station is empty or full three hours later.

    Each row includes the actual outcome. Three hours is enough lead time for a truck to prevent
    the outage.
    """
    risks = outage.outage_risk(snapshots(spark, data_dir), train_until)
    return risks.where(F.col("outage").isNotNull())


def station_usage_clusters(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Assign stations to four clusters by weekday occupancy, and write ``usage_profiles``.

    Stations that empty in the morning and those that fill up need opposite rebalancing.
    """
    assignments = usage.assign_clusters(usage.weekday_profiles(docked(spark, data_dir)))
    store = output_warehouse(spark, warehouse)
    mean_profiles = store.publish("usage_profiles", usage.mean_profiles(assignments))
    return usage.with_distances(assignments, mean_profiles)


def predictive_maintenance_schedule(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    min_risk: float = repairs.MIN_RISK,
    district_m: float = DISTRICT_M,
) -> DataFrame:
    """Schedule visits to faulty or at-risk stations in the coming week's low-demand hours.

    ``reason`` distinguishes predicted faults from existing ones.
    """
    readings = snapshots(spark, data_dir)
    weather_df = weather(spark, data_dir)
    tickets, depots = (
        raw(spark, data_dir, name) for name in ("repair_tickets", "truck_depots")
    )
    risks, rides = run_concurrently(
        spark,
        lambda: repairs.repair_risk(
            hourly.aggregate_station_hours(readings), weather_df, tickets, as_of
        ),
        lambda: materialize(to_ride_estimates(moved(spark, data_dir)), "rides"),
    )
    due_df = repairs.select_stations_due(risks, as_of, min_risk)
    slots = repairs.low_demand_slots(
        due_df.select("network_id").distinct(), rides, weather_df, as_of
    )
    locations = latest(readings.drop("name"), STATION_KEY, "snapshot_ts_utc")
    return repairs.schedule_visits(due_df, locations, depots, slots, district_m)


def weather_aware_deployment(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    train_until: datetime = TRAIN_UNTIL,
    warehouse: str | None = None,
) -> DataFrame:
    """Return last week's rush-hour bike requirements per station, and write ``deployment_outlook``.

    Includes both the weather-adjusted and baseline requirements to show what the forecast saves.
    """
    readings = snapshots(spark, data_dir)
    weather_df = weather(spark, data_dir)
    rush_stats, stations = run_concurrently(
        spark,
        lambda: materialize(deployment.station_rush_stats(readings), "rushes"),
        lambda: materialize(readings.select(*STATION_KEY).distinct(), "stations"),
    )
    outlook_table = output_warehouse(spark, warehouse)["deployment_outlook"]
    backtest, _ = run_concurrently(
        spark,
        lambda: deployment.deployment_plan(
            rush_stats, weather_df, as_utc(train_until).date()
        ),
        lambda: outlook_table.replace(
            deployment.deployment_outlook(rush_stats, stations, weather_df, as_of)
        ),
    )
    return backtest


def ridership_growth_targets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    mondays: Sequence[date] = (),
    horizon_weeks: int = 4,
    warehouse: str | None = None,
) -> DataFrame:
    """Return weekly ride targets with prediction intervals and actual outcomes.

    Targets are set on the given ``mondays``, by default the last eight up to ``as_of``. Those set
    on the latest Monday are also written to ``growth_targets``.
    """
    today = as_utc(as_of).date()
    mondays = mondays or [
        today - timedelta(today.weekday() + 7 * n) for n in range(TARGET_ROUNDS)
    ]
    rides = moved(
        spark, data_dir, as_utc(min(mondays) - timedelta(weeks=targets.HISTORY_WEEKS))
    )
    all_targets = materialize(
        targets.growth_targets(rides, mondays, horizon_weeks), "targets"
    )
    latest_targets = all_targets.where(F.col("set_on") == F.lit(max(mondays)))
    output_warehouse(spark, warehouse)["growth_targets"].replace(latest_targets)
    return all_targets
