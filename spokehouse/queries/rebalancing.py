"""Queries for planning bike rebalancing between stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import moves, rebalancing, routes
from spokehouse.functions.stations import STATION_KEY
from spokehouse.operators.districts import DISTRICT_M, with_district
from spokehouse.operators.latest import latest
from spokehouse.queries.inputs import AS_OF, raw, snapshots
from spokehouse.session import materialize


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing.latest_located_stations(snapshots(spark, data_dir))


def rush_hour_prepositioning(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the number of bikes to add or remove at each station before each weekday rush.

    Rush-hour demand recurs, so trucks can rebalance before stations run out.
    """
    return rebalancing.rush_hour_prepositioning(snapshots(spark, data_dir), as_of)


def nearest_relief_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each empty or full station, find the nearest one that can supply or accept bikes.

    Use this to redirect riders or to pick the shortest truck trip.
    """
    return rebalancing.nearest_relief_station(_stations(spark, data_dir))


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by hops of at most 500 metres into zones, with bike and dock totals.

    A zone that is about half full can be rebalanced internally; others need cross-zone transfers.
    """
    return rebalancing.rebalancing_zones(_stations(spark, data_dir))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike moves from surplus to deficit stations within a kilometre, nearest first."""
    return moves.rebalancing_moves(_stations(spark, data_dir))


def rebalancing_truck_routes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    truck: routes.Truck = routes.Truck(),
    district_m: float = DISTRICT_M,
) -> DataFrame:
    """Plan truck routes from the depots to rebalance stations before the next two rush periods.

    Also reports the number of trucks and bikes required, and why each unvisited station is skipped.
    """
    latest_readings = materialize(
        latest(snapshots(spark, data_dir), STATION_KEY, "snapshot_ts_utc"), "stations"
    )
    stations = with_district(
        latest_readings, raw(spark, data_dir, "truck_depots"), district_m
    )
    prepositioning = rush_hour_prepositioning(spark, data_dir, as_of)
    return routes.truck_routes(
        routes.service_needs(stations, prepositioning, as_of, truck), truck
    )
