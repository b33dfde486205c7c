"""Identify stations that need rebalancing and the stations that can supply them."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.demand import EVENING_RUSH, MORNING_RUSH
from spokehouse.functions import clock, geo
from spokehouse.functions.numeric import rounded_ratio
from spokehouse.functions.stations import STATION_KEY, availability, in_service
from spokehouse.models.hourly import aggregate_station_hours
from spokehouse.models.marts import RECENT_DAYS
from spokehouse.operators.components import connected_components
from spokehouse.operators.latest import latest
from spokehouse.operators.nearest import MAX_LEAF_SIZE, POSITION, find_nearest_station
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

RUSH_PERIODS = {"morning": MORNING_RUSH, "evening": EVENING_RUSH}


def latest_located_stations(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest snapshot if it is in service and has valid coordinates.

    The result is materialized because the spatial searches read it many times.
    """
    latest_snapshots = latest(snapshots.drop("name"), STATION_KEY, "snapshot_ts_utc")
    is_valid = in_service() & geo.has_valid_coordinates(
        F.col("latitude"), F.col("longitude")
    )
    return materialize(latest_snapshots.where(is_valid), "stations")


def rush_hour_prepositioning(
    snapshots: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate how many bikes to deliver to each station before a weekday rush period.

    The estimate is the mean net outflow between the hour before the rush and its last hour.
    Negative values mean bikes should be removed.
    """
    pre_rush_hours = [start - 1 for start, _ in RUSH_PERIODS.values()]
    rush_end_hours = [end for _, end in RUSH_PERIODS.values()]
    is_weekday = ~clock.is_weekend(clock.utc_date("snapshot_ts_utc"))
    rush_snapshots = snapshots.where(
        is_weekday
        & clock.hour_of_day("snapshot_ts_utc").isin(*pre_rush_hours, *rush_end_hours)
    )
    hourly = aggregate_station_hours(
        rush_snapshots, clock.first_midnight_in_window(as_of, days)
    )

    hour = clock.hour_of_day("date_hour_utc")
    rush = F.when(hour <= MORNING_RUSH[1], "morning").otherwise("evening").alias("rush")
    rush_changes = (
        hourly.where(F.col("capacity").isNotNull())
        .groupBy(*STATION_KEY, rush, clock.utc_date("date_hour_utc"))
        .agg(
            F.max(F.when(hour.isin(pre_rush_hours), F.col("bikes_docked"))).alias(
                "before"
            ),
            F.max(F.when(hour.isin(rush_end_hours), F.col("bikes_docked"))).alias(
                "after"
            ),
        )
        .withColumn("change", F.col("after") - F.col("before"))
        .where(F.col("change").isNotNull())
    )
    return rush_changes.groupBy(*STATION_KEY, "rush").agg(
        F.count("*").alias("days"),
        F.avg("change").alias("avg_change"),
        rounded_ratio(-F.sum("change"), F.count("*"), 0)
        .cast("int")
        .alias("bikes_to_bring"),
        F.count_if(F.col("after") == 0).alias("days_run_out"),
    )


def nearest_relief_station(
    stations: DataFrame, leaf_size: int = MAX_LEAF_SIZE
) -> DataFrame:
    """Match each empty or full station to the nearest relief station in its network.

    A station can supply bikes if it has more bikes than free docks, and accept them if it has fewer.
    """
    unavailable = stations.withColumn("state", availability()).where(
        F.col("state") != "ok"
    )
    bikes = F.col("bikes_available")
    docks = F.col("docks_available")
    relieved_state = F.when(bikes > docks, "empty").otherwise("full")
    candidates = stations.where(bikes != docks).withColumn("state", relieved_state)

    group_keys = ["network_id", "state"]
    matches = find_nearest_station(
        unavailable, candidates, group_keys, leaf_size=leaf_size
    ).select(
        *group_keys,
        *POSITION,
        F.col("nearest.station_id").alias("relief_station_id"),
        "nearest.distance_m",
    )
    inventory = stations.select(
        "network_id",
        F.col("station_id").alias("relief_station_id"),
        bikes.alias("relief_free_bikes"),
    )
    relief_stations = matches.join(inventory, ["network_id", "relief_station_id"])
    return unavailable.join(relief_stations, [*group_keys, *POSITION], "left").select(
        *STATION_KEY, "state", "relief_station_id", "distance_m", "relief_free_bikes"
    )


def rebalancing_zones(stations: DataFrame, hop_m: int = 500) -> DataFrame:
    """Group each network's stations into zones connected by hops of at most ``hop_m``.

    Stations in a cubic grid cell with a diagonal of one hop are always connected, so the graph
    uses cells as nodes and stays small regardless of station density.
    """
    station_cells = (
        stations.withColumns(geo.cartesian(*POSITION))
        .withColumn("cube", geo.grid_cell(hop_m / math.sqrt(3)))
        .withColumn("node", _cell_key(F.col("cube")[axis] for axis in geo.AXES))
    )
    components = connected_components(_find_linked_cells(station_cells, hop_m))
    station_zones = station_cells.join(components, "node", "left").select(
        *STATION_KEY,
        "bikes_available",
        "capacity",
        F.coalesce("component", "node").alias("zone"),
    )
    station_zones = materialize(station_zones, "zones")
    zone_totals = station_zones.groupBy("zone").agg(
        F.min("station_id").alias("zone_id"),
        F.count("*").alias("zone_stations"),
        F.sum("bikes_available").alias("zone_bikes"),
        F.sum("capacity").alias("zone_capacity"),
    )
    zone_members = station_zones.select(*STATION_KEY, "zone")
    return salted_join(zone_members, zone_totals, ["zone"], spread=["station_id"]).drop(
        "zone"
    )


def _cell_key(coordinates: Iterable[Column]) -> Column:
    return F.concat_ws("/", "network_id", *coordinates)


def _find_linked_cells(stations: DataFrame, hop_m: int) -> DataFrame:
    """Return the cell pairs ``(a, b)`` whose closest stations are at most ``hop_m`` apart."""
    cells = stations.groupBy("network_id", "cube", "node").agg(
        geo.bounding_box().alias("box"), F.min(F.struct(*POSITION)).alias("sample")
    )
    # A hop spans less than two cells. Use only forward offsets so each pair is generated once.
    offsets = [
        f"array{delta}"
        for delta in product(range(-2, 3), repeat=3)
        if delta > (0, 0, 0)
    ]
    neighbour = _cell_key(
        F.col("cube")[axis] + F.col("step")[i] for i, axis in enumerate(geo.AXES)
    )
    sample_dist_m = geo.distance_m(
        *(f"{side}_sample.{name}" for side in "ab" for name in POSITION)
    )
    candidate_pairs = materialize(
        cells.toDF("network_id", "cube", "a", "a_box", "a_sample")
        .withColumn("step", F.explode(F.expr(f"array({', '.join(offsets)})")))
        .withColumn("b", neighbour)
        .join(cells.select("node", "box", "sample").toDF("b", "b_box", "b_sample"), "b")
        .where(geo.box_distance_m(F.col("a_box"), F.col("b_box")) <= hop_m)
        .select("a", "b", (sample_dist_m <= hop_m).alias("is_proven")),
        "close-cells",
    )

    # Fall back to a nearest-neighbour search when the two cells' sample points are too far apart.
    unresolved = candidate_pairs.where(~F.col("is_proven"))
    origins = unresolved.join(
        stations.select(F.col("node").alias("a"), *POSITION).distinct(), "a"
    )
    matches = find_nearest_station(
        origins, stations.withColumnRenamed("node", "b"), ["b"], hop_m
    )
    matched_pairs = (
        origins.join(matches, ["b", *POSITION], "left_semi").select("a", "b").distinct()
    )
    return candidate_pairs.where("is_proven").select("a", "b").union(matched_pairs)
