"""Divide a network into service districts for its trucks and crews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import geo
from spokehouse.operators.nearest import POSITION, find_nearest_station
from spokehouse.session import materialize

DISTRICT_M = 6000


def with_district(
    stations: DataFrame, depots: DataFrame, cell_size_m: float = DISTRICT_M
) -> DataFrame:
    """Add each station's nearest ``depot`` (its ``id`` and position) and its ``district``.

    Districts are square grid cells of side ``cell_size_m``, with one centred on the depot, and
    are named ``<depot>/<cells east>/<cells north>``. A network without a valid depot falls back
    to one with a null id at the median position of its stations. Stations with invalid
    coordinates get a null depot and district. ``stations`` is read multiple times.
    """
    latitude, longitude = map(F.col, POSITION)
    valid_stations = stations.where(geo.has_valid_coordinates(latitude, longitude))
    known_depots = depots.select("network_id", "depot_id", "lat", "lon")
    known_depots = known_depots.toDF("network_id", "station_id", *POSITION)
    known_depots = known_depots.where(geo.has_valid_coordinates(latitude, longitude))
    # An exact median keeps every distinct value in memory, so round to limit the cardinality.
    centre = (F.median(F.round(name, 3)).alias(name) for name in POSITION)
    fallbacks = (
        valid_stations.groupBy("network_id")
        .agg(*centre)
        .join(known_depots, "network_id", "left_anti")
    )
    all_depots = materialize(
        known_depots.unionByName(fallbacks, allowMissingColumns=True), "depots"
    )

    nearest = find_nearest_station(valid_stations, all_depots, ["network_id"])
    depot = F.struct(
        F.col("nearest.station_id").alias("id"), *(f"nearest.{n}" for n in POSITION)
    )
    cells_per_degree = math.radians(geo.EARTH_RADIUS_M) / cell_size_m
    east = F.pmod(longitude - F.col("nearest.longitude") + 180, F.lit(360)) - 180
    east, north = east * F.cos(F.radians(latitude)), latitude - F.col(
        "nearest.latitude"
    )
    cell = (F.floor(degrees * cells_per_degree + 0.5) for degrees in (east, north))
    depot_label = F.coalesce(
        F.col("nearest.station_id").cast("string"), F.lit("centre")
    )
    assignments = nearest.withColumns(
        {"depot": depot, "district": F.concat_ws("/", depot_label, *cell)}
    )
    return stations.join(assignments.drop("nearest"), ["network_id", *POSITION], "left")
