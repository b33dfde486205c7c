"""An exact geospatial nearest-neighbour join that avoids comparing all pairs.

Candidates are aggregated into progressively finer grid cells. Any candidate in a cell gives an
upper bound on the distance from a query point, and the cell's bounding box gives a lower bound,
so cells that cannot contain the nearest neighbour are pruned. Once a cell is small enough, its
candidates are compared directly. Stations at the same position are deduplicated into one site.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import geo
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

POSITION = ["latitude", "longitude"]
MAX_LEAF_SIZE = 128

_ROOT_CELL_SIZE_M = 2.0**24
_SPLIT_FACTOR = 4
_POINT_TOLERANCE_M = 0.01


def find_nearest_station(
    query_points: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    within_m: int | None = None,
    leaf_size: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Find the nearest candidate in the same group for each position in ``query_points``.

    Returns ``group_cols``, the position and ``nearest``, a struct of ``distance_m``,
    ``station_id``, ``latitude`` and ``longitude``. Ties in whole metres go to the smallest id.
    Positions with no candidate, or none ``within_m``, are omitted. Both inputs are read multiple
    times and should be cheap to read.
    """
    point_key = [*group_cols, *POSITION]
    coordinates = geo.cartesian(*POSITION)
    sites = (
        candidates.groupBy(*point_key)
        .agg(F.struct(F.min("station_id").alias("station_id"), *POSITION).alias("site"))
        .withColumns(coordinates)
    )
    parent_size = cell_size = _ROOT_CELL_SIZE_M
    frontier = (
        query_points.withColumns(coordinates)
        .select(*point_key, geo.grid_cell(cell_size).alias("outer"))
        .distinct()
        .withColumn("reach", F.lit(within_m).cast("long"))
    )
    is_leaf = (F.col("sites") <= leaf_size) | (F.col("extent") < _POINT_TOLERANCE_M)

    candidate_pairs = []
    while True:
        cell = geo.grid_cell(cell_size).alias("cell")
        cells = sites.groupBy(
            *group_cols, geo.grid_cell(parent_size).alias("outer"), cell
        ).agg(
            F.count("*").alias("sites"),
            geo.bounding_box().alias("box"),
            F.min("site").alias("site"),
        )
        candidate_cells = materialize(
            _find_candidate_cells(frontier, cells, group_cols), "nearest"
        )
        leaves = candidate_cells.where(is_leaf).select(*point_key, "cell", "reach")
        cell_sites = sites.select(*group_cols, cell, "site")
        candidate_pairs.append(
            salted_join(leaves, cell_sites, [*group_cols, "cell"], spread=POSITION)
        )

        max_extent = candidate_cells.where(~is_leaf).agg(F.max("extent")).first()[0]
        if max_extent is None:
            return _select_nearest(
                reduce(DataFrame.unionByName, candidate_pairs), point_key
            )
        frontier = candidate_cells.where(~is_leaf).select(
            *point_key, F.col("cell").alias("outer"), "reach"
        )
        # Cell sizes are powers of two, so the grids nest and levels that split nothing are skipped.
        parent_size = cell_size
        cell_size = 2.0 ** math.ceil(math.log2(max_extent)) / _SPLIT_FACTOR


def _distance_to_site() -> Column:
    return geo.distance_m(*POSITION, "site.latitude", "site.longitude")


def _find_candidate_cells(
    frontier: DataFrame, cells: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    point_key = [*group_cols, *POSITION]
    search_radius = F.least(
        "reach", F.min(_distance_to_site()).over(Window.partitionBy(*point_key))
    )
    return (
        salted_join(frontier, cells, [*group_cols, "outer"], spread=POSITION)
        .withColumn("reach", search_radius)
        .withColumns(geo.cartesian(*POSITION))
        .where(geo.box_distance_m(geo.point_box(), F.col("box")) <= F.col("reach"))
        .select(
            *point_key,
            "cell",
            "reach",
            "sites",
            geo.longest_side_m(F.col("box")).alias("extent"),
        )
    )


def _select_nearest(pairs: DataFrame, point_key: Sequence[str]) -> DataFrame:
    distances = pairs.withColumn("distance_m", _distance_to_site())
    nearest = F.struct(
        "distance_m", "site.station_id", "site.latitude", "site.longitude"
    )
    within_radius = distances.where(F.col("distance_m") <= F.col("reach"))
    return within_radius.groupBy(*point_key).agg(F.min(nearest).alias("nearest"))
