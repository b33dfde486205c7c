"""Bike rebalancing by greedy matching of surplus and deficit stations, closest pairs first.

Greedy matching is sequential, but a pair can only be affected through a chain of closer pairs.
Stations are therefore partitioned into fixed spatial tiles, and each tile matches its own stations
plus a halo of nearby ones. A station near the halo's edge may have candidates outside the partition,
so it is marked unresolved, and that status propagates to any station paired with it. Moves between
resolved stations are final; unresolved stations are retried in the next pass. The closest remaining
pair is always resolved, so every pass makes progress.
"""

from __future__ import annotations

import heapq
from collections import deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import geo
from spokehouse.functions.stations import STATION_KEY, bikes_docked
from spokehouse.operators.nearest import POSITION
from spokehouse.session import materialize

TILE_M = 8000

_MOVE = ["network_id", "from_station_id", "to_station_id", "bikes", "distance_m"]
# Each row is a move or, if ``to_station_id`` is null, one of the tile's unresolved stations.
_OUTCOME_SCHEMA = "network_id string, from_station_id string, to_station_id string, bikes int, distance_m bigint"


def rebalancing_moves(
    stations: DataFrame, within_m: int = 1000, tile_m: int = TILE_M
) -> DataFrame:
    """Compute the bike moves that bring stations with coordinates towards half capacity.

    Pairs at most ``within_m`` apart are matched in order of distance, then by both station IDs.
    Each move transfers the smaller of the remaining surplus and deficit. ``tile_m`` does not affect
    the result: smaller tiles give smaller tasks, while larger tiles need fewer passes.
    """

    def match_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _match_stations_in_tile(
            tile.sort_values("station_id", ignore_index=True), within_m
        )

    balance = (bikes_docked() - F.floor(F.col("capacity") / 2)).alias("balance")
    pending = stations.select(*STATION_KEY, *POSITION, balance).where(
        F.col("balance") != 0
    )
    moves_by_pass = []
    while True:
        tiles = _in_tiles(pending, within_m, tile_m).groupBy("network_id", "tile")
        outcomes = materialize(
            tiles.applyInPandas(match_tile, _OUTCOME_SCHEMA), "moves"
        )
        # Deduplicate because neighbouring tiles can emit the same move.
        moves_by_pass.append(outcomes.dropna(subset="to_station_id").distinct())
        unresolved = outcomes.where(F.col("to_station_id").isNull()).select(*_MOVE[:2])
        if unresolved.isEmpty():
            return reduce(DataFrame.union, moves_by_pass)
        remaining = _remaining_balances(pending, moves_by_pass[-1]).join(
            unresolved.toDF(*STATION_KEY), STATION_KEY, "left_semi"
        )
        pending = materialize(remaining, "waiting")


def _in_tiles(stations: DataFrame, within_m: int, tile_m: int) -> DataFrame:
    """Replicate each station to every tile within twice the maximum move distance.

    ``outside_m`` is how far the station lies outside the tile's boundary.
    """
    halo_m = 2 * (within_m + 1)
    tiled = stations.withColumns(geo.cartesian(*POSITION))
    axis_distances = []
    for axis in geo.AXES:
        first_tile, last_tile = (
            F.floor((F.col(axis) + offset) / tile_m) for offset in (-halo_m, halo_m)
        )
        tiled = tiled.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
        axis_distances.append(
            F.abs(F.col(axis) - (F.col(f"tile_{axis}") + 0.5) * tile_m) - tile_m / 2
        )
    is_inside_tile = F.least(
        *(F.floor(F.col(a) / tile_m) == F.col(f"tile_{a}") for a in geo.AXES)
    )
    return tiled.select(
        *stations.columns,
        F.concat_ws("/", *(f"tile_{axis}" for axis in geo.AXES)).alias("tile"),
        F.greatest(*axis_distances).alias("outside_m"),
        is_inside_tile.alias("at_home"),
    )


def _remaining_balances(stations: DataFrame, moves: DataFrame) -> DataFrame:
    delta_map = F.create_map(
        "from_station_id", -F.col("bikes"), "to_station_id", "bikes"
    )
    deltas = moves.select(
        "network_id", F.explode(delta_map).alias("station_id", "balance")
    )
    by_station = stations.unionByName(deltas, allowMissingColumns=True).groupBy(
        *STATION_KEY
    )
    balances = by_station.agg(
        *(F.max(n).alias(n) for n in POSITION), F.sum("balance").alias("balance")
    )
    return balances.where(F.col("balance") != 0)


def _match_stations_in_tile(tile: pd.DataFrame, within_m: int) -> pd.DataFrame:
    """Run greedy matching on one tile, whose rows must be indexed in station ID order.

    Source (surplus) stations at the same position are queued and share one list of target (deficit)
    stations, so co-located sources take linear time. A heap holds each position's next pair.
    """
    station_ids = tile["station_id"].tolist()
    remaining = tile["balance"].abs().tolist()
    is_unresolved = (tile["outside_m"] > within_m + 1).to_numpy(copy=True)
    targets = np.flatnonzero(tile["balance"] < 0)
    target_positions = tile[POSITION].to_numpy()[targets]
    heap, moves = [], []
    for position, sources in tile[tile["balance"] > 0].groupby(POSITION).groups.items():
        distances = geo.distances_m(np.array(position), target_positions)
        candidates = np.flatnonzero(distances <= within_m)
        candidates = candidates[np.argsort(distances[candidates], kind="stable")]
        if len(candidates):
            heap.append(
                (
                    distances[candidates[0]],
                    sources[0],
                    deque(sources),
                    targets[candidates],
                    distances[candidates],
                )
            )
    heapq.heapify(heap)

    while heap:
        distance, source, sources, candidates, distances = heapq.heappop(heap)
        target = candidates[0]
        if remaining[target] and (is_unresolved[source] or is_unresolved[target]):
            if not is_unresolved[sources[-1]]:
                is_unresolved[list(sources)] = True
            is_unresolved[target] = True
        elif remaining[target]:
            bikes = min(remaining[source], remaining[target])
            remaining[source], remaining[target] = (
                remaining[source] - bikes,
                remaining[target] - bikes,
            )
            moves.append((station_ids[source], station_ids[target], bikes, distance))
        if remaining[source]:
            candidates = candidates[1:]
            distances = distances[1:]
        else:
            sources.popleft()
        if sources and len(candidates):
            heapq.heappush(
                heap, (distances[0], sources[0], sources, candidates, distances)
            )

    unresolved_rows = [
        (station_ids[i], None, 0, 0)
        for i in np.flatnonzero(is_unresolved & tile["at_home"])
    ]
    network_id = tile["network_id"].iat[0]
    return pd.DataFrame(
        [(network_id, *row) for row in moves + unresolved_rows], columns=_MOVE
    )
