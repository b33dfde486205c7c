"""Plan truck routes that rebalance stations before the next morning and evening rush periods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.rebalancing import RUSH_PERIODS
from spokehouse.functions import clock, geo
from spokehouse.functions.numeric import clamp
from spokehouse.functions.stations import STATION_KEY, bikes_docked, in_service
from spokehouse.operators.nearest import POSITION
from spokehouse.session import materialize

# Safety stock of bikes and free docks that a serviced station should keep throughout the rush.
RESERVE = 3
STALE_AFTER = clock.DAY

_PLAN_KEY = ["network_id", "rush", "rush_second", "district"]
_STOP_SCHEMA = """network_id string, rush string, rush_second bigint, district string, truck int,
    stop int, station_id string, bikes_to_bring int, load_after int, leg_m bigint, minute double,
    trucks_needed int, bikes_needed int"""


@dataclass(frozen=True)
class Truck:
    """Capacity and timing constraints for a truck whose shift ends when a rush period begins."""

    capacity: int = 20
    shift_minutes: float = 120.0
    metres_per_minute: float = 250.0
    minutes_per_stop: float = 4.0
    minutes_per_bike: float = 0.5

    def handling(self, bikes: int | np.ndarray) -> float | np.ndarray:
        return self.minutes_per_stop + self.minutes_per_bike * abs(bikes)

    @property
    def minutes_at_depot(self) -> float:
        return self.handling(self.capacity)

    @property
    def reach_m(self) -> float:
        """Maximum distance from the depot at which a full load can be delivered within a shift."""
        return (self.shift_minutes - 2 * self.minutes_at_depot) * self.metres_per_minute


class _Stop(NamedTuple):
    """A route stop. ``station`` is the station's index, or ``None`` for the depot."""

    station: int | None
    bikes: int
    leg_m: int
    minute: float


def next_rush_periods(
    as_of: datetime, lead_time: timedelta
) -> list[tuple[datetime, str]]:
    """Return each weekday rush's next ``(start, name)``, at least ``lead_time`` after ``as_of``."""
    earliest = clock.as_utc(as_of) + lead_time
    upcoming = []
    for name, (hour, _) in RUSH_PERIODS.items():
        start = clock.as_utc(earliest.date()) + hour * clock.HOUR
        while start < earliest or start.weekday() >= 5:
            start += clock.DAY
        upcoming.append((start, name))
    return sorted(upcoming)


def service_needs(
    stations: DataFrame,
    prepositioning: DataFrame,
    as_of: datetime,
    truck: Truck = Truck(),
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Compute ``bikes_to_bring`` for stations that are empty or full, or would be during a rush.

    ``stations`` holds the latest snapshot per station. The second rush starts from the projected
    inventory after the first visit and rush. If the need is unknown, it is null and ``obstacle``
    gives the reason: ``silent`` (stale snapshot) or ``out_of_service`` (closed or missing counts).
    """
    outflows = (
        prepositioning.groupBy(*STATION_KEY)
        .pivot("rush", list(RUSH_PERIODS))
        .max("bikes_to_bring")
    )
    is_stale = clock.longer_than("snapshot_ts_utc", clock.instant(as_of), stale_after)
    skip_reason = (
        F.when(is_stale, "silent").when(in_service(), None).otherwise("out_of_service")
    )
    plan = stations.join(outflows, STATION_KEY, "left").fillna(0, list(RUSH_PERIODS))
    plan = plan.withColumns({"level": bikes_docked(), "obstacle": skip_reason})

    level = F.col("level")
    capacity = F.col("capacity")
    is_known = F.col("obstacle").isNull()
    reserve = F.least(F.lit(RESERVE), F.floor(capacity / 2))
    visits = []
    for start, rush in next_rush_periods(as_of, truck.shift_minutes * clock.MINUTE):
        outflow = F.col(rush)
        at_risk = (F.least(level, level - outflow) <= 0) | (
            F.greatest(level, level - outflow) >= capacity
        )
        target = clamp(level, reserve + outflow, capacity - reserve + outflow)
        delivery = F.when(
            at_risk, clamp(target, reserve, capacity - reserve) - level
        ).otherwise(0)
        plan = plan.withColumns(
            {
                f"bring_{rush}": delivery,
                "level": clamp(level + delivery - outflow, 0, capacity),
            }
        )
        visits.append(
            F.struct(
                F.lit(rush).alias("rush"),
                clock.instant(start).alias("rush_starts_at"),
                F.when(is_known, F.col(f"bring_{rush}"))
                .cast("int")
                .alias("bikes_to_bring"),
            )
        )
    needs = plan.select(*stations.columns, "obstacle", F.inline(F.array(*visits)))
    return needs.where(~is_known | (F.col("bikes_to_bring") != 0))


def truck_routes(needs: DataFrame, truck: Truck = Truck()) -> DataFrame:
    """Plan tours for station ``needs`` with depot and district columns, one row per stop.

    A ``truck`` loads at the depot, returns whenever no further stop is feasible, and ends there.
    Its load stays between zero and capacity, and it serves its last station by the start of the
    rush. ``status`` is ``depot`` or ``serve``. ``trucks_needed`` and ``bikes_needed`` are the
    depot's requirements for the district and rush.

    Skipped stations get a row with a null truck. Their ``status`` is the ``obstacle`` value,
    ``no_position``, or ``out_of_reach`` (too far from the depot to serve within a shift).
    """
    depot_distance_m = geo.distance_m(*POSITION, "depot.latitude", "depot.longitude")
    skip_reason = F.when(F.col("district").isNull(), "no_position")
    skip_reason = skip_reason.when(depot_distance_m >= truck.reach_m, "out_of_reach")
    classified = needs.withColumn("status", F.coalesce("obstacle", skip_reason))
    classified = classified.withColumn("rush_second", F.unix_seconds("rush_starts_at"))
    classified = materialize(classified, "needs")

    def plan_group(key: tuple, district_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *row) for row in _plan_district(district_pdf, truck)]
        )

    common_cols = *_PLAN_KEY, "station_id", "bikes_to_bring"
    routable = classified.where(F.col("status").isNull()).select(
        *common_cols, *POSITION, "depot"
    )
    stops = routable.groupBy(*_PLAN_KEY).applyInPandas(plan_group, _STOP_SCHEMA)
    stops = stops.withColumn(
        "status", F.nvl2("station_id", F.lit("serve"), F.lit("depot"))
    )
    skipped = classified.dropna(subset="status").select(*common_cols, "status")
    arrival = F.col("rush_second") + F.round(
        (F.col("minute") - truck.shift_minutes) * 60
    )
    return stops.unionByName(skipped, allowMissingColumns=True).select(
        "network_id",
        "rush",
        F.timestamp_seconds("rush_second").alias("rush_starts_at"),
        *("district", "truck", "stop", "status", "station_id"),
        F.timestamp_seconds(arrival).alias("arrive_at"),
        *("bikes_to_bring", "load_after", "leg_m", "trucks_needed", "bikes_needed"),
    )


def _plan_district(needs: pd.DataFrame, truck: Truck) -> Iterator[tuple]:
    needs = needs.sort_values("station_id")
    station_ids = needs["station_id"].tolist()
    coords = needs[POSITION].to_numpy()
    depot = np.array([needs["depot"].iat[0][name] for name in POSITION])
    remaining = needs["bikes_to_bring"].to_numpy(copy=True)
    tours = []
    while remaining.any():
        tours.append(_plan_tour(truck, depot, coords, remaining))

    depot_stops = sorted(
        (s.minute, s.bikes) for tour in tours for s in tour if s.station is None
    )
    bikes_needed = -np.cumsum([bikes for _, bikes in depot_stops]).min(initial=0)
    for truck_id, tour in enumerate(tours, 1):
        loads = -np.cumsum([stop.bikes for stop in tour])
        for seq, ((station_idx, bikes, leg_m, minute), load) in enumerate(
            zip(tour, loads), 1
        ):
            station_id = None if station_idx is None else station_ids[station_idx]
            yield truck_id, seq, station_id, bikes, load, leg_m, minute, len(
                tours
            ), bikes_needed


def _plan_tour(
    truck: Truck, depot: np.ndarray, coords: np.ndarray, remaining: np.ndarray
) -> list[_Stop]:
    """Plan all trips in one truck's shift, updating the ``remaining`` demand in place."""
    tour, end_load, leg_m, minute = [], 0, 0, 0.0
    while trip := _plan_trip(
        truck, depot, coords, remaining, minute + truck.minutes_at_depot
    ):
        delivered = np.cumsum([stop.bikes for stop in trip])
        load = delivered.max(initial=0)
        tour += [_Stop(None, end_load - load, leg_m, minute), *trip]
        end_load = load - delivered[-1]
        leg_m = geo.distances_m(depot, coords[trip[-1].station])
        minute = (
            trip[-1].minute
            + truck.handling(trip[-1].bikes)
            + leg_m / truck.metres_per_minute
        )
    return [*tour, _Stop(None, end_load, leg_m, minute)]


def _plan_trip(
    truck: Truck,
    origin: np.ndarray,
    coords: np.ndarray,
    remaining: np.ndarray,
    minute: float,
) -> list[_Stop]:
    """Build a trip by greedily choosing the nearest feasible stop.

    The initial load is chosen afterwards, so the capacity constraint only requires the trip's
    maximum and minimum loads to differ by at most the truck's capacity.
    """
    trip = []
    load_delta = 0
    min_delta = 0
    max_delta = 0
    while True:
        demand = remaining.clip(-truck.capacity, truck.capacity)
        legs_m = geo.distances_m(origin, coords)
        arrivals = minute + legs_m / truck.metres_per_minute
        departures = arrivals + truck.handling(demand)
        load_range = np.maximum(max_delta, load_delta - demand) - np.minimum(
            min_delta, load_delta - demand
        )
        feasible = (
            (demand != 0)
            & (load_range <= truck.capacity)
            & (departures <= truck.shift_minutes)
        )
        if not feasible.any():
            return trip
        nearest = np.where(feasible, legs_m, np.inf).argmin()
        trip.append(_Stop(nearest, demand[nearest], legs_m[nearest], arrivals[nearest]))
        remaining[nearest] -= demand[nearest]
        origin = coords[nearest]
        minute = departures[nearest]
        load_delta = load_delta - demand[nearest]
        min_delta = min(min_delta, load_delta)
        max_delta = max(max_delta, load_delta)
