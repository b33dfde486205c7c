"""Test spatial searches against brute-force results and validate truck route constraints."""

import math
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from itertools import pairwise
from random import Random

import pytest

from spokehouse.analytics import moves, rebalancing, routes
from spokehouse.operators.districts import with_district
from spokehouse.operators.nearest import find_nearest_station
from spokehouse.queries import rebalancing as queries
from spokehouse.queries.inputs import snapshots
from spokehouse.queries.rebalancing_sql import NEAREST_RELIEF_STATION
from tests.builders import (
    at,
    append_raw_file,
    make_df,
    make_raw_df,
    reading,
    make_staged_snapshots,
)
from tests.compare import assert_tables_equal, rows, run_sql, to_arrow_table

LOCATIONS_SCHEMA = (
    "network_id string, station_id string, latitude double, longitude double"
)
NEEDS_SCHEMA = f"{LOCATIONS_SCHEMA}, rush string, rush_starts_at timestamp, bikes_to_bring int, obstacle string"


@pytest.fixture(scope="module")
def stations(spark, data_sets):
    return rebalancing.latest_located_stations(snapshots(spark, data_sets["awkward"]))


def haversine_metres(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    sin_half_dlon = math.sin(math.radians(b["longitude"] - a["longitude"]) / 2)
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


def serve_stations_sequentially(stations_df):
    records = to_arrow_table(stations_df).to_pylist()
    for station in records:
        bikes = min(max(station["bikes_available"], 0), station["capacity"])
        station["left"] = bikes - station["capacity"] // 2
    donors, receivers = (
        [s for s in records if sign * s["left"] > 0] for sign in (1, -1)
    )
    pairs = [
        (a, b) for a in donors for b in receivers if a["network_id"] == b["network_id"]
    ]
    transfers = []
    for a, b in sorted(
        pairs,
        key=lambda pair: (haversine_metres(*pair), *(s["station_id"] for s in pair)),
    ):
        bikes = min(a["left"], -b["left"])
        if bikes > 0 and haversine_metres(a, b) <= 1000:
            a["left"], b["left"] = a["left"] - bikes, b["left"] + bikes
            transfers.append(
                (
                    a["network_id"],
                    a["station_id"],
                    b["station_id"],
                    bikes,
                    haversine_metres(a, b),
                )
            )
    return sorted(transfers)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass of the move planner."""
    calls, original_in_tiles = [], moves._in_tiles
    monkeypatch.setattr(
        moves, "_in_tiles", lambda *args: calls.append(1) or original_in_tiles(*args)
    )
    return calls


def offset_latitude(latitude, offset_m):
    return latitude + math.degrees(offset_m / 6_371_000)


def depots(spark, *positions):
    depot_rows = [
        (depot_id, "north", None, *position)
        for depot_id, position in enumerate(positions, 1)
    ]
    return make_raw_df(spark, "truck_depots", depot_rows)


@pytest.mark.parametrize("tile_m", [moves.TILE_M, 1500])
def test_moves_match_sequential_greedy_reference(stations, tile_m):
    expected = serve_stations_sequentially(stations)
    assert len(expected) > 50
    assert rows(moves.rebalancing_moves(stations, tile_m=tile_m)) == expected


def test_equidistant_station_chain_resolves_one_tile_per_pass(spark, passes):
    counts = [(7, 3), (3, 7)]
    readings = [
        reading("08:00", *counts[n % 2], f"s{n:03d}", lat=offset_latitude(50, 100 * n))
        for n in range(300)
    ]
    stations_df = rebalancing.latest_located_stations(
        make_staged_snapshots(spark, *readings)
    )
    assert rows(moves.rebalancing_moves(stations_df)) == serve_stations_sequentially(
        stations_df
    )
    assert 1 < len(passes) <= 6


def test_colocated_stations_are_matched_in_one_pass(spark, passes):
    rng, offsets = Random(5), [0] * 20 + [90, -90]
    readings = [
        reading(
            "08:00",
            bikes,
            10 - bikes,
            f"s{n}",
            lat=offset_latitude(50, rng.choice(offsets)),
        )
        for n, bikes in enumerate(rng.choices(range(11), k=1400))
    ]
    stations_df = rebalancing.latest_located_stations(
        make_staged_snapshots(spark, *readings)
    )
    assert rows(moves.rebalancing_moves(stations_df)) == serve_stations_sequentially(
        stations_df
    )
    assert len(passes) == 1


def test_nearest_relief_station_is_exact_when_cells_are_split(stations, data_sets):
    result_df = rebalancing.nearest_relief_station(stations, leaf_size=2)
    assert_tables_equal(
        result_df, run_sql(NEAREST_RELIEF_STATION, data_sets["awkward"])
    )


def test_nearest_search_excludes_out_of_range_stations_in_an_in_range_cell(spark):
    origins_df = make_df(spark, LOCATIONS_SCHEMA, [("north", "middle", 50.0, 10.0)])
    candidates_df = make_df(
        spark,
        LOCATIONS_SCHEMA,
        [("north", "a", 50.01, 10.0), ("north", "b", 49.99, 10.0)],
    )
    assert find_nearest_station(
        origins_df, candidates_df, ["network_id"], within_m=1111
    ).isEmpty()
    result_df = find_nearest_station(
        origins_df, candidates_df, ["network_id"], within_m=1112
    )
    assert rows(result_df, "nearest.station_id", "nearest.distance_m") == [("a", 1112)]


def test_zones_connect_transitively_and_split_at_501_metres(spark):
    offsets = {f"s{n:02d}": 500 * n for n in range(20)} | {"far": 500 * 19 + 501}
    readings = [
        reading("08:00", 1, 2, name, lat=50 + math.degrees(offset / 6_371_000))
        for name, offset in offsets.items()
    ]
    zones_df = rebalancing.rebalancing_zones(
        rebalancing.latest_located_stations(make_staged_snapshots(spark, *readings))
    )
    columns = "zone_id", "zone_stations", "zone_bikes", "zone_capacity"
    assert rows(zones_df, *columns) == [("far", 1, 1, 3)] + [("s00", 20, 20, 60)] * 20


def test_districts_are_grid_cells_around_nearest_depot_regardless_of_station_count(
    spark,
):
    offsets = {"inside": 2990, "beyond": 3010, "south": -3010, "second": 16_000}
    locations = [
        ("north", name, offset_latitude(50, offset), 10.0)
        for name, offset in offsets.items()
    ]
    locations += [("north", "lost", 0.0, 0.0), ("south", "alone", 40.0, 179.999)]
    expected = {
        "inside": "1/0/0",
        "beyond": "1/0/1",
        "south": "1/0/-1",
        "second": "2/0/-2",
    }
    expected |= {"lost": None, "alone": "centre/0/0"}
    depots_df = depots(
        spark,
        (50.0, 10.0),
        (offset_latitude(50, 30_000), 10.0),
        (50.0, 10.0),
        (0.0, 0.0),
    )
    colocated = [("north", f"h{n}", 50.0, 10.0) for n in range(500)]
    result_df = with_district(
        make_df(spark, LOCATIONS_SCHEMA, locations + colocated), depots_df
    )
    expected |= {name: "1/0/0" for _, name, _, _ in colocated}
    assert dict(rows(result_df, "station_id", "district")) == expected


def test_next_rush_periods_skip_weekends_and_respect_lead_time():
    friday_afternoon = at("2026-01-16 14:30")
    assert routes.next_rush_periods(friday_afternoon, timedelta(hours=1))[0] == (
        at("2026-01-16 16:00").replace(tzinfo=UTC),
        "evening",
    )
    assert routes.next_rush_periods(friday_afternoon, timedelta(hours=2))[0] == (
        at("2026-01-19 07:00").replace(tzinfo=UTC),
        "morning",
    )


def test_only_stations_at_risk_during_rush_hour_need_service(spark):
    counts = {"empty": (0, 20), "full": (20, 0), "drains": (5, 15), "fine": (10, 10)}
    readings = [reading("01:00", *pair, name) for name, pair in counts.items()]
    snapshots_df = make_staged_snapshots(
        spark, *readings, reading("2026-01-11 01:59", 0, 20, "silent")
    )
    schema = "network_id string, station_id string, rush string, bikes_to_bring int"
    demand_df = make_df(
        spark, schema, [("north", name, "morning", 8) for name in ("drains", "fine")]
    )
    needs_df = routes.service_needs(snapshots_df, demand_df, at("02:00"))
    assert rows(needs_df, "station_id", "rush", "bikes_to_bring", "obstacle") == [
        ("drains", "morning", 6, None),
        ("empty", "morning", 3, None),
        ("full", "morning", -3, None),
        ("silent", "evening", None, "silent"),
        ("silent", "morning", None, "silent"),
    ]


def assert_feasible_route(stops, truck=routes.Truck()):
    """Validate truck loads, timing and depot stops, and return the number of tours."""
    tours = defaultdict(list)
    depot_transfers = defaultdict(list)
    for stop in sorted(
        (s for s in stops if s["truck"]), key=lambda stop: stop["arrive_at"]
    ):
        plan_key = stop["network_id"], stop["rush"], stop["district"]
        tours[plan_key, stop["truck"]].append(stop)
        assert (
            0 <= stop["load_after"] <= truck.capacity
            and stop["truck"] <= stop["trucks_needed"]
        )
        if stop["status"] == "depot":
            stop["work"] = truck.minutes_at_depot
            depot_transfers[plan_key].append(stop["bikes_to_bring"])
            assert stop["bikes_needed"] + sum(depot_transfers[plan_key]) >= 0
        else:
            stop["work"] = truck.handling(stop["bikes_to_bring"])
            minutes_before_rush = (
                stop["rush_starts_at"] - stop["arrive_at"]
            ).total_seconds() / 60
            assert stop["work"] - 0.02 <= minutes_before_rush <= truck.shift_minutes
    for tour in tours.values():
        assert tour[0]["status"] == tour[-1]["status"] == "depot"
        assert (
            tour[0]["load_after"] + tour[0]["bikes_to_bring"]
            == tour[-1]["load_after"]
            == 0
        )
        for prev_stop, next_stop in pairwise(tour):
            elapsed_minutes = (
                next_stop["arrive_at"] - prev_stop["arrive_at"]
            ).total_seconds() / 60
            driving_minutes = next_stop["leg_m"] / truck.metres_per_minute
            assert elapsed_minutes == pytest.approx(
                prev_stop["work"] + driving_minutes, abs=0.03
            )
            assert (
                prev_stop["load_after"]
                == next_stop["load_after"] + next_stop["bikes_to_bring"]
            )
    return len(tours)


def plan_tours(spark, *needs):
    need_rows = [
        ("north", *location, "morning", at("07:00"), bikes, None)
        for *location, bikes in needs
    ]
    needs_df = with_district(
        make_df(spark, NEEDS_SCHEMA, need_rows), depots(spark, (50.0, 10.0))
    )
    return routes.truck_routes(needs_df)


def test_truck_reloads_at_depot_and_unserved_stations_report_reason(spark):
    near = ("near", offset_latitude(50, 1000), 10.0, 25)
    far = ("far", offset_latitude(50, 23_000), 10.0, 1)
    tours_df = plan_tours(spark, near, far, ("lost", None, None, 2))
    assert rows(tours_df, "stop", "status", "arrive_at", "bikes_to_bring", "leg_m") == [
        (None, "no_position", None, 2, None),
        (None, "out_of_reach", None, 1, None),
        (1, "depot", at("05:00"), -20, 0),
        (2, "serve", at("05:18"), 20, 1000),
        (3, "depot", at("05:36"), -5, 1000),
        (4, "serve", at("05:54"), 5, 1000),
        (5, "depot", at("06:04:30"), 0, 1000),
    ]
    assert set(
        rows(tours_df.dropna(subset="truck"), "trucks_needed", "bikes_needed")
    ) == {(1, 25)}


def test_tours_meet_all_demand_within_capacity_and_shift_limits(spark):
    rng = Random(4)
    demand = {f"s{n}": rng.choice([-45, -6, -3, -1, 2, 3, 7, 21]) for n in range(150)}
    needs = [
        (name, rng.uniform(50, 50.04), rng.uniform(10, 10.04), bikes)
        for name, bikes in demand.items()
    ]
    stops = to_arrow_table(plan_tours(spark, *needs)).to_pylist()
    visits = [stop for stop in stops if stop["status"] == "serve"]
    served = Counter()
    for stop in visits:
        served[stop["station_id"]] += stop["bikes_to_bring"]
    assert dict(served) == demand
    assert assert_feasible_route(stops) < len(visits) / 3


def test_tours_for_sample_data_are_feasible(spark, data_sets):
    stops = to_arrow_table(
        queries.rebalancing_truck_routes(spark, data_sets["sf0.01"])
    ).to_pylist()
    assert assert_feasible_route(stops) > 0


def test_tours_are_planned_without_depots_table(spark, tmp_path):
    append_raw_file(tmp_path, "station_snapshot", [reading("01:00", 0, 20)])
    tours_df = queries.rebalancing_truck_routes(spark, str(tmp_path), as_of=at("02:00"))
    visits_df = tours_df.where("status = 'serve'")
    assert rows(visits_df, "district", "bikes_to_bring") == [("centre/0/0", 3)]
