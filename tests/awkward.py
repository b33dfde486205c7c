"""A seeded edge-case dataset with frequent invalid records, ties and boundary values.

All data is synthetic, including the deliberately malformed responses.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta
from functools import cache
from random import Random

from spokehouse.sources.schemas import WEATHER_ARRAYS
from tests.builders import at, poll, reading, weather_hour

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

# Start dates of the default reporting windows, plus dates spanning the year boundary.
DAYS = [
    *map(
        at,
        [
            "2025-10-17",
            "2025-10-18",
            "2025-10-21",
            "2025-10-22",
            "2025-11-16",
            "2025-11-17",
        ],
    ),
    *map(at, ["2025-12-20", "2025-12-29"]),
    *(at("2026-01-04") + n * DAY for n in range(17)),
]
NAMES = ["Café", "Café", "café ", "", None, "\U0001f6b2 Yard"]
STATION_IDS = ["1", "10", "2", "None", "A", "a", "Ａ", "\U0001f6b2"]
DELAYS = [
    0 * MINUTE,
    -MINUTE,
    HOUR,
    HOUR + TICK,
    48 * HOUR,
    48 * HOUR + TICK,
    9 * DAY,
    None,
]
EDGE_CASE_COUNTS = [(None, 3), (3, None), (0, 0), (-1, -1), (10, -2), (-1, 9), (255, 0)]
RAIN = [0, 0, 0.1, 1, 2.3, None]
INVALID_BODIES = [None, "", "{}", "[]", "null", "7", "<html>", '{"error": true}']
CENTRES = {"north": (50.0, 10.0), "dateline": (-16.8, 180.0), "clean": (89.995, 0.0)}


@cache
def tables() -> dict[str, list[dict]]:
    random = Random(7)
    readings = [reading("2026-01-19 11:30", 0, 4, network_id="lone")]
    for network in CENTRES:
        for station in STATION_IDS[: 8 if network == "north" else 3]:
            readings += _generate_station_readings(random, network, station)
    readings += _crowd(random)
    return {
        "station_snapshot": readings,
        "weather_hourly": list(_generate_weather_hours(random)),
        "station_polls": _polls(random, _random_station_body),
        "weather_polls": _polls(random, _random_weather_body),
        "station_batches": list(_generate_batches(random, readings)),
    }


def _random_position(random: Random, network: str) -> dict:
    lat, lon = CENTRES[network]
    wrapped_lon = (lon + random.randint(-6, 6) * 0.002 + 180) % 360 - 180
    return {"lat": min(lat + random.randint(-6, 6) * 0.002, 90.0), "lon": wrapped_lon}


def _generate_station_readings(
    random: Random, network: str, station: str
) -> Iterator[dict]:
    inject_faults = network != "clean"
    capacity = 8
    bikes = 4
    name = random.choice(NAMES)
    coords = _random_position(random, network)
    for day in DAYS[random.randint(0, 3) : len(DAYS) - random.randint(0, 3)]:
        if inject_faults and random.random() < 0.12:
            continue
        if random.random() < 0.2:
            capacity = random.choice([4, 8, 16])
            name = random.choice(NAMES)
            bikes = min(bikes, capacity)
            coords = _random_position(random, network)
        is_frozen = station in ("1", "A") and 7 <= day.day <= 9
        for time in (
            day + h * HOUR + m for h in range(24) for m in (0 * MINUTE, HOUR - TICK)
        ):
            if random.random() < 0.35:
                continue
            counts = (bikes, capacity - bikes)
            delay = 2 * MINUTE
            if not is_frozen:
                bikes = max(0, min(capacity, bikes + random.randint(-2, 2)))
                if inject_faults and random.random() < 0.06:
                    counts = random.choice(EDGE_CASE_COUNTS)
            if inject_faults and random.random() < 0.1:
                delay = random.choice(DELAYS)
            loaded_at = None if delay is None else time + delay
            overrides = {
                "network_id": network,
                "name": name,
                "loaded_at_utc": loaded_at,
                **coords,
            }
            yield reading(time, *counts, station, **overrides)


def _crowd(random: Random) -> Iterator[dict]:
    """Yield one reading each for stations on a grid, which produces many tied distances."""
    invalid_coords = [
        {"lat": None},
        {"lat": 0.0, "lon": 0.0},
        {"lat": 91.0},
        {"lon": -181.0},
    ]
    for i in range(150):
        network = random.choice([*CENTRES, "north"])
        bikes = random.randint(0, 6)
        coords = _random_position(random, network) | (
            invalid_coords[i] if i < len(invalid_coords) else {}
        )
        time = "2026-01-19 11:00"
        yield reading(
            time, bikes, 6 - bikes, f"s{i}", network_id=f"{network}-crowd", **coords
        )


def _generate_weather_hours(random: Random) -> Iterator[dict]:
    for network in ("north", "clean", "weather-only"):
        for time in (day + hour * HOUR for day in DAYS for hour in range(24)):
            if random.random() < 0.15 or time.day == 6:
                continue
            measures = {
                "temp_c": None if time.day == 8 else random.randint(-60, 60) / 10,
                "precip_mm": 0.0 if network == "clean" else random.choice(RAIN),
                "wind_mps": random.choice([0.3, 9.9, 10.0, 24.9, 25.0, None]),
                "rel_humidity_pct": random.randint(40, 100),
            }
            load_times = [
                time,
                time - HOUR,
                time + DAY,
                None if network == "north" else time,
            ]
            loaded_at = random.choice(load_times)
            yield weather_hour(
                time, network_id=network, loaded_at_utc=loaded_at, **measures
            )


def _polls(random: Random, make_body) -> list[dict]:
    polls = []
    for poll_id in random.sample(range(1000), 90):
        fetched_at = at("2026-01-18 09:00") + random.randint(0, 8) * 30 * MINUTE
        payload = json.dumps(
            make_body(random),
            indent=random.choice([None, 1]),
            ensure_ascii=random.random() < 0.5,
        )
        malformed_bodies = [*INVALID_BODIES, payload[:-3], payload * 2]
        body = random.choice(malformed_bodies) if random.random() < 0.25 else payload
        row = poll(poll_id, fetched_at, body, random.choice(["north", "new"]))
        polls += [row] * random.choice([1, 1, 2])
    return polls


def _random_station_body(random: Random) -> dict:
    times = [
        "2026-01-18T09:00:00Z",
        "2026-01-18T11:00:00+01:00",
        "2026-01-18T10:59:59.999999",
    ]
    times += ["2026-01-21T00:30:00-03:30", "", "soon", "2026-02-30T10:00:00Z", None]
    stations = []
    for station_id in random.sample(
        [1, "1", 10, "2", "A", "a", "b", "c", None, "None"], 3
    ):
        fields = {
            "id": station_id,
            "name": random.choice(NAMES),
            "latitude": random.choice([50, 50.25, None]),
            "longitude": 10.5,
            "free_bikes": random.choice([0, 3, 5, -1, None]),
            "empty_slots": random.choice([0, 3, 5]),
            "extra": random.choice([{"slots": 8}, {"slots": None}, {}, None]),
        }
        stations.append(
            {name: value for name, value in fields.items() if random.random() < 0.95}
        )
    reported_stations = stations if random.random() < 0.9 else random.choice([[], None])
    return {
        "network": {"updated_at": random.choice(times), "stations": reported_stations}
    }


def _random_weather_body(random: Random) -> dict:
    hourly = {
        name: [random.randint(-99, 999) / 10 for _ in range(8)]
        for name in WEATHER_ARRAYS
    }
    hourly["time"] = [f"2026-01-18T{hour:02d}:00" for hour in range(7, 15)]
    corrupt_field = random.choice(list(hourly))
    index = random.randrange(8)
    match random.randrange(9):
        case 0:
            hourly[corrupt_field] = hourly[corrupt_field][:index]
        case 1:
            del hourly[corrupt_field]
        case 2:
            hourly[corrupt_field][index] = None
        case 3:
            hourly["time"][index] = hourly["time"][index - 1]
        case 4:
            hourly[corrupt_field][index], hourly["time"][index] = (
                None,
                "2026-01-18T25:00",
            )
    return {
        "hourly_units": {"wind_speed_10m": random.choice(["km/h", "m/s"])},
        "hourly": hourly,
    }


def _generate_batches(random: Random, readings: list[dict]) -> Iterator[dict]:
    existing = random.sample(
        [row for row in readings if row["snapshot_ts_utc"] >= DAYS[-5]], 40
    )
    candidates = existing + [{**row, "station_id": "new"} for row in existing[:20]]
    for batch_id in range(80):
        for row in random.choices(candidates, k=4):
            changes = [
                {},
                {},
                {"free_bikes": None},
                {"free_bikes": 1},
                {"name": "Moved"},
            ]
            delay = random.choice([MINUTE, MINUTE, 48 * HOUR, 48 * HOUR + TICK])
            row = (
                row
                | random.choice(changes)
                | {"received_at": row["snapshot_ts_utc"] + delay}
            )
            if random.random() < 0.04:
                row[random.choice(["station_id", "snapshot_ts_utc"])] = None
            yield row | {"batch_id": batch_id}
