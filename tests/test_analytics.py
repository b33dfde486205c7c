"""Tests for the analytics reports: hand-computed cases, boundaries and non-default parameters."""

from datetime import date, timedelta
from random import Random

import pytest

from spokehouse.analytics import availability, bias, demand, feeds, fleet, weather
from spokehouse.models.hourly import bikes_docked_hourly
from tests.builders import (
    at,
    make_df,
    poll,
    make_raw_df,
    reading,
    make_rides_df,
    make_staged_snapshots,
    make_staged_weather,
    weather_body,
    weather_hour,
)
from tests.compare import rows

AS_OF = at("2026-01-19 12:00")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def test_weekly_trend_compares_only_with_previous_calendar_week(spark):
    counts = {
        "2025-12-28 23:00": 80,
        "2025-12-29 00:00": 100,
        "2026-01-04 08:00": 3,
        "08:00": 7,
    }
    trend = demand.weekly_ride_trend(make_rides_df(spark, counts), AS_OF, weeks=4)
    assert rows(trend.drop("network_id")) == [
        (date(2025, 12, 29), 2026, 1, 103, 2, 80, 28.8),
        (date(2026, 1, 12), 2026, 3, 7, 1, None, None),
    ]


def test_maintenance_window_wraps_midnight_and_requires_data_for_every_hour(spark):
    counts = {
        "22:00": 9,
        "23:00": 1,
        "00:00": 2,
        "01:00": 3,
        "02:00": 9,
        "10:00": 0,
        "11:00": 0,
    }
    window = demand.maintenance_windows(make_rides_df(spark, counts), AS_OF, length=3)
    assert rows(window) == [("north", 23, 2, 2.0, 3)]


def test_level_shift_breaks_ties_by_earliest_date(spark):
    counts = {
        at("08:00") + n * DAY: level for n, level in enumerate([1, 1, 5, 5, 1, 1])
    }
    shift = demand.ridership_level_shift(make_rides_df(spark, counts), min_days=2)
    assert rows(shift) == [("north", date(2026, 1, 14), 2, 4, 1.0, 3.0)]


def test_missing_hours_do_not_bias_ridership_growth(spark):
    hours = [
        at("00:00") + day * DAY + hour * HOUR
        for day in range(5)
        for hour in range(9 - day)
    ]
    growth = demand.ridership_growth(
        make_rides_df(spark, dict.fromkeys(hours, 4)), AS_OF, min_days=5
    )
    assert rows(growth) == [("north", 5, 4.0, 0.0, "flat")]


def test_fleet_size_estimate_excludes_low_coverage_hours(spark):
    hourly_counts = {
        "07:00": (10, 1),
        "08:00": (7, 2),
        "09:00": (6, 9),
        "11:00": (10, 9),
    }
    readings = [
        reading(time, bikes, 1, f"s{i}")
        for time, (num_stations, bikes) in hourly_counts.items()
        for i in range(num_stations)
    ]
    estimate = fleet.fleet_size_estimate(
        make_staged_snapshots(spark, *readings), at("11:00"), quantile=0.25
    )
    assert rows(estimate) == [("north", 10, 2, 11.0)]
    coverage = fleet.hourly_station_coverage(make_staged_snapshots(spark, *readings))
    assert [row[2:] for row in rows(coverage)] == [
        (10, 10, 1.0, True),
        (10, 7, 0.7, True),
        (10, 6, 0.6, False),
        (10, 0, 0.0, False),
        (10, 10, 1.0, True),
    ]


def test_outage_episode_spans_null_counts_and_gaps_up_to_two_hours(spark):
    outage_start = at("2026-01-11 23:00")
    readings = make_staged_snapshots(
        spark,
        reading(outage_start, 0, 5),
        reading("00:00", None, 5),
        reading("01:00", -1, 6),
        reading("03:00:01", 0, 5),
        reading("03:30:01", 2, 3),
    )
    assert rows(
        availability.outage_episodes(readings).drop("network_id", "station_id")
    ) == [
        (outage_start, "empty", at("01:00"), None, 2, 120.0),
        (at("03:00:01"), "empty", at("03:00:01"), at("03:30:01"), 1, 30.0),
    ]


def test_lost_rides_use_average_demand_for_hour_of_day(spark):
    daily_bike_counts = [(6, 2), (4, 10), (0, 0), (10, 10), (10, 9)]
    readings = [
        reading(at("07:00") + day * DAY + hour * HOUR, bikes, 10 - bikes)
        for day, bike_counts in enumerate(daily_bike_counts)
        for hour, bikes in enumerate(bike_counts)
    ]
    docked = bikes_docked_hourly(
        make_staged_snapshots(spark, *readings, reading("2026-01-14 09:00", 0, 10))
    )
    assert rows(availability.lost_rides(docked, AS_OF)) == [
        ("north", "a", 2, 1, (4 + 1) / 4)
    ]
    assert rows(availability.dock_expansion(docked, AS_OF)) == [
        ("north", "a", 2, 2, 0, 4.0, 2)
    ]


def test_dock_expansion_never_recommends_zero_docks_for_always_full_station(spark):
    counts_by_station = {
        ("busy", "full"): (10, 10),
        ("busy", "open"): (2, 5),
        ("idle", "full"): (10, 10),
    }
    counts_by_station |= {("idle", "open"): (2, 2), ("alone", "full"): (10, 10)}
    readings = [
        reading(
            at("07:00") + day * DAY + hour * HOUR,
            bikes,
            10 - bikes,
            station,
            network_id=network,
        )
        for (network, station), bike_counts in counts_by_station.items()
        for day in range(5)
        for hour, bikes in enumerate(bike_counts)
    ]
    docked = bikes_docked_hourly(make_staged_snapshots(spark, *readings))
    assert rows(availability.dock_expansion(docked, AS_OF).drop("station_id")) == [
        ("alone", 5, 5, 5, 0.0, None),
        ("busy", 5, 5, 0, 15.0, 3),
        ("idle", 5, 5, 0, 0.0, None),
    ]


def test_expansion_payback_requires_20_percent_downtime(spark):
    counts_by_station = {
        "chronic": [(0, 0)] + [(6, 2)] * 4,
        "rare": [(0, 0)] + [(6, 4)] * 5,
    }
    counts_by_station["fine"] = [(5, 5)]
    readings = [
        reading(at("07:00") + day * DAY + hour * HOUR, bikes, 10 - bikes, station)
        for station, daily_bike_counts in counts_by_station.items()
        for day, bike_counts in enumerate(daily_bike_counts)
        for hour, bikes in enumerate(bike_counts)
    ]
    docked = bikes_docked_hourly(make_staged_snapshots(spark, *readings))
    costs = availability.downtime_cost(
        docked, AS_OF, revenue_per_ride=5, expansion_cost=960
    )
    assert rows(costs.drop("network_id")) == [
        ("chronic", 5, 1, 0, 4.0, 0.0, 20.0, 10.0),
        ("rare", 6, 1, 0, 2.0, 0.0, 10.0, None),
    ]


def test_weather_field_in_one_of_ten_polls_has_10_percent_coverage(spark):
    times = ["2026-01-12T07:00", "2026-01-12T08:00"]
    bodies = [weather_body(times)] + [weather_body(times, cloud_cover=None)] * 9
    polls = make_raw_df(
        spark, "weather_polls", (poll(n, "08:00", b) for n, b in enumerate(bodies))
    )
    coverage = dict(
        rows(feeds.feed_field_coverage(polls.limit(0), polls), "field", "filled_pct")
    )
    assert coverage.pop("cloud_cover_pct") == 10.0
    assert list(coverage.values()) == [100.0] * 6


def test_weather_effect_significance_requires_30_days(spark):
    rng = Random(1)
    days = [AS_OF - n * DAY for n in range(30)]
    rain = {day: float(rng.randrange(5)) for day in days}
    counts = {day: int(100 - 10 * rain[day]) + rng.randrange(3) for day in days}
    weather_rows = [
        weather_hour(
            day, precip_mm=rain[day], temp_c=-rain[day] if n else None, wind_mps=7.3
        )
        for n, day in enumerate(days)
    ]
    rides_df = make_rides_df(spark, counts)
    weather_df = make_staged_weather(spark, *weather_rows)
    result = weather.weather_effect_significance(rides_df, weather_df, AS_OF)
    assert rows(result, "variable", "days", "effect", "q_value", "significant") == [
        ("rain_mm", 30, pytest.approx(-10, abs=0.3), 1e-6, True),
        ("temp_c", 29, pytest.approx(10, abs=0.3), 1e-6, False),
        ("wind_mps", 30, None, None, False),
    ]


def test_worst_downtime_quintile_rounds_up_and_breaks_ties(spark):
    stations = [("north", hours) for hours in (9, 4, 4, 4, 0, 0)] + [("south", 0)]
    downtime = make_df(spark, "network_id string, hours_problem bigint", stations)
    assert rows(availability.downtime_concentration(downtime)) == [
        ("north", 6, 4, 21, 2, 13, 61.9),
        ("south", 1, 0, 0, 1, 0, None),
    ]


def test_feed_gap_is_attributed_to_station_only_if_network_kept_reporting(spark):
    times = {
        "a": ["07:00", "08:00", "10:00", "11:30"],
        "b": ["08:00", "09:00", "10:00"],
    }
    readings = [
        reading(time, 1, 1, station) for station in times for time in times[station]
    ]
    assert rows(feeds.feed_gaps(make_staged_snapshots(spark, *readings))) == [
        ("north", "a", at("08:00"), at("10:00"), 120.0, 1, "station"),
        ("north", "a", at("10:00"), at("11:30"), 90.0, 0, "network"),
    ]


def test_invalid_counts_inflate_rides_and_hourly_sampling_undercounts(spark):
    bike_counts = {"07:50": 5, "08:10": 4, "08:50": 5, "09:50": None, "10:50": 5}
    readings = make_staged_snapshots(
        spark, *(reading(time, bikes, 3) for time, bikes in bike_counts.items())
    )
    assert rows(bias.ride_estimate_bias(readings)) == [
        ("north", date(2026, 1, 12), 10, 10, 1, 1)
    ]


def test_wind_band_demand_index_controls_for_hour_of_day(spark):
    wind_speeds = {"08:00": 25.0, "12:00": 9.9}
    weather_df = make_staged_weather(
        spark, *(weather_hour(t, wind_mps=wind) for t, wind in wind_speeds.items())
    )
    bands = weather.rides_by_weather_band(
        make_rides_df(spark, {"08:00": 90, "12:00": 10}), weather_df
    )
    expected = [("calm", 10.0, 1.0), ("strong", 90.0, 1.0)]
    assert rows(bands, "band", "avg_rides", "demand_index") == expected


def test_forecast_error_uses_latest_observation(spark):
    def make_weather_poll(poll_id, fetched_at, temperature):
        body = weather_body(
            ["2026-01-12T10:00"], temperature, precipitation=[], wind_speed_10m=None
        )
        return poll(poll_id, fetched_at, body)

    forecasts = [
        make_weather_poll(1, "08:00", 8.0),
        make_weather_poll(1, "08:00", 8.0),
        make_weather_poll(2, "08:59", 1.0),
    ]
    observations = [
        make_weather_poll(3, "10:00", 9.0),
        make_weather_poll(4, "11:00", 5.0),
    ]
    polls = make_raw_df(spark, "weather_polls", forecasts + observations)
    expected = ("temperature_2m", 2, 2, 3.5, pytest.approx(12.5**0.5))
    assert rows(weather.forecast_error(polls)) == [expected]
