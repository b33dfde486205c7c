"""Boundary tests for reports, using hand-computed values at and just around each threshold."""

from datetime import date, timedelta

import pytest

from spokehouse.analytics import (
    availability,
    demand,
    feeds,
    fleet,
    rebalancing,
    weather,
)
from spokehouse.models import marts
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
    station_body,
    weather_hour,
)
from tests.compare import rows

AS_OF = at("2026-01-19 12:00")
MONDAY = at("00:00")
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def compute_downtime(spark, bikes_by_station):
    """Compute downtime for ten-dock stations from their bike counts in consecutive hours."""
    readings = [
        reading(MONDAY + hour * HOUR, bikes, 10 - bikes, station)
        for station, counts in bikes_by_station.items()
        for hour, bikes in enumerate(counts)
    ]
    snapshots = make_staged_snapshots(spark, *readings)
    return marts.compute_station_downtime(
        bikes_docked_hourly(snapshots), snapshots, AS_OF
    )


def test_chronic_stations_include_exactly_20_percent_downtime(spark):
    bikes_by_station = {
        "empty": [0] + [5] * 4,
        "full": [10] + [5] * 4,
        "both": [0, 10] + [5] * 8,
    }
    chronic = availability.chronic_stations(
        compute_downtime(spark, bikes_by_station | {"x": [0] * 20 + [5] * 81})
    )
    actual = rows(chronic, "station_id", "main_problem", "downtime_pct")
    assert actual == [(name, name, 20.0) for name in sorted(bikes_by_station)]


def test_top_problem_stations_break_tie_at_rank_ten_by_lowest_id(spark):
    bikes_by_station = {f"worse{n}": [0, 0] for n in range(9)} | {
        "b": [0, 5],
        "a": [5, 10],
        "fine": [5],
    }
    top_stations = availability.top_problem_stations(
        compute_downtime(spark, bikes_by_station)
    )
    expected = [*(f"worse{n}" for n in range(9)), "a"]
    assert rows(top_stations, "downtime_rank", "station_id") == list(
        enumerate(expected, 1)
    )


def test_status_alert_is_green_with_one_bike_or_one_dock_left(spark):
    counts = {
        "a": (0, 5),
        "b": (1, 4),
        "c": (4, 1),
        "d": (5, 0),
        "e": (6, -1),
        "shut": (0, 0),
    }
    snapshots = make_staged_snapshots(
        spark, *(reading("08:00", *pair, station) for station, pair in counts.items())
    )
    alerts = availability.status_alerts(marts.station_status_current(snapshots))
    assert rows(alerts, "station_id", "state", "alert", "red_in_network") == [
        ("a", "empty", "red", 3),
        ("b", "ok", "green", 3),
        ("c", "ok", "green", 3),
        ("d", "full", "red", 3),
        ("e", "full", "red", 3),
    ]


def test_downtime_by_hourly_capacity_uses_inclusive_30_day_window(spark):
    window_start = AS_OF - 30 * DAY
    counts = [(0, 5), (5, 0), (5, 5), (10, 0), (0, 0), (None, 3)]
    readings = [
        reading(window_start + n * HOUR, *pair) for n, pair in enumerate(counts)
    ]
    snapshots = make_staged_snapshots(
        spark, reading(window_start - SECOND, 0, 5), *readings
    )
    report = availability.downtime_by_hourly_capacity(snapshots, AS_OF)
    assert rows(report) == [("north", "a", "Quay", 2, 4, 1, 2, 75.0)]


def test_capacity_change_impact_uses_seven_days_each_side_excluding_change_date(spark):
    counts = {
        -8: (0, 5),
        -7: (0, 5),
        -1: (2, 3),
        0: (0, 9),
        1: (4, 5),
        7: (4, 5),
        8: (0, 9),
    }
    snapshots = make_staged_snapshots(
        spark, *(reading(MONDAY + n * DAY, *pair) for n, pair in counts.items())
    )
    impact = availability.capacity_change_impact(snapshots)
    assert rows(impact) == [("north", "a", MONDAY.date(), 5, 9, 2, 2, 50.0, 0.0)]


def test_demand_peaks_rank_ties_equally_and_use_inclusive_periods(spark):
    weekday_periods = {
        5: "overnight",
        6: "other",
        7: "morning_rush",
        9: "morning_rush",
        10: "other",
    }
    weekday_periods |= {
        15: "other",
        16: "evening_rush",
        18: "evening_rush",
        22: "other",
        23: "overnight",
    }
    weekend_periods = {8: "other", 11: "midday_peak", 14: "midday_peak", 15: "other"}
    counts = {
        MONDAY + hour * HOUR: 9 if hour in (7, 18) else 1 for hour in weekday_periods
    }
    counts |= {MONDAY - DAY + hour * HOUR: hour for hour in weekend_periods}
    peaks = demand.demand_peaks(make_rides_df(spark, counts), AS_OF)
    assert rows(peaks, "day_type", "hour_of_day", "period", "demand_rank") == [
        *(
            ("weekday", hour, period, 1 if hour in (7, 18) else 3)
            for hour, period in weekday_periods.items()
        ),
        *(
            ("weekend", hour, period, 4 - n)
            for n, (hour, period) in enumerate(weekend_periods.items())
        ),
    ]


def test_demand_anomalies_require_absolute_score_above_five_and_ten_samples(spark):
    weekdays = [MONDAY + n * DAY for n in range(-7, 5) if n % 7 < 5]
    counts = dict(zip(weekdays, [20] * 6 + [25, 15, 26, 14], strict=True))
    counts |= {day + HOUR: rides for day, rides in zip(weekdays, [20] * 8 + [99])}
    assert rows(
        demand.demand_anomalies(make_rides_df(spark, counts)), "rides", "score"
    ) == [
        (14, -6.0),
        (26, 6.0),
    ]


def test_rolling_fleet_size_uses_seven_day_window(spark):
    counts = {0: 9, 6: 2, 7: 2}
    snapshots = make_staged_snapshots(
        spark, *(reading(MONDAY + n * DAY, bikes, 1) for n, bikes in counts.items())
    )
    sizes = {row[1]: row[-1] for row in rows(fleet.fleet_size_rolling(snapshots))}
    expected = {
        date(2026, 1, 12): 9,
        date(2026, 1, 18): 2 + 0.99 * 7,
        date(2026, 1, 19): 2,
    }
    assert {day: sizes[day] for day in expected} == pytest.approx(expected)


def test_stuck_stations_require_24_hours_with_gaps_of_at_most_six_hours(spark):
    times = [MONDAY + n * 6 * HOUR for n in range(5)]
    times_by_station = {
        "stuck": times,
        "too_short": [*times[:-1], times[-1] - SECOND],
        "interrupted": [times[0] - SECOND, *times[1:]],
    }
    readings = [
        reading(time, 2, 3, station)
        for station, station_times in times_by_station.items()
        for time in station_times
    ]
    stuck_periods = feeds.stuck_stations(make_staged_snapshots(spark, *readings))
    assert rows(stuck_periods) == [
        ("north", "stuck", times[0], times[-1], 2, 3, 5, "frozen", True)
    ]


def test_late_snapshot_report_uses_inclusive_1_and_48_hour_limits(spark):
    delays = [
        -SECOND,
        0 * SECOND,
        HOUR,
        HOUR + SECOND,
        48 * HOUR,
        48 * HOUR + SECOND,
        None,
    ]
    load_times = [None if delay is None else MONDAY + delay for delay in delays]
    readings = [
        reading(MONDAY, 1, 1, f"s{n}", loaded_at_utc=time)
        for n, time in enumerate(load_times)
    ]
    report = feeds.late_snapshot_report(
        make_raw_df(spark, "station_snapshot", readings), 48 * HOUR
    )
    assert rows(report) == [("north", MONDAY.date(), 7, 1, 1, 2, 2, 1, 172_801.0)]


def test_duplicate_key_report_distinguishes_exact_conflicting_and_within_batch_duplicates(
    spark,
):
    records_by_station = {
        "once": [(1, 5)],
        "repeat": [(1, 5), (2, 5)],
        "conflict": [(1, 5), (2, None)],
        "sinker": [(1, 5), (1, 5)],
        None: [(1, 5), (1, 5)],
    }
    batches = [
        reading(
            "08:00",
            bikes,
            1,
            station,
            batch_id=batch_id,
            received_at=MONDAY + batch_id * DAY,
        )
        for station, records in records_by_station.items()
        for batch_id, bikes in records
    ]
    report = feeds.duplicate_key_report(make_raw_df(spark, "station_batches", batches))
    assert rows(
        report, "station_id", "copies", "batches", "variants", "within_batch"
    ) == [
        ("conflict", 2, 2, 2, False),
        ("repeat", 2, 2, 1, False),
        ("sinker", 2, 1, 1, True),
    ]


def test_reported_capacity_off_by_one_is_a_mismatch(spark):
    def make_station_poll(hour, slots):
        station = {
            "id": "a",
            "free_bikes": 2,
            "empty_slots": 3,
            "extra": {"slots": slots},
        }
        matching_station = station | {"id": "b", "extra": {"slots": 5}}
        return poll(
            hour, MONDAY + hour * HOUR, station_body(None, station, matching_station)
        )

    polls = [
        make_station_poll(hour, slots) for hour, slots in enumerate([5, 6, None, 4, 5])
    ]
    report = feeds.reported_capacity_mismatches(
        make_raw_df(spark, "station_polls", polls * 2)
    )
    assert rows(report) == [("north", "a", 4, 2, 1, at("01:00"), at("03:00"))]


def test_weather_hour_counts_as_observed_from_its_start_time(spark):
    hourly_weather = make_staged_weather(
        spark,
        weather_hour("07:00", precip_mm=0.1, temp_c=2.3),
        weather_hour("08:00", precip_mm=4.0, temp_c=30.0, loaded_at_utc=at("07:59:59")),
        weather_hour("09:00", precip_mm=0.2, temp_c=2.4, loaded_at_utc=None),
        weather_hour("10:00", precip_mm=8.0, temp_c=30.0),
    )
    daily_weather = weather.observed_daily_weather(hourly_weather, as_of=at("09:00"))
    assert rows(daily_weather) == [
        ("north", MONDAY.date(), 2, 2, 0.3, 12.0, None, 2.4, None)
    ]


def test_correlation_sample_is_sufficient_at_30_days_and_constant_input_gives_null(
    spark,
):
    schema = "network_id string, rides bigint, rain_mm double, wind_mps double, temp_c double"
    daily_rows = [
        ("north", 100 - n, n / 10, 7.3, -float(n) if n else None) for n in range(30)
    ]
    correlations = weather.weather_ride_correlation(make_df(spark, schema, daily_rows))
    assert rows(correlations.drop("network_id")) == [
        ("rain_mm", 30, pytest.approx(-1), True),
        ("temp_c", 29, pytest.approx(1), False),
        ("wind_mps", 30, None, True),
    ]


def test_prepositioning_rounds_half_away_from_zero_and_skips_weekends(spark):
    bikes_by_day = {0: (5, 0, 1, 2), 1: (5, 3, 1, 3), 5: (9, 0, 9, 0)}
    readings = [
        reading(MONDAY + day * DAY + hour * HOUR, bikes, 10 - bikes)
        for day, counts in bikes_by_day.items()
        for hour, bikes in zip((6, 9, 15, 18), counts)
    ]
    plan = rebalancing.rush_hour_prepositioning(
        make_staged_snapshots(spark, *readings), AS_OF
    )
    assert rows(plan.drop("network_id", "station_id")) == [
        ("evening", 2, 1.5, -2, 0),
        ("morning", 2, -3.5, 4, 1),
    ]
