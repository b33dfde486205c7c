"""Test the warehouse models against hand-calculated results."""

from datetime import date

from spokehouse.models import history, hourly, marts, rides
from tests.builders import (
    at,
    reading,
    make_rides_df,
    make_staged_snapshots,
    make_staged_weather,
    weather_hour,
)
from tests.compare import rows

AS_OF = at("2026-01-19 12:00")
FLOW_COLUMNS = "date_hour_utc", "arrivals", "departures", "bikes_moved_estimate"


def test_staging_drops_only_readings_with_null_station_id(spark):
    snapshots_df = make_staged_snapshots(
        spark, reading("08:00", 1, 2, None), reading("08:00", 1, None, "None")
    )
    assert rows(snapshots_df, "station_id", "bikes_available", "capacity") == [
        ("None", 1, None)
    ]


def test_hourly_model_uses_latest_reading_even_with_null_counts(spark):
    snapshots_df = make_staged_snapshots(
        spark,
        reading("08:00", 5, 5),
        reading("08:59:59", None, 5),
        reading("09:00", 4, 6),
    )
    docked_df = hourly.bikes_docked_hourly(snapshots_df)
    expected = [(at("08:00"), 0, None), (at("09:00"), 4, 10)]
    assert rows(docked_df, "date_hour_utc", "bikes_docked", "capacity") == expected


def test_flow_across_gap_is_attributed_to_first_hour_after_gap(spark):
    snapshots_df = make_staged_snapshots(
        spark,
        reading("2026-01-02 23:10", 9, 1),
        reading("08:10", 2, 8),
        reading("09:10", 2, 8),
        reading("07:10", 1, 9, "b"),
        reading("08:10", 9, 1, "b"),
        reading("08:50", 4, 6, "b"),
        reading("08:10", 7, 3, "b", network_id="south"),
    )
    expected = [(at("08:00"), 3, 7, 7), (at("09:00"), 0, 0, 0)]
    assert rows(rides.hourly_flows(snapshots_df), *FLOW_COLUMNS) == expected
    assert (
        rows(rides.hourly_flows(snapshots_df, since=at("07:30")), *FLOW_COLUMNS)
        == expected
    )
    assert (
        rows(rides.hourly_flows(snapshots_df, since=at("09:00")), *FLOW_COLUMNS)
        == expected[1:]
    )
    rides_df = rides.bikes_moved_hourly(hourly.bikes_docked_hourly(snapshots_df))
    assert rows(rides_df) == [("north", at("08:00"), 7), ("north", at("09:00"), 0)]


def test_trend_window_has_inclusive_start_and_no_upper_bound(spark):
    counts = {"2025-12-19 12:00": 99, "2025-12-20 12:00": 1, "2025-12-27 12:00": 2}
    rides_df = make_rides_df(
        spark, {**counts, "2026-01-18 12:00": 5, "2026-01-25 12:00": 9}
    )
    assert rows(marts.hourly_ride_trend(rides_df, AS_OF)) == [
        ("north", 12, 4.3, 3.5, 1, 9, 4)
    ]
    assert rows(marts.rides_by_day_of_week(rides_df, AS_OF)) == [
        ("north", 0, 12, "Sunday", 14, 7.0, 2),
        ("north", 6, 12, "Saturday", 3, 1.5, 2),
    ]


def test_daily_rides_keep_days_without_weather_and_pair_iso_week_with_calendar_year(
    spark,
):
    counts = {
        "2025-10-21 23:00": 9,
        "2025-12-29 08:00": 3,
        "2025-12-29 09:00": 4,
        "08:00": 1,
    }
    weather_df = make_staged_weather(
        spark,
        weather_hour("01:00", precip_mm=0.1, temp_c=-2.3, rel_humidity_pct=80),
        weather_hour("02:00", precip_mm=0.2, temp_c=-2.4),
        weather_hour("2026-01-13 02:00", precip_mm=5.0),
    )
    assert rows(
        marts.daily_weather_rides(make_rides_df(spark, counts), weather_df, AS_OF)
    ) == [
        ("north", date(2025, 12, 29), 7, 0.0, None, None, None, 1, 1, 2025),
        ("north", date(2026, 1, 12), 1, 0.3, None, -2.4, 80.0, 1, 3, 2026),
    ]


def test_current_status_does_not_fall_back_to_older_reading(spark):
    snapshots_df = make_staged_snapshots(
        spark,
        reading("08:00", 5, 5),
        reading("09:00", None, 5),
        reading("08:00", 17, -1, "overfull"),
        reading("08:00", 0, 0, "shut"),
    )
    status_df = marts.station_status_current(snapshots_df)
    assert rows(status_df, "station_id", "occupancy_pct") == [("overfull", 106.3)]
    attributes_df = history.latest_station_attributes(snapshots_df)
    assert rows(attributes_df, "station_id", "capacity") == [
        ("a", 10),
        ("overfull", 16),
        ("shut", 0),
    ]


def test_downtime_uses_the_latest_capacity_and_lists_every_name(spark):
    snapshots_df = make_staged_snapshots(
        spark,
        reading("2025-10-01 08:00", 0, 8, name="Old Quay"),
        reading("08:00", 8, 0),
        reading("09:00", 10, 0),
        reading("10:00", None, None, name=None),
        reading("08:00", 0, 4, "nameless", name=None),
        reading("08:00", 2, 2, "healthy"),
        reading("08:00", 0, 0, "shut"),
    )
    docked_df = hourly.bikes_docked_hourly(snapshots_df)
    assert rows(marts.station_problem_summary(docked_df, snapshots_df, AS_OF)) == [
        ("north", "a", "Old Quay", 3, 1, 1, 2, 66.7, 33.3, 33.3),
        ("north", "a", "Quay", 3, 1, 1, 2, 66.7, 33.3, 33.3),
        ("north", "nameless", None, 1, 1, 0, 1, 100.0, 100.0, 0.0),
    ]
    station_names = rows(
        marts.compute_station_downtime(docked_df, snapshots_df, AS_OF),
        "station_id",
        "station_name",
    )
    assert station_names == [("a", "Quay"), ("healthy", "Quay"), ("nameless", None)]


def test_reverting_to_earlier_values_creates_new_version(spark):
    snapshots_df = make_staged_snapshots(
        spark,
        reading("2026-01-01 08:00", 5, 5),
        reading("08:00", 4, 6),
        reading("09:00", 4, None),
        reading("10:00", 4, 4),
        reading("11:00", 4, 6),
    )
    versions_df = history.add_version_number(
        history.build_station_versions(snapshots_df)
    )
    assert rows(
        versions_df, "version_no", "valid_from", "valid_to", "capacity", "snapshots"
    ) == [
        (1, at("2026-01-01 08:00"), at("10:00"), 10, 2),
        (2, at("10:00"), at("11:00"), 8, 1),
        (3, at("11:00"), None, 10, 1),
    ]
