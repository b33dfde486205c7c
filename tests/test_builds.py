"""Scheduled builds, incremental updates, data quality gates and history runs."""

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from spokehouse.models import hourly, rides
from spokehouse.plans import gates, history, incremental
from spokehouse.plans.build import (
    MODELS,
    PUBLISHED,
    Build,
    group_by_dependency_layer,
    run_polling_cycle,
    select_models,
)
from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.raw import PointInTimeSources, RawFolder
from tests.builders import (
    at,
    append_raw_file,
    make_df,
    poll,
    make_raw_df,
    reading,
    make_staged_snapshots,
    station_body,
    weather_hour,
    write_tables,
)
from tests.compare import rows
from tests.faults import FailingWarehouse, SimulatedFailure

AS_OF = at("2026-01-19 12:00")
LEVEL_COLUMNS = "date_hour_utc", "bikes_docked"


def corrupt_files(df):
    """Corrupt a DataFrame's files on purpose, so that any job which still opens them fails."""
    assert df.inputFiles()
    for file in df.inputFiles():
        path = Path(file.removeprefix("file://"))
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_model_selection_resolves_dependencies():
    assert select_models() == PUBLISHED
    assert select_models(["+station_status_current"]) == [
        "stg_station_snapshot",
        "station_status_current",
    ]
    assert group_by_dependency_layer(select_models(["bikes_moved_hourly+"])) == [
        ["bikes_moved_hourly"],
        ["hourly_ride_trend", "rides_by_day_of_week", "daily_weather_rides"],
    ]
    with pytest.raises(ValueError, match="Unknown model"):
        select_models(["rides"])


def test_late_readings_outside_lookback_are_skipped_until_repair(spark, warehouse):
    def make_late_reading(time):
        return reading(time, 2, 5, loaded_at_utc=at("13:00"))

    before_lookback = at("2026-01-10 11:00")
    lookback_start = at("2026-01-10 12:00")
    initial_readings = [
        reading(before_lookback, 1, 5),
        reading(lookback_start, 1, 5),
        reading("12:30", 1, 5),
    ]
    all_readings = [
        *initial_readings,
        make_late_reading("2026-01-10 11:59"),
        make_late_reading("2026-01-10 12:01"),
        make_late_reading("12:10"),
    ]
    table = warehouse["bikes_docked_hourly"]
    for readings in (initial_readings, all_readings):
        compute = partial(
            hourly.bikes_docked_hourly, make_staged_snapshots(spark, *readings)
        )
        incremental.update(table, compute, incremental.DOCKED_LOOKBACK)
    assert rows(table.read(), *LEVEL_COLUMNS) == [
        (before_lookback, 1),
        (lookback_start, 2),
        (at("12:00"), 1),
    ]

    raw = make_raw_df(spark, "station_snapshot", all_readings)
    changes = incremental.repair_docked_hours(table, raw, loaded_since=at("13:00"))
    assert rows(changes) == [("north", "a", before_lookback, "updated", 1, 6, 2, 7)]
    assert rows(table.read()) == rows(
        hourly.bikes_docked_hourly(make_staged_snapshots(spark, *all_readings))
    )
    assert incremental.repair_docked_hours(
        table, raw, loaded_since=at("13:00")
    ).isEmpty()


def test_lookback_config_controls_whether_empty_table_is_backfilled(spark, warehouse):
    daily_df = make_df(
        spark, "network_id string, date date", [("north", date(2026, 1, 12))]
    )
    table = warehouse["daily_weather_rides"]
    table.replace(daily_df.limit(0))
    incremental.update(table, lambda since: daily_df, incremental.DAILY_LOOKBACK)
    assert table.read().count() == 0
    incremental.update(
        table, lambda since: daily_df, incremental.Lookback(timedelta(days=1))
    )
    assert table.read().count() == 1


def test_failed_build_resumes_without_rebuilding_completed_tables(
    spark, warehouse, tmp_path
):
    times = [at("2026-01-08 08:00") + timedelta(days=n) for n in range(10)]
    readings = [reading(time, n * n % 7, 3) for n, time in enumerate(times)]
    sources = RawFolder(
        spark, write_tables(tmp_path / "raw", station_snapshot=readings)
    )
    selectors = ["+daily_weather_rides"]
    Build(warehouse, PointInTimeSources(sources, times[5]), times[5]).run(selectors)
    rows_before_failure = rows(warehouse.read("daily_weather_rides"))

    failing_warehouse = FailingWarehouse(
        spark, warehouse.root, fails_at="bikes_moved_hourly"
    )
    with pytest.raises(SimulatedFailure):
        Build(failing_warehouse, sources, AS_OF).run(selectors)
    assert rows(warehouse.read("daily_weather_rides")) == rows_before_failure

    Build(warehouse, sources, AS_OF).run(selectors)
    assert warehouse["bikes_docked_hourly"].version() == 2
    expected = [
        (times[n].date(), abs(n * n % 7 - (n - 1) ** 2 % 7)) for n in range(1, 10)
    ]
    assert rows(warehouse.read("daily_weather_rides"), "date", "rides") == expected

    Build(warehouse, sources, AS_OF).run(["bikes_docked_hourly"])
    assert warehouse["bikes_docked_hourly"].version() == 3


@pytest.mark.parametrize(("exact_rides", "total"), [(False, 1), (True, 6)])
def test_exact_rides_include_change_starting_before_lookback(
    spark, tmp_path_factory, concurrently, exact_rides, total
):
    def check(exact_rides, total):
        consecutive_readings = [reading("07:00", 1, 9), reading("08:00", 2, 8)]
        readings_with_gap = [
            reading("2026-01-01 08:00", 1, 9, "b"),
            reading("08:00", 6, 4, "b"),
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("raw"),
            station_snapshot=consecutive_readings + readings_with_gap,
        )
        warehouse = Warehouse.scratch(spark)
        for _ in range(2):
            job = Build(
                warehouse, RawFolder(spark, folder), AS_OF, exact_rides=exact_rides
            )
            job.run(["+bikes_moved_hourly"])
        assert rows(warehouse.read("bikes_moved_hourly")) == [
            ("north", at("08:00"), total)
        ]

    concurrently(check)


def test_polling_cycle_applies_corrections_ingested_by_failed_cycle(spark, warehouse):
    def make_poll_df(poll_id, time, station, bikes, name):
        station_record = {
            "id": station,
            "name": name,
            "free_bikes": bikes,
            "empty_slots": 1,
        }
        poll_record = poll(poll_id, "09:00", station_body(time, station_record))
        return make_raw_df(spark, "station_polls", [poll_record])

    old_time = "2025-11-01T08:00"
    new_time = "2026-01-12T08:00"
    initial_polls = make_poll_df(1, old_time, "a", 1, "Typo").union(
        make_poll_df(2, old_time, "b", 1, "Mill")
    )
    run_polling_cycle(warehouse, initial_polls)
    failing_warehouse = FailingWarehouse(
        spark, warehouse.root, fails_at="newest_readings"
    )
    with pytest.raises(SimulatedFailure):
        run_polling_cycle(failing_warehouse, make_poll_df(3, old_time, "a", 2, "Quay"))
    run_polling_cycle(warehouse, make_poll_df(4, new_time, "c", 3, "Park"))

    expected = [("a", "Quay", 2), ("b", "Mill", 1), ("c", "Park", 3)]
    current_status = warehouse.read("station_status_current")
    incremental.update_digest(warehouse)
    digest = warehouse.read("station_digest")
    assert (
        rows(current_status, "station_id", "station_name", "bikes_available")
        == expected
    )
    assert rows(digest, "station_id", "name", "bikes_available") == expected


def test_digest_has_daily_rows_only_when_built_from_warehouse(
    spark, warehouse, tmp_path
):
    readings = [reading(f"2026-01-{day} 08:00", day, 5) for day in (10, 11, 12)]
    folder = RawFolder(spark, write_tables(tmp_path, station_snapshot=readings))
    warehouse["station_snapshot"].replace(folder.read("station_snapshot"))
    for sources, expected_bikes in ((folder, [12]), (warehouse, [10, 11, 12])):
        Build(warehouse, sources, at("12:00")).run(["station_status_current"])
        assert rows(warehouse.read("station_digest"), "bikes_available") == [
            (n,) for n in expected_bikes
        ]
        assert rows(warehouse.read("station_status_current"), "bikes_available") == [
            (12,)
        ]


def test_quality_gates_exclude_failed_networks_from_downstream_models(
    spark, warehouse, tmp_path
):
    last_readings = {
        "sound": reading("09:00", 0, 4),
        "no_weather_time": reading("09:00", 0, 4),
        "negative": reading("09:00", -1, -1),
        "uncounted": reading("09:00", None, 4),
        "undated": reading("09:00", 0, 4, loaded_at_utc=None),
    }
    readings = [
        row | {"network_id": network}
        for network, last_reading in last_readings.items()
        for row in (reading("08:00", 2, 2), last_reading)
    ]
    weather = [weather_hour("09:00", network_id="no_weather_time", loaded_at_utc=None)]
    folder = write_tables(
        tmp_path / "raw", station_snapshot=readings, weather_hourly=weather
    )
    report = gates.build_with_gates(warehouse, RawFolder(spark, folder), AS_OF)

    def get_network_ids(model):
        model_df = (
            spark.table(model) if MODELS[model].is_view else warehouse.read(model)
        )
        return {network for (network,) in rows(model_df, "network_id")}

    assert get_network_ids("stg_station_snapshot") == set(last_readings) - {"undated"}
    assert get_network_ids("bikes_docked_hourly") == {
        "sound",
        "no_weather_time",
        "negative",
    }
    assert get_network_ids("station_problem_summary") == {"sound", "no_weather_time"}
    assert get_network_ids("hourly_ride_trend") == {"sound", "no_weather_time"}
    assert get_network_ids("daily_weather_rides") == {"sound"}
    assert rows(report.where("status = 'failed'"), "network_id", "model") == [
        ("negative", "bikes_docked_hourly"),
        ("uncounted", "stg_station_snapshot"),
    ]


def test_history_run_is_idempotent(spark, warehouse, tmp_path):
    append_raw_file(
        tmp_path, "station_snapshot", [reading("08:00", 1, 1), reading("10:00", 2, 2)]
    )
    raw = RawFolder(spark, str(tmp_path))
    recorded_counts = [
        history.snapshot_stations(warehouse, raw, map(at, run_times))
        for run_times in (["09:00"], ["11:00", "09:00", "10:00"], ["11:00"], ["09:00"])
    ]
    assert recorded_counts == [1, 2, 0, 0]
    versions = warehouse.read("station_capacity_history")
    assert rows(versions, "valid_from", "valid_to", "capacity") == [
        (at("09:00"), at("11:00"), 2),
        (at("11:00"), None, 4),
    ]


def test_history_run_skips_old_readings_and_closed_versions(spark, warehouse, tmp_path):
    raw = RawFolder(spark, str(tmp_path))
    table = warehouse["station_capacity_history"]
    append_raw_file(
        tmp_path, "station_snapshot", [reading("08:00", 1, 1), reading("10:00", 2, 2)]
    )
    history.snapshot_stations(warehouse, raw, [at("09:00"), at("11:00")])
    [closed_versions_file] = [
        file for file in table.read().inputFiles() if "_part=20" in file
    ]
    # Corrupt everything but the Parquet footer, whose statistics show the file has no new rows.
    [old_file] = (tmp_path / "station_snapshot.parquet").iterdir()
    content = old_file.read_bytes()
    original_stat = old_file.stat()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    old_file.write_bytes(
        b"\xff" * (len(content) - footer_size) + content[-footer_size:]
    )
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    append_raw_file(tmp_path, "station_snapshot", [reading("07:00", 3, 3, "late")])
    history.snapshot_stations(warehouse, raw, [at("12:00")])
    assert closed_versions_file in table.read().inputFiles()
    assert rows(table.read(), "station_id", "capacity") == [
        ("a", 2),
        ("a", 4),
        ("late", 6),
    ]
