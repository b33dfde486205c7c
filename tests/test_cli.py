"""End-to-end CLI tests, from feed to dashboard, using synthetic API responses."""

import csv
import json

import pytest

from spokehouse import cli
from tests.builders import (
    at,
    append_raw_file,
    poll,
    reading,
    station_body,
    weather_hour,
    write_tables,
)
from tests.compare import rows

NOON = "2026-01-12T12:00"


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*arguments):
        return cli.main([*map(str, arguments), "--warehouse", warehouse.root], spark)

    return run_cli


@pytest.fixture
def raw(tmp_path):
    empty_station = {"id": "a", "name": "Quay", "free_bikes": 0, "empty_slots": 8}
    write_tables(
        tmp_path / "raw",
        station_snapshot=[reading("10:50", 5, 3)],
        weather_hourly=[weather_hour("11:00", precip_mm=1.5)],
        station_polls=[poll(1, "11:50", station_body(None, empty_station))],
    )
    return tmp_path / "raw"


def test_failed_checks_set_exit_status(warehouse, run, raw):
    assert run("freshness", "--raw", raw, "--as-of", "2026-01-12T12:50+01:00") == 0
    assert (
        run("freshness", "--raw", raw, "--as-of", "2026-01-12T11:50:01")
        == cli.EXIT_CHECK_FAILED
    )
    append_raw_file(raw, "station_snapshot", [reading("09:00", None, 3)])
    assert run("test", "--raw", raw, "--store-failures") == cli.EXIT_CHECK_FAILED
    assert warehouse.read("failed_check_rows").count() == 2
    assert run("gated-build", "--raw", raw, "--as-of", NOON) == cli.EXIT_CHECK_FAILED


def test_stream_ingests_fetched_polls(spark, warehouse, run, tmp_path):
    feed = tmp_path / "feed.json"
    networks = tmp_path / "networks.csv"
    raw_dir = tmp_path / "inbox"
    networks.write_text(
        f"network_id,stations_url,latitude,longitude\nnorth,{feed.as_uri()},,\n"
    )
    raw_args = ["--raw", str(raw_dir), "--raw-format", "json"]
    for bikes in (1, 2):
        feed.write_text(station_body(NOON, {"id": "a", "free_bikes": bikes}))
        assert cli.main(["fetch", "--networks", str(networks), *raw_args], spark) == 0
        assert run("stream", "station_ingest", *raw_args) == 0
        assert rows(warehouse.read("station_snapshot"), "free_bikes") == [(bikes,)]


def test_streams_and_batch_jobs_share_a_warehouse(warehouse, run, raw):
    def make_correction_poll(poll_id, bikes):
        station_record = {"id": "a", "free_bikes": bikes, "empty_slots": 1}
        return poll(poll_id, NOON, station_body("2026-01-12T09:00", station_record))

    append_raw_file(
        raw,
        "station_snapshot",
        [reading("09:00", 1, 1, source="older", loaded_at_utc=None)],
    )
    append_raw_file(raw, "station_polls", [make_correction_poll(2, bikes=2)])
    assert run("import", "--raw", raw) == 0
    for job in ("station_ingest", "weather_ingest"):
        assert run("stream", job, "--raw", raw) == 0
    columns = "free_bikes", "source", "loaded_at_utc"
    assert (2, "older", None) in rows(warehouse.read("station_snapshot"), *columns)

    append_raw_file(raw, "station_polls", [make_correction_poll(3, bikes=3)])
    assert run("ingest", "stations", "--raw", raw, "--since", NOON) == 0
    assert run("build", "--as-of", NOON, "--select", "+daily_weather_rides") == 0
    assert rows(warehouse.read("daily_weather_rides"), "rides", "rain_mm") == [
        (2 + 5, 1.5)
    ]


def test_late_arriving_batch_is_included_in_rides_after_repair(warehouse, run, raw):
    late_reading = reading("2026-01-02 08:00", 1, 9, batch_id=1, received_at=at(NOON))
    append_raw_file(raw, "station_batches", [late_reading])
    assert run("import", "--raw", raw) == 0
    assert run("build", "--select", "+bikes_moved_hourly") == 0
    assert warehouse.read("bikes_moved_hourly").isEmpty()

    assert run("ingest", "batches", "--raw", raw) == 0
    assert run("repair", "--loaded-since", NOON) == 0
    assert run("build", "--select", "bikes_moved_hourly", "--full-refresh") == 0
    assert run("backfill") == 0
    assert rows(warehouse.read("bikes_moved_hourly")) == [("north", at("10:00"), 4)]
    assert rows(warehouse.read("station_history"), "version_no", "capacity") == [
        (1, 10),
        (2, 8),
    ]


def test_unavailable_service_is_reported_and_recorded_as_rejected_poll(
    spark, warehouse, run, tmp_path, capsys
):
    networks = tmp_path / "networks.csv"
    raw_dir = str(tmp_path / "inbox")
    networks.write_text("network_id,stations_url,latitude,longitude\nnorth,,50,10\n")
    service_args = ["--weather-url", (tmp_path / "nowhere").as_uri(), "--tries", "1"]
    status = cli.main(
        ["fetch", "--networks", str(networks), "--raw", raw_dir, *service_args], spark
    )
    assert status == cli.EXIT_CHECK_FAILED and "URLError" in capsys.readouterr().out
    assert run("ingest", "weather", "--raw", raw_dir) == 0
    assert rows(warehouse.read("rejected_weather_polls"), "reason") == [("no_body",)]


@pytest.mark.parametrize(
    ("arguments", "status", "message"),
    [
        (["build", "--select", "rides"], 2, "invalid model"),
        (["build", "--as-of", "tomorrow"], 2, "invalid timestamp"),
        (["show", "test_report"], 1, "No table at"),
    ],
)
def test_user_errors_exit_with_error_message(run, capsys, arguments, status, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == status and message in capsys.readouterr().err
