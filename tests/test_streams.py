"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse import session
from spokehouse.cli import STREAMS
from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries import streams_sql
from spokehouse.queries.inputs import AS_OF
from spokehouse.sources.raw import RawFolder
from spokehouse.sources.schemas import RAW_TIME_COLUMNS
from spokehouse.sources.table import Table
from spokehouse.streaming import hourly, monitoring
from spokehouse.streaming.runner import Stream
from tests import awkward
from tests.builders import at, append_raw_file, reading
from tests.compare import assert_tables_equal, rows, run_sql
from tests.faults import FailingWarehouse


def lacks_key(row):
    return row["station_id"] is None or row["snapshot_ts_utc"] is None


def is_late(row, arrival="loaded_at_utc"):
    return bool(row[arrival]) and row[arrival] - row["snapshot_ts_utc"] > timedelta(
        hours=48
    )


def lacks_key_or_is_late(row):
    return lacks_key(row) or is_late(row, "received_at")


@dataclass(frozen=True)
class StreamingJobCase:
    """A job's input and output tables, and the table whose write fails in the second micro-batch."""

    inputs: tuple[str, ...]
    result: str
    fails_at: str
    sets_aside: Callable[[dict], bool] | None = None


READINGS = ("station_snapshot",)
BATCHES = ("station_batches",)
CASES = {
    "rides_with_weather": StreamingJobCase(
        (*READINGS, "weather_hourly"), *["rides_with_weather"] * 2
    ),
    "moved_hourly": StreamingJobCase(READINGS, "live_moved_hourly", "station_heads"),
    "status_changes": StreamingJobCase(READINGS, "status_changes", "status_changes"),
    "feed_silence": StreamingJobCase(READINGS, "feed_silences", "network_heads"),
    "docked_hourly": StreamingJobCase(
        READINGS, "live_docked_hourly", "live_docked_hourly", is_late
    ),
    "station_status": StreamingJobCase(READINGS, "status_board", "status_board"),
    "station_ingest": StreamingJobCase(
        ("station_polls",), "station_snapshot", "rejected_station_polls"
    ),
    "weather_ingest": StreamingJobCase(
        ("weather_polls",), "weather_hourly", "rejected_weather_polls"
    ),
    "reading_upsert": StreamingJobCase(
        BATCHES, "current_readings", "current_readings", lacks_key
    ),
    "reading_dedup": StreamingJobCase(
        BATCHES, "distinct_readings", "set_aside", lacks_key_or_is_late
    ),
}


def split_into_three_batches(table_name):
    """Batch rows from odd days by day, out of order, and assign rows from even days at random."""
    rng, batches = Random(table_name), [[], [], []]
    for row in awkward.tables()[table_name]:
        day = row[RAW_TIME_COLUMNS[table_name]].day
        batches[rng.randrange(3) if day % 2 == 0 else day % 3].append(row)
    return batches


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_reference_sql_after_failure_and_restart(
    spark, tmp_path_factory, concurrently, name
):
    def check_stream(name):
        case = CASES[name]
        data_dir = tmp_path_factory.mktemp(name)
        job = (
            partial(STREAMS[name], until=AS_OF)
            if name == "feed_silence"
            else STREAMS[name]
        )
        warehouse = Warehouse(spark, str(data_dir / "warehouse"))
        runner = Stream(name, RawFolder(spark, str(data_dir)), warehouse)
        for batch_idx in range(3):
            for table in case.inputs:
                append_raw_file(
                    data_dir, table, split_into_three_batches(table)[batch_idx]
                )
            if batch_idx == 1:
                failing_warehouse = FailingWarehouse(
                    spark, warehouse.root, fails_at=case.fails_at
                )
                with pytest.raises(StreamingQueryException, match="outage"):
                    job(replace(runner, warehouse=failing_warehouse))
            else:
                job(runner)

        result_df = warehouse.read(case.result)
        expected = run_sql(getattr(streams_sql, f"STREAM_{name.upper()}"), data_dir)
        columns = [
            column for column in expected.column_names if column != "is_forecast"
        ]
        assert_tables_equal(result_df.select(*columns), expected.select(columns))
        if case.sets_aside:
            expected_quarantined = sum(
                map(case.sets_aside, awkward.tables()[case.inputs[0]])
            )
            assert (
                runner.workspace.read("set_aside").count() == expected_quarantined > 0
            )

    concurrently(check_stream)


def test_late_reading_corrects_next_reported_hour_across_multi_week_gap(
    spark, warehouse, tmp_path
):
    first_ts = at("2025-11-01 08:00")
    middle_ts = at("2025-12-01 08:00")
    last_ts = at("08:00")
    initial_readings = [reading(first_ts, 1, 9), reading(last_ts, 3, 7)]
    too_late = reading("2025-12-02 08:00", 0, 9, loaded_at_utc=last_ts)
    for readings in (initial_readings, [too_late], [reading(middle_ts, 8, 2)]):
        append_raw_file(tmp_path, "station_snapshot", readings)
        hourly.moved_hourly(Stream("rides", RawFolder(spark, str(tmp_path)), warehouse))
    flows = rows(
        warehouse.read("live_moved_hourly"), "date_hour_utc", "arrivals", "departures"
    )
    assert flows == [(middle_ts, 7, 0), (last_ts, 0, 5)]


def test_late_reading_retracts_status_change_event(spark, warehouse, tmp_path):
    earlier_ts = at("2026-01-09 08:00")
    for ts in (at("08:00"), earlier_ts):
        append_raw_file(tmp_path, "station_snapshot", [reading(ts, 0, 5)] * 2)
        monitoring.status_changes(
            Stream("events", RawFolder(spark, str(tmp_path)), warehouse)
        )
    events = rows(
        warehouse.read("status_changes"), "changed_at", "from_state", "to_state"
    )
    assert events == [(earlier_ts, "ok", "empty")]


def test_station_state_sort_respects_max_task_rows(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    original_write = Table._write

    def explain_and_write(table, base, df):
        if table.path.endswith(("station_states", "status_changes")):
            df.explain()
        return original_write(table, base, df)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 10)
    bikes_by_time = {"08:00": 0, "08:20": 0, "08:40": 1}
    readings = [
        reading(time, bikes_by_time[time], 5, f"s{n}")
        for time in bikes_by_time
        for n in range(10)
    ]
    append_raw_file(tmp_path, "station_snapshot", readings)
    monitoring.status_changes(
        Stream("events", RawFolder(spark, str(tmp_path)), warehouse)
    )
    events = rows(
        warehouse.read("status_changes"), "changed_at", "from_state", "to_state"
    )
    assert (
        events
        == [(at("08:00"), "ok", "empty")] * 10 + [(at("08:40"), "empty", "ok")] * 10
    )
    assert capsys.readouterr().out.count(", 3), REPARTITION_BY_NUM") == 2
