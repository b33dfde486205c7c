"""Test that station hours are shuffled as daily rows and repairs shuffle only affected days."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from spokehouse import session
from spokehouse.models import hourly
from spokehouse.operators.sieve import MAX_BLOOM_WORDS, split_by_bloom_filter
from spokehouse.plans import incremental
from spokehouse.queries import builds
from tests.builders import at, reading, make_staged_snapshots, write_tables
from tests.compare import rows


def test_readings_are_shuffled_as_one_row_per_station_and_day(spark, capsys):
    hourly.aggregate_station_hours(
        make_staged_snapshots(spark, reading("08:00", 1, 1), reading("09:00", 1, 1))
    ).explain()
    [shuffle_key] = re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", shuffle_key) == ["network_id", "station_id", "date"]


def test_aggregation_preserves_boundary_counts_and_timestamps(spark):
    int_min = -(2**31)
    int_max = 2**31 - 1
    hour_start = at("1969-12-31 23:00")
    hour_end = hour_start + timedelta(hours=1, microseconds=-1)
    readings = [
        reading(hour_start, int_min, int_max, "a"),
        reading(hour_end, int_max, int_min, "b"),
        reading(hour_end - timedelta(microseconds=1), int_max, int_max, "c"),
        reading(hour_end, None, None, "c"),
        reading(hour_start, 1, 1, "d", snapshot_ts_utc=None),
    ]
    columns = (
        "date_hour_utc",
        "last_snapshot_ts",
        "bikes_available",
        "docks_available",
        "snapshots",
    )
    assert rows(
        hourly.aggregate_station_hours(make_staged_snapshots(spark, *readings)),
        "station_id",
        *columns,
    ) == [
        ("a", hour_start, hour_start, int_min, int_max, 1),
        ("b", hour_start, hour_end, int_max, int_min, 1),
        ("c", hour_start, hour_end, None, None, 2),
        ("d", None, None, None, None, 1),
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 1000), (MAX_BLOOM_WORDS, 105)])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, words, most
):
    keys_df = spark.range(0, 1000, 10)
    candidates, non_matches = map(
        rows,
        split_by_bloom_filter(spark.range(1000), keys_df.union(keys_df), ["id"], words),
    )
    assert set(rows(keys_df)) <= set(candidates) and len(candidates) <= most
    assert sorted(candidates + non_matches) == rows(spark.range(1000))


def test_repair_prefilters_history_before_shuffle(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain("formatted")
        return session.materialize(df, label)

    monkeypatch.setattr(incremental, "materialize", explain_and_materialize)
    late_reading = reading("2025-11-01 08:30", 2, 4, loaded_at_utc=None)
    readings = [reading("2025-11-01 08:00", 1, 5), late_reading, reading("08:00", 3, 3)]
    data_dir = write_tables(tmp_path, station_snapshot=readings)
    changes_df = builds.docked_hourly_late_repair(spark, data_dir)
    assert rows(changes_df) == [
        ("north", "a", at("2025-11-01 08:00"), "updated", 1, 6, 2, 6)
    ]
    assert capsys.readouterr().out.count("BroadcastHashJoin LeftOuter") == 2


def test_station_hours_write_respects_max_task_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 10)
    snapshots_df = make_staged_snapshots(
        spark, *(reading("08:00", 1, 1, f"s{n}") for n in range(40))
    )
    published_df = warehouse.publish(
        "bikes_docked_hourly", hourly.bikes_docked_hourly(snapshots_df)
    )
    row_counts = [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in published_df.inputFiles()
    ]
    assert row_counts == [10] * 4
