from datetime import UTC, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.operators.checks import DuplicateKeyError, require_one_row_per_hour
from spokehouse.operators.merge import OnSchemaChange, upsert
from spokehouse.sources.table import (
    MAX_PARTITION_FRAGMENTS,
    ConcurrentWriteError,
    Layout,
    MissingTableError,
    Table,
)
from tests.builders import at, make_df
from tests.compare import rows

SCHEMA = "ts timestamp, value int"
SUNDAY = at("2026-01-11 23:59")
MONDAY = at("2026-01-12 00:00")
TUESDAY = at("2026-01-13 10:00")
ORIGINAL_ROWS = [(SUNDAY, 1), (MONDAY, 2)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "my table"), Layout(["ts"], "ts"))
    table.replace(make_df(spark, SCHEMA, ORIGINAL_ROWS), marks={"batch": "1"})
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    before_df = table.read()
    assert table.merge(make_df(spark, SCHEMA, [(MONDAY, None), (TUESDAY, 3)])) == {
        "2026-01-12",
        "2026-01-13",
    }
    assert rows(table.read()) == [(SUNDAY, 1), (MONDAY, None), (TUESDAY, 3)]
    assert rows(before_df) == ORIGINAL_ROWS
    [unchanged_file] = set(before_df.inputFiles()) & set(table.read().inputFiles())
    old_partition, old_manifest = table.superseded_paths()
    assert "2026-01-11" in unchanged_file and old_partition.endswith("2026-01-12")
    assert old_manifest.endswith("01.json")
    assert table.mark("batch") == "1"
    assert rows(table.read_changed(after_version=1)) == [(MONDAY, None), (TUESDAY, 3)]
    assert table.newest() == TUESDAY.replace(tzinfo=UTC)


def test_upsert_of_new_keys_rewrites_no_files_until_compaction(spark, table):
    files = set(table.read().inputFiles())
    new_rows = []
    for minute in range(1, MAX_PARTITION_FRAGMENTS + 1):
        assert files <= (files := set(table.read().inputFiles()))
        new_rows.append((MONDAY + timedelta(minutes=minute), minute))
        table.upsert(make_df(spark, SCHEMA, new_rows[-1:]))
    assert rows(table.read()) == ORIGINAL_ROWS + new_rows
    assert rows(table.read_written(table.version() - 1)) == new_rows[-1:]
    assert len(table.read(since=MONDAY).inputFiles()) == 2


def test_upsert_rewrites_only_the_file_containing_the_updated_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    expected = {MONDAY + timedelta(minutes=minute): minute for minute in range(30)}
    table = Table(
        session, str(tmp_path / "my table"), Layout(["ts"], "ts", is_sorted=True)
    )
    table.replace(make_df(session, SCHEMA, expected.items()))
    original_files = set(table.read().inputFiles())
    for minute, unchanged_count in ((15, 2), (16, 2), (0, 1), (29, 0)):
        update = {MONDAY + timedelta(minutes=minute): None}
        table.upsert(make_df(session, SCHEMA, update.items()))
        expected |= update
        assert rows(table.read()) == list(expected.items())
        assert len(original_files & set(table.read().inputFiles())) == unchanged_count
        active_files = [file.replace("%20", " ") for file in table.read().inputFiles()]
        assert not any(
            path in file for path in table.superseded_paths() for file in active_files
        )


def test_read_since_prunes_older_files(table):
    recent_df = table.read(since=MONDAY)
    assert rows(recent_df) == [(MONDAY, 2)]
    assert len(recent_df.inputFiles()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk on fire").cast("int")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df, marks={"batch": "2"})
    uniqueness_check = partial(require_one_row_per_hour, series=[], time="ts")
    with pytest.raises(DuplicateKeyError):
        table.replace(make_df(spark, SCHEMA, ORIGINAL_ROWS * 2), audit=uniqueness_check)
    assert (rows(table.read()), table.version(), table.mark("batch")) == (
        ORIGINAL_ROWS,
        1,
        "1",
    )


def test_merge_fails_when_concurrent_writer_commits_first(spark, table):
    def upsert_after_concurrent_append(target_df, source_df, key):
        table.append(make_df(spark, SCHEMA, [(TUESDAY, 3)]))
        return upsert(target_df, source_df, key)

    with pytest.raises(ConcurrentWriteError):
        table.merge(
            make_df(spark, SCHEMA, [(MONDAY, 9)]), upsert_after_concurrent_append
        )
    assert rows(table.read()) == [*ORIGINAL_ROWS, (TUESDAY, 3)]


def test_re_adding_dropped_column_does_not_restore_old_values(spark, table):
    upsert_with_schema_sync = partial(upsert, on_schema_change=OnSchemaChange.SYNC)
    table.merge(
        make_df(spark, "ts timestamp, note string", [(MONDAY, "x")]),
        upsert_with_schema_sync,
    )
    assert rows(table.read()) == [(SUNDAY, None), (MONDAY, "x")]
    table.merge(make_df(spark, SCHEMA, [(TUESDAY, 3)]), upsert_with_schema_sync)
    assert rows(table.read()) == [(SUNDAY, None), (MONDAY, None), (TUESDAY, 3)]


def test_empty_overwrite_truncates_partition_or_table(spark, table):
    table.replace_partitions({"2026-01-12"}, make_df(spark, SCHEMA, []))
    assert rows(table.read()) == [(SUNDAY, 1)]
    table.replace(make_df(spark, SCHEMA, []))
    assert table.read().columns == ["ts", "value"]
    assert table.read().isEmpty() and table.newest() is None


def test_repeated_appends_trigger_partition_compaction(spark, table):
    new_rows = [(MONDAY, 10 + i) for i in range(MAX_PARTITION_FRAGMENTS + 1)]
    for row in new_rows:
        table.append(make_df(spark, SCHEMA, [row]))
    assert rows(table.read()) == ORIGINAL_ROWS + new_rows
    assert len(table.read(since=MONDAY).inputFiles()) == 2


@pytest.mark.parametrize(
    "day", ["id div 100", "id % 20"], ids=["in order", "scattered"]
)
def test_sorted_table_writes_one_sorted_file_per_partition_for_any_input_order(
    spark, tmp_path, day
):
    input_df = spark.range(0, 2000, 1, 8).selectExpr(
        f"timestamp_seconds(({day}) * 86400 + id) AS ts"
    )
    table = Table(spark, str(tmp_path), Layout(["ts"], "ts", is_sorted=True))
    table.replace(input_df)
    assert rows(table.read()) == rows(input_df)
    assert len(table.read().inputFiles()) == 20
    for file in table.read().inputFiles():
        timestamps = pq.ParquetFile(file.removeprefix("file://")).read()["ts"]
        assert timestamps == timestamps.sort()


def test_serve_returns_sorted_rows_with_nulls_last(spark, tmp_path):
    table = Table(spark, str(tmp_path), Layout(["ts"], order_by=["-value"]))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(make_df(spark, SCHEMA, [(TUESDAY, None), *ORIGINAL_ROWS]))
    assert [row.value for row in table.serve().collect()] == [2, 1, None]
