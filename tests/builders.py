"""Builders for small test inputs. Timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.staging import stage_snapshots, stage_weather
from spokehouse.sources.schemas import RAW_SCHEMAS, WEATHER_ARRAYS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(moment: str | datetime) -> datetime:
    """Parse an ISO timestamp; a time without a date defaults to Monday 2026-01-12."""
    if isinstance(moment, datetime):
        return moment
    return datetime.fromisoformat(moment if "-" in moment else f"2026-01-12 {moment}")


def reading(
    time: str | datetime,
    bikes: int | None,
    docks: int | None,
    station: str | None = "a",
    **overrides,
) -> dict:
    """Build a ``station_snapshot`` row with no load delay by default."""
    return {
        "network_id": "north",
        "station_id": station,
        "snapshot_ts_utc": at(time),
        "free_bikes": bikes,
        "empty_slots": docks,
        "name": "Quay",
        "lat": 50.0,
        "lon": 10.0,
        "source": "bikefeed",
        "loaded_at_utc": at(time),
        **overrides,
    }


def weather_hour(time: str | datetime, **overrides) -> dict:
    return {
        "network_id": "north",
        "ts_utc": at(time),
        "loaded_at_utc": at(time),
        **overrides,
    }


def poll(
    poll_id: int, fetched_at: str | datetime, body: str | None, network="north"
) -> dict:
    return {
        "poll_id": poll_id,
        "network_id": network,
        "fetched_at": at(fetched_at),
        "body": body,
    }


def station_body(updated_at: str | None, *stations: dict) -> str:
    return json.dumps({"network": {"updated_at": updated_at, "stations": stations}})


def weather_body(
    times: Sequence[str | None], fill_value: float = 1.0, **overrides
) -> str:
    """Build a weather response, using ``fill_value`` for every measure not in ``overrides``."""
    defaults = {name: [fill_value] * len(times) for name in WEATHER_ARRAYS}
    return json.dumps({"hourly": {"time": times, **defaults, **overrides}})


def make_arrow_table(schema_ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, RAW_SCHEMAS[name], rows)


def make_staged_snapshots(spark: SparkSession, *readings: dict) -> DataFrame:
    return stage_snapshots(make_raw_df(spark, "station_snapshot", readings))


def make_staged_weather(spark: SparkSession, *rows: dict) -> DataFrame:
    return stage_weather(make_raw_df(spark, "weather_hourly", rows))


def make_rides_df(
    spark: SparkSession, rides: dict[str | datetime, int], network="north"
) -> DataFrame:
    """Build a DataFrame of hourly ride estimates for one network."""
    schema_ddl = "network_id string, date_hour_utc timestamp, bikes_moved_estimate int"
    return make_df(
        spark, schema_ddl, [(network, at(hour), count) for hour, count in rides.items()]
    )


def append_raw_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a raw table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(RAW_SCHEMAS[name], rows), part_path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables, leaving unspecified ones empty."""
    for name in RAW_SCHEMAS:
        append_raw_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
