"""The warehouse, a directory of tables, and the storage layout of each table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.stations import (
    NETWORK_DAY_KEY,
    NETWORK_HOUR_KEY,
    READING_KEY,
    STATION_KEY,
    STATION_HOUR_KEY,
)
from spokehouse.session import new_scratch_path
from spokehouse.sources.files import Folder
from spokehouse.sources.raw import READINGS_TABLE, Bookmark, RawFolder, Sources
from spokehouse.sources.schemas import RAW_SCHEMAS
from spokehouse.sources.table import AuditFn, Layout, MissingTableError, Table

# Station-level tables are partitioned by day. Network-level and poll-level tables are much
# smaller, so they use coarser partitions to avoid the small files problem.
_WEEKLY_PARTITION_DAYS = 7
_FOUR_WEEK_PARTITION_DAYS = 28

_READING_LAYOUT = Layout(
    READING_KEY,
    "snapshot_ts_utc",
    is_sorted=True,
    steady=[*STATION_KEY, "name", "lat", "lon", "source"],
)
_STATION_HOUR_LAYOUT = Layout(
    STATION_HOUR_KEY, "date_hour_utc", is_sorted=True, is_dense=True
)
_NETWORK_HOUR_LAYOUT = Layout(NETWORK_HOUR_KEY, "date_hour_utc", _WEEKLY_PARTITION_DAYS)
_WEATHER_HOUR_LAYOUT = Layout(
    ["network_id", "ts_utc"], "ts_utc", _WEEKLY_PARTITION_DAYS
)
_POLL_LAYOUT = Layout(["poll_id"], "fetched_at", _WEEKLY_PARTITION_DAYS)
_BATCH_LAYOUT = Layout(["batch_id"], "received_at", _WEEKLY_PARTITION_DAYS)

LAYOUTS = {
    # Landing
    "station_snapshot": _READING_LAYOUT,
    "weather_hourly": _WEATHER_HOUR_LAYOUT,
    "repair_tickets": Layout(["ticket_id"]),
    "truck_depots": Layout(["depot_id"]),
    "landed_station_polls": _POLL_LAYOUT,
    "landed_weather_polls": _POLL_LAYOUT,
    "landed_station_batches": _BATCH_LAYOUT,
    "rejected_station_polls": _POLL_LAYOUT,
    "rejected_weather_polls": _POLL_LAYOUT,
    "rejected_batches": _BATCH_LAYOUT,
    "poll_outcome_log": Layout(
        ["feed", "poll_id"], "fetched_at", _WEEKLY_PARTITION_DAYS
    ),
    # Models
    "station_digest": Layout(
        [*STATION_KEY, "date"], "date", _FOUR_WEEK_PARTITION_DAYS, is_sorted=True
    ),
    "newest_readings": Layout(STATION_KEY),
    "opening_readings": Layout(STATION_KEY),
    "bikes_docked_hourly": _STATION_HOUR_LAYOUT,
    "bikes_moved_hourly": _NETWORK_HOUR_LAYOUT,
    "daily_weather_rides": Layout(
        NETWORK_DAY_KEY, "date", _FOUR_WEEK_PARTITION_DAYS, order_by=["date"]
    ),
    "hourly_ride_trend": Layout(
        ["network_id", "hour_of_day"], order_by=["hour_of_day"]
    ),
    "rides_by_day_of_week": Layout(
        ["network_id", "day_of_week", "hour_of_day"],
        order_by=["day_of_week", "hour_of_day"],
    ),
    "station_status_current": Layout(STATION_KEY, order_by=["station_name"]),
    "station_problem_summary": Layout(
        [*STATION_KEY, "station_name"], order_by=["-downtime_pct"]
    ),
    "last_build": Layout(),
    # History
    "station_capacity_history": Layout(
        [*STATION_KEY, "valid_from"], "valid_to", _FOUR_WEEK_PARTITION_DAYS
    ),
    "complete_readings": Layout(STATION_KEY),
    "station_history": Layout([*STATION_KEY, "version_no"]),
    # Data quality
    "test_report": Layout(["model", "column_name", "test"]),
    "gate_report": Layout(["network_id", "model"]),
    "freshness_report": Layout(["source_name", "network_id"]),
    "failed_check_rows": Layout(partition_by="check_name"),
    # ML outputs
    "demand_outlook": Layout(NETWORK_HOUR_KEY, order_by=["date_hour_utc"]),
    "deployment_outlook": Layout(
        [*STATION_KEY, "date", "rush"], order_by=["date", "-rush"]
    ),
    "growth_targets": Layout(["network_id", "week_start"], order_by=["week_start"]),
    "usage_profiles": Layout(["cluster"], order_by=["cluster"]),
    # Streaming outputs
    "current_readings": _READING_LAYOUT,
    "distinct_readings": Layout(partition_by="snapshot_ts_utc"),
    "live_docked_hourly": _STATION_HOUR_LAYOUT,
    "live_moved_hourly": _NETWORK_HOUR_LAYOUT,
    "rides_with_weather": _NETWORK_HOUR_LAYOUT,
    "status_board": Layout(STATION_KEY, order_by=["station_name"]),
    "status_changes": Layout([*STATION_KEY, "changed_at"], "changed_at"),
    "feed_silences": Layout(
        ["network_id", "silent_from"], "silent_to", _WEEKLY_PARTITION_DAYS
    ),
    # Per-stream state tables
    "set_aside": Layout(partition_by="snapshot_ts_utc", days=_WEEKLY_PARTITION_DAYS),
    "station_days": Layout([*STATION_KEY, "date"], "date"),
    "station_states": Layout(READING_KEY, "snapshot_ts_utc", is_dense=True),
    "station_heads": Layout(STATION_KEY),
    "load_slots": Layout(["network_id", "slot"], "slot", _WEEKLY_PARTITION_DAYS),
    "network_heads": Layout(["network_id"]),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``, accessed by name: ``warehouse["bikes_docked_hourly"].read()``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def within(self, subdir: str) -> Warehouse:
        """Return a separate warehouse rooted at a subdirectory of this one."""
        return replace(self, root=f"{self.root}/{subdir}")

    def __getitem__(self, name: str) -> Table:
        if name not in LAYOUTS:
            raise MissingTableError(f"A warehouse holds no table named {name}")
        return Table(self.spark, f"{self.root}/{name}", LAYOUTS[name])

    def tables(self) -> list[str]:
        """Return the names of the tables that have been written."""
        version_dirs = Folder(self.spark, self.root).names("*/versions")
        return [name for name in LAYOUTS if f"{name}/versions" in version_dirs]

    def superseded_paths(self) -> list[str]:
        """Return the paths no longer referenced by any table, including per-stream state tables."""
        warehouses = [
            self,
            *map(self.within, Folder(self.spark, self.root).names("streams/*")),
        ]
        tables = [
            warehouse[name] for warehouse in warehouses for name in warehouse.tables()
        ]
        return [path for table in tables for path in table.superseded_paths()]

    def has(self, name: str) -> bool:
        return self[name].exists()

    def bookmark(self) -> Bookmark:
        return Bookmark(self[READINGS_TABLE].path, self[READINGS_TABLE].version())

    def written_after(self, bookmark: Bookmark) -> DataFrame:
        return self[READINGS_TABLE].read_written(bookmark.revision)

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read the current version of a table, optionally starting at ``since``."""
        return self[name].read(since)

    def publish(
        self, name: str, df: DataFrame, audit: AuditFn | None = None
    ) -> DataFrame:
        """Overwrite a table and return its contents as served to consumers."""
        self[name].replace(df, audit=audit)
        return self[name].serve()


def open_sources(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> Sources:
    """Open the raw tables at ``path``, which is a warehouse or a directory of plain files."""
    warehouse = Warehouse(spark, path)
    has_raw_tables = not RAW_SCHEMAS.keys().isdisjoint(warehouse.tables())
    return warehouse if has_raw_tables else RawFolder(spark, path, file_format)
