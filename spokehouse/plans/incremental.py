"""Incremental updates for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import (
    NETWORK_HOUR_KEY,
    STATION_KEY,
    STATION_HOUR_KEY,
)
from spokehouse.models.hourly import bikes_docked_hourly
from spokehouse.models.marts import station_digest
from spokehouse.models.staging import stage_snapshots
from spokehouse.operators import slots
from spokehouse.operators.merge import OnSchemaChange, replace_groups, upsert
from spokehouse.operators.sieve import split_by_bloom_filter
from spokehouse.plans.newest import NewestReadings
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import materialize
from spokehouse.sources.raw import READINGS_TABLE, Sources
from spokehouse.sources.table import CommitMetadata, Table


@dataclass(frozen=True)
class Lookback:
    """The window each update reprocesses, measured back from the latest row across all networks.

    Late-arriving data outside this window is not reflected until a repair or a full refresh. An
    existing but empty table has no latest row; it is rebuilt if ``refills_empty`` is set, and
    otherwise stays empty until a full refresh.
    """

    span: timedelta
    refills_empty: bool = True


DOCKED_LOOKBACK = Lookback(timedelta(hours=48))
MOVED_LOOKBACK = Lookback(timedelta(hours=72))
DAILY_LOOKBACK = Lookback(timedelta(days=1), refills_empty=False)


def update(
    table: Table,
    compute: Callable[[datetime | None], DataFrame],
    lookback: Lookback,
    on_schema_change: OnSchemaChange = OnSchemaChange.SYNC,
    marks: CommitMetadata | None = None,
) -> None:
    """Recompute and upsert the lookback window, or build the table if it does not exist.

    ``compute(since)`` returns the table's rows starting at ``since``, or all rows for ``None``.
    The start time is passed as a literal so that ``compute`` can prune partitions.
    """
    latest_ts = table.newest()
    if latest_ts is not None:
        merge_fn = partial(upsert, on_schema_change=on_schema_change)
        table.merge(compute(latest_ts - lookback.span), merge_fn, marks)
    elif lookback.refills_empty or not table.exists():
        table.replace(compute(None), marks)


def update_with_prior_hour(
    warehouse: Warehouse,
    name: str,
    sources: Sources,
    model: Callable[[DataFrame, datetime | None], DataFrame],
    lookback: Lookback,
    marks: CommitMetadata | None = None,
) -> None:
    """Update a table whose ``model(readings, since)`` compares each hour with the previous one.

    The model receives the staged readings in the lookback window, plus each station's last reading
    before it, regardless of age. Those prior readings are persisted, so the full history is
    scanned only on the initial build.
    """
    table = warehouse[name]
    prior_state = NewestReadings(warehouse["opening_readings"], sources)

    def compute(since: datetime | None) -> DataFrame:
        readings = stage_snapshots(sources.read(READINGS_TABLE, since))
        return model(
            readings.unionByName(prior_state.advance(since)) if since else readings,
            since,
        )

    update(table, compute, lookback, marks=marks)
    if not prior_state.table.exists() and (latest_ts := table.newest()):
        prior_state.advance(latest_ts - lookback.span)


def update_digest(warehouse: Warehouse, marks: CommitMetadata | None = None) -> None:
    """Update ``station_digest`` from the daily raw partitions changed since its last update.

    This lets the scheduled build avoid a full scan of the readings.
    """
    raw = warehouse["station_snapshot"]
    digest = warehouse["station_digest"]
    last_version = digest.mark("raw_version")
    marks = {**(marks or {}), "raw_version": str(raw.version())}
    updates = station_digest(stage_snapshots(raw.read_changed(int(last_version or 0))))
    if last_version is None:
        digest.replace(updates, marks)
    elif last_version != marks["raw_version"]:
        digest.merge(updates, replace_groups, marks)


def repair_docked_hours(
    table: Table, raw: DataFrame, loaded_since: datetime
) -> DataFrame:
    """Recompute station hours with newly loaded readings, however late, and return the changes.

    A reading with a null load time is treated as new. Only partitions containing a changed hour
    are rewritten. A Bloom filter prunes station days without new readings before each join.
    """
    loaded_at = F.col("loaded_at_utc")
    hour = clock.truncate_to_hour("snapshot_ts_utc")
    new_rows = raw.where(
        loaded_at.isNull() | (loaded_at >= clock.instant(loaded_since))
    )
    by_day = slots.with_date_and_hour(new_rows, "snapshot_ts_utc").groupBy(
        *STATION_KEY, "date"
    )
    hour_bitmask = F.expr("bit_or(shiftleft(1, hour))").alias("new_hours")
    affected_days = materialize(
        by_day.agg(hour_bitmask, F.min(hour).alias("date_hour_utc")), "touched-days"
    )
    since = clock.collect_timestamp(affected_days, F.min("date_hour_utc"))
    recent_readings = clock.filter_since(stage_snapshots(raw), "snapshot_ts_utc", since)
    dated_readings = slots.with_date_and_hour(recent_readings, "snapshot_ts_utc")
    candidates, _ = split_by_bloom_filter(
        dated_readings, affected_days, [*STATION_KEY, "date"]
    )
    readings = candidates.join(
        affected_days.hint("shuffle_hash"), [*STATION_KEY, "date"]
    )
    recomputed = bikes_docked_hourly(readings.where(F.getbit("new_hours", "hour") == 1))

    station_day_key = [*STATION_KEY, clock.utc_date("date_hour_utc")]

    def upsert_with_bloom_filter(
        existing: DataFrame, batch: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        affected, unaffected = split_by_bloom_filter(existing, batch, station_day_key)
        return upsert(affected.hint("merge"), batch, key).unionByName(unaffected)

    values = F.struct("bikes_docked", "capacity")
    existing, _ = split_by_bloom_filter(
        table.read_partitions(table.partitions_of(affected_days)),
        affected_days,
        station_day_key,
    )
    # Force a sort-merge join: station hours compress so well that their file size makes them look
    # small enough to broadcast.
    existing = existing.hint("merge")
    joined = recomputed.join(
        existing.select(*STATION_HOUR_KEY, values.alias("old")),
        STATION_HOUR_KEY,
        "left",
    )
    changes = joined.where(~values.eqNullSafe(F.col("old"))).select(
        *STATION_HOUR_KEY,
        F.when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
        .alias("change_kind"),
        F.col("old.bikes_docked").alias("old_bikes_docked"),
        F.col("old.capacity").alias("old_capacity"),
        "bikes_docked",
        "capacity",
    )
    changes = materialize(changes, "repairs")
    table.merge(changes.select(*recomputed.columns), upsert_with_bloom_filter)
    return changes


def find_ride_drift(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the network hours where stored ride estimates differ from a full rebuild."""
    incremental_df = existing.select(
        *NETWORK_HOUR_KEY, F.col("bikes_moved_estimate").alias("incremental_rides")
    )
    full_df = rebuilt.select(
        *NETWORK_HOUR_KEY, F.col("bikes_moved_estimate").alias("full_rides")
    )
    incremental_rides = F.col("incremental_rides")
    full_rides = F.col("full_rides")
    drift_kind = (
        F.when(incremental_rides.isNull(), "missing")
        .when(incremental_rides < full_rides, "undercount")
        .otherwise("overcount")
    )
    joined = incremental_df.join(full_df, NETWORK_HOUR_KEY, "full")
    return joined.where(~incremental_rides.eqNullSafe(full_rides)).withColumn(
        "kind", drift_kind
    )
