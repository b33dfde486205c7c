"""Jobs that maintain the SCD Type 2 history of the station dimension."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.functions import clock
from spokehouse.functions.stations import STATION_KEY
from spokehouse.models import history
from spokehouse.operators.versions import apply_scd2_changes
from spokehouse.plans.newest import NewestReadings
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import cached
from spokehouse.sources.raw import Sources
from spokehouse.sources.table import NULL_PARTITION

log = logging.getLogger(__name__)


def snapshot_stations(
    warehouse: Warehouse, sources: Sources, run_times: Iterable[datetime]
) -> int:
    """Record new and changed stations from the readings loaded before each run time.

    Runs at or before the last recorded run are skipped, which makes this idempotent. Each run
    reads only the data loaded or corrected since the previous run, and rewrites only the open
    versions. Returns the number of runs recorded.
    """
    table = warehouse["station_capacity_history"]
    last_run = datetime.fromisoformat(table.mark("run_time") or "0001-01-01T00:00Z")
    pending_runs = sorted(
        time for time in set(map(clock.as_utc, run_times)) if time > last_run
    )
    if not pending_runs:
        log.warning(
            "The history already reaches %s; there is nothing to record", last_run
        )
        return 0

    state_table = warehouse["complete_readings"]
    latest = NewestReadings(
        state_table, sources, limited_by="loaded_at_utc", complete_only=True
    )
    open_partitions = {NULL_PARTITION}
    for run_time in pending_runs:
        current = history.extract_station_attributes(latest.advance(run_time))
        existing = table.read_partitions(open_partitions) if table.exists() else None
        versions = apply_scd2_changes(
            existing, current, STATION_KEY, history.ATTRIBUTES, run_time
        )
        table.replace_partitions(
            open_partitions, versions, {"run_time": run_time.isoformat()}
        )
    return len(pending_runs)


def backfill_station_history(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Rebuild the full history, with version numbers, from all staged readings in one batch."""
    with cached(history.build_station_versions(snapshots)) as versions:
        return warehouse.publish(
            "station_history", history.add_version_number(versions)
        )
