"""Run Structured Streaming queries that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import longer_than
from spokehouse.plans.incremental import DOCKED_LOOKBACK
from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.raw import RawFolder

ALLOWED_LATENESS = DOCKED_LOOKBACK.span


@dataclass(frozen=True)
class Stream:
    """Source, sink and trigger configuration for a streaming job.

    Without a trigger interval (``every``), the job processes all available files and stops. The
    next run with the same ``name`` resumes from the checkpoint.
    """

    name: str
    sources: RawFolder
    warehouse: Warehouse
    every: timedelta | None = None
    files_per_batch: int = 1000

    @property
    def workspace(self) -> Warehouse:
        """The job's warehouse namespace for its checkpoint, intermediate tables and side output."""
        return self.warehouse.within(f"streams/{self.name}")

    def read(self, name: str) -> DataFrame:
        return self.sources.stream(name, self.files_per_batch)

    def run(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, until caught up or stopped."""
        if self.every is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.every.total_seconds():f} seconds"}
        query = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.workspace.root}/progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def set_aside(self, df: DataFrame, batch_id: int) -> None:
        """Quarantine rows in the workspace's ``set_aside`` table. Idempotent on batch replay."""
        table = self.workspace["set_aside"]
        if table.mark("batch") != str(batch_id):
            table.append(df, marks={"batch": str(batch_id)})


def is_late(arrival_col: str) -> Column:
    """Return whether a reading exceeds the allowed lateness. A null arrival counts as on time."""
    return longer_than("snapshot_ts_utc", arrival_col, ALLOWED_LATENESS).eqNullSafe(
        F.lit(True)
    )
