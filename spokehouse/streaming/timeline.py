"""Streaming ``lag`` over out-of-order rows, which Spark does not support natively."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc
from spokehouse.session import cached
from spokehouse.sources.table import Table


@dataclass(frozen=True)
class Timeline:
    """Persisted time series in which every row also stores its predecessor's ``value``.

    Each row aggregates one period of a series, such as a station-day, so series length is bounded
    by the number of periods. ``combine`` merges rows for the same period and must be idempotent
    and order-independent. The value is never null.

    ``log`` stores the rows with an added ``previous_<value>`` column; ``heads`` stores the latest
    value of each series. A new row's previous value can be read from its stored successor or from
    the head, so an insert never scans further back than its own oldest row, however long the gap
    in a series.
    """

    log: Table
    heads: Table
    value: str
    combine: Callable[[DataFrame], DataFrame]

    @property
    def series(self) -> list[str]:
        return list(self.heads.layout.key)

    @property
    def period(self) -> str:
        return self.log.layout.partition_by

    @property
    def previous(self) -> str:
        return f"previous_{self.value}"

    def insert(self, updates: DataFrame) -> set[str]:
        """Upsert rows with unique keys; return the partitions holding them and their successors.

        Reinserting the same rows returns the same partitions, so downstream tables are also
        refreshed on replay.
        """
        with cached(updates):
            if self.log.exists():
                lagged = self._among_stored(updates)
            else:
                lagged = updates.withColumn(
                    self.previous, F.lag(self.value).over(self._in_order())
                )
            with cached(lagged):
                affected_partitions = self.log.merge(lagged)
                self.heads.merge(
                    lagged.select(*self.series, self.period, self.value), self._later
                )
        return affected_partitions

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.series).orderBy(self.period)

    def _later(
        self, existing: DataFrame, updates: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        combined = existing.withColumn("rank", F.lit(0)).union(
            updates.withColumn("rank", F.lit(1))
        )
        latest = F.max(F.struct(self.period, "rank", self.value)).alias("last")
        return combined.groupBy(*key).agg(latest).select(*key, "last.*").drop("rank")

    def _among_stored(self, updates: DataFrame) -> DataFrame:
        """Return the new rows and their immediate stored successors, with their previous values."""
        key = [*self.series, self.period]
        window = self._in_order()
        min_partition = min(self.log.partitions_of(updates), default=str(date.max))
        recent = self.log.read(since=as_utc(date.fromisoformat(min_partition)))
        existing = recent.join(
            updates.select(*self.series).distinct(), self.series, "left_semi"
        )

        # Seed each series' lag from the earliest stored row read, falling back to the head.
        log_seeds = existing.groupBy(*self.series).agg(
            F.min_by(self.previous, self.period).alias("was")
        )
        heads = self.heads.read() if self.heads.exists() else existing.limit(0)
        head_seeds = heads.join(log_seeds, self.series, "left_anti").select(
            *self.series, self.value
        )
        lag_seeds = log_seeds.union(head_seeds)

        is_new = F.col("is_new").isNotNull()
        return (
            self.combine(existing.drop(self.previous).unionByName(updates))
            .join(updates.select(*key, F.lit(True).alias("is_new")), key, "left")
            .join(lag_seeds, self.series, "left")
            .withColumn(
                self.previous, F.coalesce(F.lag(self.value).over(window), "was")
            )
            .withColumn("is_affected", is_new | F.lag(is_new).over(window))
            .where("is_affected")
            .select(*updates.columns, self.previous)
        )
