"""Streaming jobs that ingest polls and parsed readings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.stations import READING_KEY
from spokehouse.operators.merge import last_write_wins
from spokehouse.plans.ingest import BATCH_ORDER, POLL_ORDER, Feed
from spokehouse.session import cached, run_concurrently
from spokehouse.sources.schemas import READING_VALUES
from spokehouse.streaming.runner import Stream, is_late


def ingest_polls(stream: Stream, feed: Feed) -> None:
    """Upsert a feed's incoming polls into its raw table and record rejected polls.

    Each row stores the ``fetched_at`` and ``poll_id`` of its source poll, so a late-arriving older
    poll cannot overwrite a newer one. Imported rows are treated as older than any poll.
    """
    table = stream.warehouse[feed.table]
    merge_fn = partial(_merge_writes, order=POLL_ORDER, earliest=feed.insert_only)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.parse(batch_df)) as parsed_df:
            table.upsert(feed.writes(parsed_df), merge_fn)
            feed.record_rejections(stream.warehouse, parsed_df)

    stream.run(stream.read(feed.polls), process_batch)


def upsert_readings(stream: Stream) -> None:
    """Maintain ``current_readings`` with each reading's latest values and first arrival time."""
    table = stream.warehouse["current_readings"]
    merge_fn = partial(_merge_writes, order=BATCH_ORDER, earliest=["loaded_at_utc"])
    loaded_at = F.col("received_at").alias("loaded_at_utc")

    def upsert_batch(df: DataFrame) -> None:
        table.upsert(
            df.select(*READING_KEY, *READING_VALUES, loaded_at, *BATCH_ORDER), merge_fn
        )

    _run_with_quarantine(stream, F.when(_has_null_key(), "null_key"), upsert_batch)


def deduplicate_readings(stream: Stream) -> None:
    """Append deduplicated readings to ``distinct_readings``. Corrections count as new readings.

    Each micro-batch is deduplicated against the existing daily partitions it overlaps, so the
    job needs no unbounded streaming state.
    """
    table = stream.warehouse["distinct_readings"]

    def append_new_readings(df: DataFrame) -> None:
        new_readings = df.select(*READING_KEY, *READING_VALUES).distinct()
        if table.exists():
            new_readings = new_readings.subtract(
                table.read_partitions(table.partitions_of(df))
            )
        table.append(new_readings)

    reject_reason = F.when(_has_null_key(), "null_key").when(
        is_late("received_at"), "too_late"
    )
    _run_with_quarantine(stream, reject_reason, append_new_readings)


def _has_null_key() -> Column:
    return F.col("station_id").isNull() | F.col("snapshot_ts_utc").isNull()


def _run_with_quarantine(
    stream: Stream, reject_reason: Column, write_fn: Callable[[DataFrame], None]
) -> None:
    """Quarantine readings with a non-null ``reject_reason`` and pass the rest to ``write_fn``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_fn(batch_df.where(is_valid)),
            lambda: stream.set_aside(batch_df.where(~is_valid), batch_id),
        )

    stream.run(
        stream.read("station_batches").withColumn("reason", reject_reason),
        process_batch,
    )


def _merge_writes(
    stored: DataFrame,
    writes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    earliest: Sequence[str],
) -> DataFrame:
    combined_df = writes.unionByName(stored, allowMissingColumns=True)
    return last_write_wins(combined_df, key, order, earliest)
