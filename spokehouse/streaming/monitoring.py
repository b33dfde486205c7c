"""Streaming jobs for real-time operational monitoring."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import (
    READING_KEY,
    STATION_KEY,
    alert_colour,
    availability,
    in_service,
)
from spokehouse.models.marts import station_status_current
from spokehouse.models.staging import stage_snapshots
from spokehouse.operators.latest import latest
from spokehouse.plans.quality import FRESHNESS_THRESHOLDS
from spokehouse.session import run_concurrently, estimate_sort_partitions
from spokehouse.sources.table import NULL_PARTITION
from spokehouse.streaming.runner import Stream, is_late
from spokehouse.streaming.timeline import Timeline

_STATION_DAY = [*STATION_KEY, "date"]
_SILENCE_THRESHOLDS = FRESHNESS_THRESHOLDS["station_snapshot"]


def station_status(stream: Stream) -> None:
    """Maintain ``status_board`` with each station's latest reading and alert colour.

    Spark's state store also retains closed stations that are excluded from the board, so an
    older, out-of-order reading cannot add them back.
    """

    def process_batch(latest_df: DataFrame, batch_id: int) -> None:
        board = station_status_current(latest_df).drop("latitude", "longitude")
        stream.warehouse["status_board"].replace(
            board.withColumn("alert", alert_colour())
        )

    # Including the name in the grouping key lets the aggregation run without a sort.
    snapshots = stage_snapshots(stream.read("station_snapshot"))
    stream.run(
        latest(snapshots, [*STATION_KEY, "name"], "snapshot_ts_utc"),
        process_batch,
        mode="complete",
    )


def status_changes(stream: Stream) -> None:
    """Maintain ``status_changes``: one event whenever a station becomes empty or full, or recovers.

    A late reading can add, shift or invalidate an event, so events are recomputed for its day
    and for the station's next reported day.
    """
    workspace = stream.workspace
    date = clock.utc_date("snapshot_ts_utc").alias("date")
    latest_per_day = partial(latest, key=_STATION_DAY, time="snapshot_ts_utc")
    timeline = Timeline(
        workspace["station_days"], workspace["station_heads"], "state", latest_per_day
    )
    history = workspace["station_states"]

    def process_batch(states: DataFrame, batch_id: int) -> None:
        affected_days, _ = run_concurrently(
            states.sparkSession,
            lambda: timeline.insert(
                latest_per_day(states.select(*READING_KEY, date, "state"))
            ),
            # A replayed batch appends duplicate readings, but a repeated state emits no event.
            lambda: history.append(states),
        )
        readings = history.read_partitions(affected_days).select("*", date)
        events = _find_state_changes(
            readings, timeline.log.read_partitions(affected_days)
        )
        stream.warehouse["status_changes"].replace_partitions(affected_days, events)

    on_time_df = stream.read("station_snapshot").where(~is_late("loaded_at_utc"))
    in_service_df = stage_snapshots(on_time_df).where(in_service())
    bikes = F.col("bikes_available").alias("free_bikes")
    stream.run(
        in_service_df.select(*READING_KEY, availability().alias("state"), bikes),
        process_batch,
    )


def _find_state_changes(readings: DataFrame, station_days: DataFrame) -> DataFrame:
    """Return the readings that change a station's state, given each day's ``previous_state``.

    Readings are sorted once, in partitions of bounded size. Only the first reading of each day
    and those whose state differs from the previous reading reach the join.
    """
    day_window = Window.partitionBy(*_STATION_DAY).orderBy("snapshot_ts_utc")
    candidates = (
        readings.repartition(estimate_sort_partitions(readings), *_STATION_DAY)
        .withColumn("earlier_state", F.lag("state").over(day_window))
        .where(~F.col("state").eqNullSafe(F.col("earlier_state")))
    )
    from_state = F.coalesce("earlier_state", "previous_state", F.lit("ok"))
    initial_states = station_days.select(*_STATION_DAY, "previous_state").hint("merge")
    transitions = candidates.join(initial_states, _STATION_DAY).select(
        *STATION_KEY,
        F.col("snapshot_ts_utc").alias("changed_at"),
        from_state.alias("from_state"),
        F.col("state").alias("to_state"),
        "free_bikes",
    )
    return transitions.where(F.col("from_state") != F.col("to_state"))


def feed_silence(stream: Stream, until: datetime | None = None) -> None:
    """Maintain ``feed_silences``: gaps in a network's loads that exceed the freshness threshold.

    An ongoing silence has a null ``silent_to`` and is measured up to ``until``, which defaults to
    each micro-batch's processing time. Loads after ``until`` are ignored. If no network delivers
    data, no micro-batch is triggered; the freshness check detects that case.
    """
    workspace = stream.workspace
    timeline = Timeline(
        workspace["load_slots"],
        workspace["network_heads"],
        "last_load",
        _get_slot_boundaries,
    )

    def process_batch(loads: DataFrame, batch_id: int) -> None:
        affected_weeks = timeline.insert(_get_slot_boundaries(loads))
        closed_gaps = timeline.log.read_partitions(affected_weeks).select(
            "network_id",
            F.col("previous_last_load").alias("silent_from"),
            F.col("first_load").alias("silent_to"),
        )
        heads = timeline.heads.read()
        open_gaps = heads.select("network_id", F.col("last_load").alias("silent_from"))
        gaps = closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        silences = _find_feed_silences(gaps, until or datetime.now(UTC))
        stream.warehouse["feed_silences"].replace_partitions(
            {*affected_weeks, NULL_PARTITION}, silences
        )

    loaded_at = F.col("loaded_at_utc")
    load_filter = loaded_at <= clock.instant(until) if until else loaded_at.isNotNull()
    slot = clock.truncate(loaded_at, _SILENCE_THRESHOLDS.warn_after).alias("slot")
    boundary_cols = loaded_at.alias("first_load"), loaded_at.alias("last_load")
    readings = stream.read("station_snapshot").where(load_filter)
    stream.run(readings.select("network_id", slot, *boundary_cols), process_batch)


def _get_slot_boundaries(loads: DataFrame) -> DataFrame:
    """Return each slot's first and last load; a slot is too short to contain a whole silence."""
    boundary_cols = F.min("first_load").alias("first_load"), F.max("last_load").alias(
        "last_load"
    )
    return loads.groupBy("network_id", "slot").agg(*boundary_cols)


def _find_feed_silences(gaps: DataFrame, now: datetime) -> DataFrame:
    start = F.col("silent_from")
    end = F.coalesce("silent_to", clock.instant(now))
    severity_cols = {
        "minutes": clock.elapsed(start, end, clock.MINUTE),
        "status": _SILENCE_THRESHOLDS.status(start, end),
    }
    silences = gaps.where(clock.longer_than(start, end, _SILENCE_THRESHOLDS.warn_after))
    return silences.withColumns(severity_cols)
