"""Feed health reports: late, missing, stale, duplicate and inconsistent readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import percentage
from spokehouse.functions.stations import (
    READING_KEY,
    STATION_KEY,
    availability,
    capacity,
    in_service,
)
from spokehouse.operators import slots
from spokehouse.operators.sequences import collapse_runs, with_row_number
from spokehouse.session import materialize
from spokehouse.sources.polls import (
    parse_station_polls,
    poll_entries,
    weather_positions,
)
from spokehouse.sources.schemas import READING_VALUES, WEATHER_ARRAYS, WEATHER_MEASURES


def late_snapshot_report(
    raw_snapshots: DataFrame,
    lookback: timedelta,
    on_time_threshold: timedelta = clock.HOUR,
) -> DataFrame:
    """Count raw readings per network and day, bucketed by ingestion delay."""
    delay = clock.elapsed("snapshot_ts_utc", "loaded_at_utc", clock.SECOND)
    on_time_seconds = on_time_threshold.total_seconds()
    lookback_seconds = lookback.total_seconds()
    return raw_snapshots.groupBy(
        "network_id", clock.utc_date("snapshot_ts_utc").alias("date")
    ).agg(
        F.count("*").alias("snapshots"),
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, on_time_seconds)).alias("on_time"),
        F.count_if((delay > on_time_seconds) & (delay <= lookback_seconds)).alias(
            "late"
        ),
        F.count_if(delay > lookback_seconds).alias("beyond_lookback"),
        F.max(delay).alias("max_delay_seconds"),
    )


def feed_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps of over an hour in each station's readings and count the missed network refreshes.

    A gap with no missed refreshes is a network-wide outage rather than a station fault.
    """
    # Gaps are longer than an hour, so only the first and last reading of each hour are needed.
    ts_col = "snapshot_ts_utc"
    readings = slots.with_date_and_hour(snapshots, ts_col)
    pivoted_bounds = slots.pivot_hours(
        readings, STATION_KEY, gap_end=f"min({ts_col})", last_at=f"max({ts_col})"
    )
    hourly_bounds = slots.unpivot_hours(
        pivoted_bounds.repartition(*STATION_KEY), "gap_end", "last_at"
    )
    previous_ts = F.lag("last_at").over(
        Window.partitionBy(*STATION_KEY).orderBy("gap_end")
    )
    gaps = hourly_bounds.select(
        *STATION_KEY, previous_ts.alias("gap_start"), "gap_end"
    ).where(clock.longer_than("gap_start", "gap_end", clock.HOUR))

    # Number each network's refreshes so that the count within a gap is a row number difference.
    refreshes = materialize(
        snapshots.select("network_id", ts_col).distinct(), "refreshes"
    )
    numbered_refreshes = with_row_number(
        refreshes, ["network_id"], ts_col, "refresh", clock.MINUTE
    )
    gap_endpoints = gaps.withColumn(ts_col, F.explode(F.array("gap_start", "gap_end")))
    missed_refreshes = F.max("refresh") - F.min("refresh") - 1
    return (
        gap_endpoints.join(numbered_refreshes, ["network_id", ts_col])
        .groupBy(*gaps.columns)
        .agg(
            clock.elapsed("gap_start", "gap_end", clock.MINUTE).alias("minutes"),
            missed_refreshes.alias("missed_refreshes"),
            F.when(missed_refreshes == 0, "network")
            .otherwise("station")
            .alias("scope"),
        )
    )


def stuck_stations(
    snapshots: DataFrame,
    min_duration: timedelta = clock.DAY,
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find each station's runs of unchanged bike and dock counts of at least ``min_duration``."""
    meets_min_duration = F.col("last_at") >= clock.shift("first_at", min_duration)
    count_cols = ["bikes_available", "docks_available"]
    complete_readings = snapshots.where(
        F.col(count_cols[0]).isNotNull() & F.col(count_cols[1]).isNotNull()
    )
    runs = collapse_runs(
        complete_readings,
        STATION_KEY,
        "snapshot_ts_utc",
        count_cols,
        max_gap,
        keep=meets_min_duration,
    )
    state = availability()
    kind = F.when(~in_service(), "shut").when(state == "ok", "frozen").otherwise(state)
    return runs.withColumn("capacity", capacity()).select(
        *STATION_KEY,
        F.col("first_at").alias("frozen_from"),
        F.col("last_at").alias("frozen_to"),
        F.col("bikes_available").alias("free_bikes"),
        F.col("docks_available").alias("empty_slots"),
        F.col("rows").alias("snapshots"),
        kind.alias("kind"),
        F.col("next_at").isNull().alias("ongoing"),
    )


def duplicate_key_report(batches: DataFrame) -> DataFrame:
    """Report reading keys that were delivered more than once.

    ``variants`` above 1 indicates conflicting values rather than harmless exact duplicates.
    ``within_batch`` flags duplicates within a single batch, which cause it to be rejected.
    """
    return (
        batches.dropna(subset=READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct(F.struct(*READING_VALUES)).alias("variants"),
            (F.count("*") > F.count_distinct("batch_id")).alias("within_batch"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def reported_capacity_mismatches(polls: DataFrame) -> DataFrame:
    """Find stations whose reported slot count differs from their bikes plus free docks."""
    entries = poll_entries(parse_station_polls(polls))
    difference = (
        F.col("slots").cast("long") - F.col("free_bikes") - F.col("empty_slots")
    )
    mismatch_ts = F.when(difference != 0, F.col("fetched_at"))
    return (
        entries.where(F.col("station_id").isNotNull() & difference.isNotNull())
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("readings_checked"),
            F.count(mismatch_ts).alias("mismatches"),
            F.max(F.abs(difference)).try_cast("int").alias("max_abs_difference"),
            F.min(mismatch_ts).alias("first_seen"),
            F.max(mismatch_ts).alias("last_seen"),
        )
        .where(F.col("mismatches") > 0)
    )


def feed_field_coverage(
    station_polls: DataFrame, weather_polls: DataFrame
) -> DataFrame:
    """Report the non-null count and percentage of each field, per feed and network.

    Check this first when a network is added or a service changes its format. Each element of a
    weather response's time array counts as one entry, regardless of which other arrays exist.
    """
    station_entries = poll_entries(parse_station_polls(station_polls)).withColumn(
        "updated_at", F.when(~F.col("time_is_fallback"), F.col("snapshot_ts_utc"))
    )
    column_mapping = dict(zip(WEATHER_ARRAYS, WEATHER_MEASURES))
    weather_entries = weather_positions(weather_polls).withColumnsRenamed(
        column_mapping
    )
    feeds = {
        "station": (
            station_entries,
            ["station_id", "updated_at", *READING_VALUES, "slots"],
        ),
        "weather": (weather_entries, ["ts_utc", *WEATHER_MEASURES]),
    }
    station_counts, weather_counts = (
        entries.groupBy(F.lit(feed).alias("feed"), "network_id")
        .agg(
            F.count("*").alias("entries"),
            *(F.count(name).alias(name) for name in fields),
        )
        .unpivot(["feed", "network_id", "entries"], fields, "field", "filled")
        for feed, (entries, fields) in feeds.items()
    )
    filled_pct = percentage("filled", "entries").alias("filled_pct")
    field_counts = station_counts.union(weather_counts)
    return field_counts.select(
        "feed", "network_id", "field", "entries", "filled", filled_pct
    )
