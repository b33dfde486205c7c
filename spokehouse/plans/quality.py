"""Data quality checks, source freshness thresholds and their reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import STATION_HOUR_KEY
from spokehouse.models import hourly, staging
from spokehouse.operators.checks import (
    Check,
    FreshnessThresholds,
    accepted_range,
    count_failures,
    not_null,
    station_capacity_valid,
    unique_combination,
)
from spokehouse.sources.raw import Sources

CHECKS = {
    "station_snapshot": [
        not_null("station_id"),
        not_null("snapshot_ts_utc"),
        not_null("loaded_at_utc"),
    ],
    "weather_hourly": [not_null("ts_utc"), not_null("loaded_at_utc")],
    "stg_station_snapshot": [
        not_null("station_id"),
        not_null("capacity"),
        station_capacity_valid("capacity", "bikes_available", "docks_available"),
    ],
    "stg_weather_hourly": [not_null("date_hour_utc")],
    "bikes_docked_hourly": [
        unique_combination(STATION_HOUR_KEY),
        not_null("station_id"),
        not_null("date_hour_utc"),
        not_null("bikes_docked"),
        not_null("capacity"),
        accepted_range("bikes_docked", low=0),
        accepted_range("capacity", low=0),
    ],
}

FRESHNESS_THRESHOLDS = {
    "station_snapshot": FreshnessThresholds(
        timedelta(minutes=30), timedelta(minutes=60)
    ),
    "weather_hourly": FreshnessThresholds(timedelta(hours=2), timedelta(hours=4)),
}


def get_models_to_test(
    sources: Sources, docked: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the DataFrames to check, keyed by source or model name.

    Pass ``docked`` to check the stored table instead of recomputing it. The raw readings include
    their staged columns so that one scan checks both layers.
    """
    stations = sources.read("station_snapshot")
    weather = sources.read("weather_hourly")
    if docked is None:
        docked = hourly.bikes_docked_hourly(staging.stage_snapshots(stations))
    return {
        "station_snapshot": stations.select(
            *staging.snapshot_columns(), "loaded_at_utc"
        ),
        "weather_hourly": weather,
        "stg_weather_hourly": staging.stage_weather(weather),
        "bikes_docked_hourly": docked,
    }


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failure count and status of every check, scanning each of ``models`` once."""
    checks = {
        name: [replace(check, model=name) for check in model_checks]
        for name, model_checks in CHECKS.items()
    }
    staging_checks = checks.pop("stg_station_snapshot")
    checks["station_snapshot"] += [
        check.among(staging.IS_STAGED) for check in staging_checks
    ]
    reports = [
        count_failures(models[name], model_checks)
        for name, model_checks in checks.items()
    ]
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.union, reports).withColumn("status", status)


def failed_check_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys of failing rows, for the checks not already guaranteed by the raw keys."""
    load_time_not_null = not_null("loaded_at_utc")
    capacity_not_null = not_null("capacity")
    capacity_in_range = accepted_range("capacity", low=0)
    weather = models["weather_hourly"].withColumn(
        "station_id", F.lit(None).cast("string")
    )
    reading_checks = {
        "snapshot_load_time_null": load_time_not_null,
        "snapshot_capacity_null": capacity_not_null.among(staging.IS_STAGED),
    }
    hour_checks = {
        "hour_capacity_null": capacity_not_null,
        "hour_capacity_negative": capacity_in_range,
    }
    check_specs = [
        (models["station_snapshot"], "snapshot_ts_utc", reading_checks),
        (models["bikes_docked_hourly"], "date_hour_utc", hour_checks),
        (weather, "ts_utc", {"weather_load_time_null": load_time_not_null}),
    ]
    return reduce(DataFrame.union, (_find_failing_rows(*spec) for spec in check_specs))


def _find_failing_rows(
    df: DataFrame, time: str, checks: Mapping[str, Check]
) -> DataFrame:
    def build_failure_struct(name: str, check: Check) -> Column:
        value = F.col(check.column).cast("int")
        return F.when(F.expr(check.fails_when), F.struct(F.lit(name), value))

    failures = F.array_compact(
        F.array(*(build_failure_struct(*item) for item in checks.items()))
    )
    failing_rows = df.where(
        " OR ".join(f"({check.fails_when})" for check in checks.values())
    )
    exploded = failing_rows.select(
        "*", F.inline(failures).alias("check_name", "bad_value")
    )
    ts = F.col(time).alias("ts")
    return exploded.select("check_name", "network_id", "station_id", ts, "bad_value")


def source_freshness(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the age and freshness status of each network's latest load in both raw tables.

    A network present in only one table is reported with an error status for the other.
    """
    load_time_dfs = [
        sources.read(name).select(
            "network_id", F.lit(name).alias("table"), "loaded_at_utc"
        )
        for name in FRESHNESS_THRESHOLDS
    ]
    by_table = (
        reduce(DataFrame.union, load_time_dfs)
        .groupBy("network_id")
        .pivot("table", list(FRESHNESS_THRESHOLDS))
    )
    now = clock.instant(as_of)
    status_structs = [
        F.struct(
            F.lit(name).alias("source_name"),
            "network_id",
            F.col(name).alias("max_loaded_at"),
            clock.elapsed(name, now, clock.SECOND).alias("age_seconds"),
            thresholds.status(F.col(name), now).alias("status"),
        )
        for name, thresholds in FRESHNESS_THRESHOLDS.items()
    ]
    return by_table.agg(F.max("loaded_at_utc")).select(
        F.inline(F.array(*status_structs))
    )
