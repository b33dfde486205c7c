"""Predict the risk that a currently healthy station will be empty or full in a few hours.

The main feature is the station's margin from empty or full, adjusted for the expected drift at
that time of day and measured in standard deviations. All features use windows within a single
station, so they share one shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import clamp
from spokehouse.functions.stations import (
    STATION_KEY,
    STATION_HOUR_KEY,
    in_service,
    is_unavailable,
)
from spokehouse.learning.logistic import fit_logistic_regression
from spokehouse.models.hourly import aggregate_station_hours
from spokehouse.session import materialize, estimate_sort_partitions

HORIZON_HOURS = 3

# Priors for stations with no history, and their weight as a number of examples.
_PRIOR_OUTAGE_RATE = 0.05
_PRIOR_SQUARED_CHANGE = 9.0
_PRIOR_EXAMPLES = 3


def outage_risk(
    snapshots: DataFrame, train_until: datetime, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Predict the outage ``risk`` for every healthy station hour from ``train_until`` onwards.

    ``outage`` is the label observed ``horizon_hours`` later, or null if unknown. To avoid leakage,
    the model trains only on outcomes before ``train_until``, and a row's features use no data
    after its own hour.
    """
    cutoff = clock.as_utc(train_until) - horizon_hours * clock.HOUR
    is_training = F.col("outage").isNotNull() & (
        F.col("date_hour_utc") < clock.instant(cutoff)
    )
    features = _build_features()
    examples = _with_station_history(
        _healthy_hours(snapshots, horizon_hours), is_training
    )
    examples = examples.withColumns(features).select(
        *STATION_HOUR_KEY, "outage", *features
    )
    examples = materialize(examples, "outage-examples")

    risk = fit_logistic_regression(
        examples.where(is_training), list(features), "outage"
    )
    to_score = clock.filter_since(examples, "date_hour_utc", train_until)
    return to_score.select(*STATION_HOUR_KEY, "outage", risk.alias("risk"))


def _healthy_hours(snapshots: DataFrame, horizon_hours: int) -> DataFrame:
    """Return hours with bikes and free docks, adding trailing 24-hour downtime and future outcomes."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    horizon_window = station_window.rangeBetween(horizon_hours, horizon_hours)
    bikes = F.col("bikes_docked")
    # Subtracting two running counts is much cheaper than a sliding window frame.
    running_count, lagged_count = (
        F.count_if(is_unavailable()).over(
            station_window.rangeBetween(Window.unboundedPreceding, end)
        )
        for end in (0, -24)
    )
    window_cols = {
        "outage": F.first(is_unavailable()).over(horizon_window),
        "change": (F.first(bikes).over(horizon_window) - bikes).cast("double"),
        "recent_downtime": running_count - lagged_count,
    }
    return (
        aggregate_station_hours(snapshots)
        .where(in_service())
        .repartition(estimate_sort_partitions(snapshots), *STATION_KEY)
        .withColumn("hour", clock.period_number("date_hour_utc", clock.HOUR))
        .withColumns(window_cols)
        .where(~is_unavailable())
    )


def _with_station_history(hourly: DataFrame, is_training: Column) -> DataFrame:
    """Add smoothed training statistics for each station, both overall and per time slot."""
    station_window = Window.partitionBy(*STATION_KEY)
    is_weekend = clock.is_weekend(clock.utc_date("date_hour_utc"))
    hourly = hourly.withColumn(
        "slot", clock.hour_of_day("date_hour_utc") + 24 * is_weekend.cast("int")
    )
    slot_window = Window.partitionBy(*STATION_KEY, "slot")

    def loo_mean(value: Column, window: WindowSpec, prior: Column | float) -> Column:
        # Use a leave-one-out mean to avoid target leakage.
        row_value = F.when(is_training, value).otherwise(0.0)
        row_weight = is_training.cast("int")
        total = F.sum(row_value).over(window) - row_value + prior * _PRIOR_EXAMPLES
        return total / (F.sum(row_weight).over(window) - row_weight + _PRIOR_EXAMPLES)

    outage = F.col("outage").cast("double")
    change = F.col("change")
    capacity = F.col("capacity")
    with_station_stats = hourly.withColumn(
        "change", clamp(change, -capacity, capacity)
    ).withColumns(
        {
            "station_rate": loo_mean(outage, station_window, _PRIOR_OUTAGE_RATE),
            "station_square": loo_mean(
                change * change, station_window, _PRIOR_SQUARED_CHANGE
            ),
        }
    )
    return with_station_stats.withColumns(
        {
            "slot_rate": loo_mean(outage, slot_window, F.col("station_rate")),
            "drift": loo_mean(change, slot_window, 0.0),
            "square": loo_mean(change * change, slot_window, F.col("station_square")),
        }
    )


def _build_features() -> dict[str, Column]:
    bikes = F.col("bikes_available")
    docks = F.col("docks_available")
    drift = F.col("drift")
    stddev = F.sqrt(F.greatest(F.col("square") - drift**2, F.lit(0.25)))
    margin = F.least(bikes + drift, docks - drift) / stddev

    def log_odds(rate_col: str) -> Column:
        return F.log(F.col(rate_col) / (1 - F.col(rate_col)))

    features = {
        "margin": clamp(margin, -3, 6),
        "near_margin": clamp(margin, -3, 1),
        "room": F.log(F.least(bikes, docks)),
        "scatter": F.log(stddev),
        "station_odds": log_odds("station_rate"),
        "slot_odds": log_odds("slot_rate"),
        "recent_downtime": F.log1p("recent_downtime"),
    }
    return {name: value.cast("float") for name, value in features.items()}
