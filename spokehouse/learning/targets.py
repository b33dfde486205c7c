"""Weekly ride targets extrapolated from each network's recent level with a damped trend.

The model is a weighted linear regression on recent weekly log rides. Outliers such as holidays
and outages are first clipped to a range around the median. The slope is regularized and damped
because a few weeks of data say little about how long growth will last.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import clamp
from spokehouse.models.marts import aggregate_daily_rides
from spokehouse.session import materialize

HISTORY_WEEKS = 10
MIN_WEEKS = 4

_TARGET_KEY = ["network_id", "set_on"]
_WEEKLY_DECAY = 0.85
_OUTLIER_DEVIATIONS = 2.5
_MIN_DEVIATION = 0.05
_SLOPE_PENALTY = 30.0
_DAMPING = 0.5
# Prior standard deviation of a network's weekly log rides, and its weight in weeks.
_PRIOR_DISPERSION = 0.12
_PRIOR_WEEKS = 4


def complete_weeks(movements: DataFrame) -> DataFrame:
    """Return total ``rides`` for each Monday-to-Sunday week with an estimate for all seven days."""
    by_week = aggregate_daily_rides(movements).groupBy(
        "network_id", clock.week_start("date").alias("week_start")
    )
    totals = by_week.agg(F.sum("rides").alias("rides"), F.count("*").alias("days"))
    return totals.where(F.col("days") == 7).drop("days")


def growth_targets(
    movements: DataFrame,
    as_of_dates: Sequence[date],
    horizon_weeks: int = 4,
    coverage: float = 0.8,
) -> DataFrame:
    """Compute weekly targets starting on each Monday in ``as_of_dates``, using only earlier weeks.

    A network needs ``MIN_WEEKS`` complete weeks in the last ``HISTORY_WEEKS``. ``low_rides`` and
    ``high_rides`` bound a prediction interval with the given nominal ``coverage``. ``rides`` is the
    actual total (null for incomplete weeks), and ``base_rides`` is the last complete week's total.
    """
    if horizon_weeks < 1 or any(day.weekday() for day in as_of_dates):
        raise ValueError("Targets are set on Mondays, for at least one week")
    weekly_rides = materialize(complete_weeks(movements), "weeks")
    dates = F.array(*map(F.lit, sorted(set(as_of_dates)))).cast("array<date>")
    history = weekly_rides.withColumn("set_on", F.explode(dates))
    history = history.withColumn("week", F.datediff("week_start", "set_on") / 7)
    trends = _fit_linear_trends(
        history.where(F.col("week").between(-HISTORY_WEEKS, -1))
    )

    weeks_ahead = F.col("ahead")
    slope = F.col("slope")
    mean_week = F.col("middle")
    expected = (
        F.col("level") + slope * (-1 - mean_week) + _DAMPING * slope * (weeks_ahead + 1)
    )
    leverage = 1 / F.col("weight") + (weeks_ahead - mean_week) ** 2 / F.col("spread")
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
        F.col("variance") * (1 + leverage)
    )
    log_forecasts = {
        "target": expected,
        "low": expected - margin,
        "high": expected + margin,
    }
    targets = trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1)))
    )
    targets = targets.withColumn("week_start", F.date_add("set_on", weeks_ahead * 7))
    return targets.join(weekly_rides, ["network_id", "week_start"], "left").select(
        *_TARGET_KEY,
        *("week_start", "base_rides", "rides"),
        *(
            F.greatest(F.expm1(v), F.lit(0.0)).alias(f"{name}_rides")
            for name, v in log_forecasts.items()
        ),
    )


def _fit_linear_trends(history: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_TARGET_KEY)
    week = F.col("week")
    log_rides = F.col("level")
    median = F.col("typical")
    weight = _WEEKLY_DECAY ** (-1 - week)
    median_abs_deviation = F.median(F.abs(log_rides - median)).over(window)
    max_deviation = _OUTLIER_DEVIATIONS * F.greatest(
        median_abs_deviation, F.lit(_MIN_DEVIATION)
    )

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(weight * value).over(window)

    x_centred = week - F.col("middle")
    y_centred = log_rides - F.col("mean")
    ridge_sxx = weighted_sum(x_centred**2) + _SLOPE_PENALTY
    fitted = (
        history.withColumn("level", F.log1p("rides"))
        .withColumn("typical", F.median(log_rides).over(window))
        .withColumn(
            "level", clamp(log_rides, median - max_deviation, median + max_deviation)
        )
        .withColumns(
            {
                "middle": weighted_sum(week) / weighted_sum(1),
                "mean": weighted_sum(log_rides) / weighted_sum(1),
            }
        )
        .withColumns(
            {
                "spread": ridge_sxx,
                "slope": weighted_sum(x_centred * y_centred) / ridge_sxx,
            }
        )
    )
    sum_sq_errors = (
        F.sum((y_centred - F.col("slope") * x_centred) ** 2)
        + _PRIOR_WEEKS * _PRIOR_DISPERSION**2
    )
    trends = fitted.groupBy(*_TARGET_KEY).agg(
        F.count("*").alias("weeks"),
        F.max_by("rides", "week").alias("base_rides"),
        F.max("mean").alias("level"),
        *(F.max(name).alias(name) for name in ("middle", "spread", "slope")),
        F.sum(weight).alias("weight"),
        (sum_sq_errors / (F.count("*") + _PRIOR_WEEKS - 2)).alias("variance"),
    )
    return trends.where(F.col("weeks") >= MIN_WEEKS)
