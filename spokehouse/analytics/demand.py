"""Demand reports: peak hours, ridership trends and anomalies.

Every report uses the hourly ride estimates. These have one row per network and hour regardless of
network size, so window partitions and exact median groups are bounded by the date range.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import percentage
from spokehouse.models.marts import (
    DAILY_HISTORY_DAYS,
    RECENT_DAYS,
    aggregate_daily_rides,
    get_hourly_rides,
)

# Inclusive hour-of-day ranges for peak demand periods.
MORNING_RUSH = (7, 9)
EVENING_RUSH = (16, 18)
WEEKEND_PEAK = (11, 14)
WAKING_HOURS = (6, 22)

TREND_WEEKS = 10


def day_type() -> Column:
    return F.when(clock.is_weekend("date"), "weekend").otherwise("weekday")


def demand_peaks(
    movements: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Rank hours of day by recent mean rides, per network and day type (weekday or weekend)."""
    hourly_means = (
        get_hourly_rides(movements, clock.first_hour_in_window(as_of, days))
        .groupBy("network_id", day_type().alias("day_type"), "hour_of_day")
        .agg(F.avg("rides").alias("avg_rides"))
    )
    hour = F.col("hour_of_day")
    is_weekend = F.col("day_type") == "weekend"
    period = (
        F.when(~is_weekend & hour.between(*MORNING_RUSH), "morning_rush")
        .when(~is_weekend & hour.between(*EVENING_RUSH), "evening_rush")
        .when(is_weekend & hour.between(*WEEKEND_PEAK), "midday_peak")
        .when(~hour.between(*WAKING_HOURS), "overnight")
        .otherwise("other")
    )
    rank_window = Window.partitionBy("network_id", "day_type").orderBy(
        F.desc("avg_rides")
    )
    return hourly_means.withColumns(
        {"demand_rank": F.rank().over(rank_window), "period": period}
    )


def maintenance_windows(
    movements: DataFrame, as_of: datetime, days: int = RECENT_DAYS, length: int = 6
) -> DataFrame:
    """Find the ``length`` consecutive hours of day with the lowest demand in each network.

    Ties are broken by the earliest start hour.
    """
    hourly_totals = (
        get_hourly_rides(movements, clock.first_hour_in_window(as_of, days))
        .groupBy("network_id", "hour_of_day")
        .agg(F.sum("rides").alias("rides"), F.count("*").alias("hours"))
    )
    start_hours = F.array(
        *(F.pmod(F.col("hour_of_day") - offset, F.lit(24)) for offset in range(length))
    )
    candidates = (
        hourly_totals.withColumn("start_hour", F.explode(start_hours))
        .groupBy("network_id", "start_hour")
        .agg(
            (F.sum("rides") / F.sum("hours")).alias("avg_rides"),
            F.sum("hours").alias("hours"),
            F.count("*").alias("hours_of_day"),
        )
        .where(F.col("hours_of_day") == length)
    )
    lowest_demand = F.min(F.struct("avg_rides", "start_hour", "hours")).alias("best")
    end_hour = ((F.col("best.start_hour") + length) % 24).alias("end_hour")
    best_windows = candidates.groupBy("network_id").agg(lowest_demand)
    return best_windows.select(
        "network_id", "best.start_hour", end_hour, "best.avg_rides", "best.hours"
    )


def weekly_trend_start(as_of: datetime, weeks: int = TREND_WEEKS) -> datetime:
    """Return the start of the weekly trend's input range, one week before its first output row."""
    as_of_date = clock.as_utc(as_of).date()
    return clock.as_utc(as_of_date - timedelta(days=as_of_date.weekday(), weeks=weeks))


def weekly_ride_trend(
    movements: DataFrame, as_of: datetime, weeks: int = TREND_WEEKS
) -> DataFrame:
    """Compute rides and week-over-week growth per ISO week, through the week of ``as_of``."""
    start = weekly_trend_start(as_of, weeks)
    weekly_totals = (
        aggregate_daily_rides(movements, start)
        .groupBy("network_id", clock.week_start("date").alias("week_start"))
        .agg(F.sum("rides").alias("rides"), F.count("*").alias("days"))
    )
    day_offset = F.datediff("week_start", F.lit(start.date()))
    previous_week = (
        Window.partitionBy("network_id").orderBy(day_offset).rangeBetween(-7, -7)
    )
    comparison = weekly_totals.withColumn(
        "previous_rides", F.first("rides").over(previous_week)
    )
    return comparison.where(day_offset.between(7, 7 * weeks)).select(
        "network_id",
        "week_start",
        clock.iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "rides",
        "days",
        "previous_rides",
        percentage(F.col("rides") - F.col("previous_rides"), "previous_rides").alias(
            "growth_pct"
        ),
    )


def ridership_growth(
    movements: DataFrame,
    as_of: datetime,
    days: int = DAILY_HISTORY_DAYS,
    min_days: int = 14,
    flat_tolerance: float = 0.01,
) -> DataFrame:
    """Classify each network's ridership as growing, declining or flat using linear regression.

    The fit uses each day's mean hourly rides so that hours missing from the feed do not look like
    a decline. The trend is flat if the weekly slope is within ``flat_tolerance`` times the mean.
    """
    rides_per_hour = F.col("rides") / F.col("hours")
    fits = (
        aggregate_daily_rides(movements, clock.first_midnight_in_window(as_of, days))
        .groupBy("network_id")
        .agg(
            F.count("*").alias("days"),
            F.avg(rides_per_hour).alias("avg_rides"),
            (F.regr_slope(rides_per_hour, F.unix_date("date")) * 7).alias(
                "slope_per_week"
            ),
        )
    )
    slope = F.col("slope_per_week")
    margin = F.col("avg_rides") * flat_tolerance
    trend = (
        F.when(F.col("days") < min_days, "unknown")
        .when(slope > margin, "growing")
        .when(slope < -margin, "declining")
        .otherwise("flat")
    )
    return fits.withColumn("trend", trend)


def ridership_level_shift(movements: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the best single change point in each network's daily series of mean hourly rides.

    Minimizing squared error is equivalent to maximizing the variance between the two segments,
    which running sums give for all candidate splits at once. Ties are broken by the earliest date.
    """
    # Scale by the LCM of 1..24 so that every daily mean is an integer and the sums are exact.
    scale = math.lcm(*range(1, 25))
    scaled_mean = F.col("rides").cast("decimal(12,0)") * (scale / F.col("hours")).cast(
        "decimal(10,0)"
    )
    network_window = Window.partitionBy("network_id")
    preceding_window = network_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = aggregate_daily_rides(movements).select(
        "network_id",
        F.col("date").alias("shift_date"),
        F.count("*").over(preceding_window).alias("days_before"),
        (F.count("*").over(network_window) - F.count("*").over(preceding_window)).alias(
            "days_after"
        ),
        F.sum(scaled_mean).over(preceding_window).alias("sum_before"),
        (
            F.sum(scaled_mean).over(network_window)
            - F.sum(scaled_mean).over(preceding_window)
        ).alias("sum_after"),
    )
    days_before = F.col("days_before")
    days_after = F.col("days_after")
    contrast = (
        F.col("sum_before") * days_after - F.col("sum_after") * days_before
    ).cast("double")
    gain = contrast**2 / (days_before * days_after)
    best_splits = (
        splits.where(F.least(days_before, days_after) >= min_days)
        .withColumn("is_best", gain >= F.max(gain).over(network_window) * (1 - 1e-14))
        .where("is_best")
    )
    split = F.struct(
        "shift_date",
        days_before,
        days_after,
        (F.col("sum_before").cast("double") / scale / days_before).alias("mean_before"),
        (F.col("sum_after").cast("double") / scale / days_after).alias("mean_after"),
    )
    earliest_splits = best_splits.groupBy("network_id").agg(F.min(split).alias("split"))
    return earliest_splits.select("network_id", "split.*")


def demand_anomalies(
    movements: DataFrame, threshold: float = 5.0, min_hours: int = 10
) -> DataFrame:
    """Return hours whose ride counts are outliers for their network, hour of day and day type.

    Uses the median and median absolute deviation so that outliers do not mask each other.
    """
    peer_window = Window.partitionBy("network_id", "hour_of_day", "day_type")
    deviation = F.col("rides") - F.col("usual_rides")
    return (
        get_hourly_rides(movements)
        .withColumn("day_type", day_type())
        .withColumn("usual_rides", F.median("rides").over(peer_window))
        .withColumn("peers", F.count("*").over(peer_window))
        .withColumn(
            "spread",
            F.greatest(F.median(F.abs(deviation)).over(peer_window), F.lit(1.0)),
        )
        .withColumn("score", deviation / F.col("spread"))
        .where((F.col("peers") >= min_hours) & (F.abs("score") > threshold))
        .select(
            "network_id", "date_hour_utc", "rides", "usual_rides", "spread", "score"
        )
    )
