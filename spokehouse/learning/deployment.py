"""Weather-adjusted forecasts of the bikes each station needs for a rush period.

A rush period's ``draw`` is the maximum drop in stock from its opening level. The expected draw is
the station's baseline for that period and day type, times a weather factor fitted on all networks.
The requirement adds safety stock: the station's standard deviation times a factor calibrated to
meet the service level on past rush periods. Sparse stations are shrunk towards coarser averages.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.analytics.rebalancing import RUSH_PERIODS
from spokehouse.functions import clock
from spokehouse.functions.numeric import clamp
from spokehouse.functions.stations import STATION_KEY, in_service
from spokehouse.models.hourly import aggregate_station_hours
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

SERVICE_LEVEL = 0.9

_RUSH_KEY = ["date", "rush"]
# Include the hour before each rush period to capture its opening stock.
_RUSH_HOURS = {
    name: range(first - 1, last + 1) for name, (first, last) in RUSH_PERIODS.items()
}
_MAX_VALID_COUNT = 254
_WEATHER_FEATURES = ["rain", "wet", "wind", "temp"]
_WEATHER_PENALTY = 10.0
_MAX_WEATHER_EFFECT = 2.0
# Prior weights, in rush periods, for shrinking mean and dispersion towards the next coarser average.
_MEAN_PRIOR, _DISPERSION_PRIOR = 1.5, 10.0
_MIN_VARIANCE = 0.1


def station_rush_stats(snapshots: DataFrame) -> DataFrame:
    """Compute ``stock``, ``capacity`` and ``draw`` for rush periods with valid counts in every hour."""
    bikes = F.col("bikes_available")
    hour = "date_hour_utc"
    hourly = aggregate_station_hours(
        snapshots.where(_rush_name("snapshot_ts_utc").isNotNull())
    )
    valid_hours = hourly.where(in_service() & bikes.between(0, _MAX_VALID_COUNT))
    rush_stats = valid_hours.groupBy(
        *STATION_KEY, clock.utc_date(hour).alias("date"), _rush_name(hour)
    ).agg(
        F.min_by(bikes, hour).alias("stock"),
        F.min_by("capacity", hour).alias("capacity"),
        (F.min_by(bikes, hour) - F.min(bikes)).alias("draw"),
        F.count("*").alias("hours"),
    )
    return rush_stats.where(F.col("hours") == _per_rush(len)).drop("hours")


def deployment_plan(
    rush_stats: DataFrame,
    weather: DataFrame,
    train_until: date,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Train on rush periods before ``train_until`` and predict bike requirements for the rest."""
    predictions = _predict_needs(
        rush_stats, _rush_weather_features(weather), train_until, service_level
    )
    target_stock = F.least(F.ceil("bikes_needed"), "capacity")
    shortfall = (
        F.greatest(target_stock - F.col("stock"), F.lit(0))
        .cast("int")
        .alias("bikes_to_bring")
    )
    return predictions.select(
        *STATION_KEY,
        *_RUSH_KEY,
        "stock",
        "draw",
        "bikes_needed",
        "usual_bikes",
        shortfall,
    )


def deployment_outlook(
    rush_stats: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Predict bikes needed per station for rush periods after ``as_of`` with a weather forecast."""
    rush_weather = _rush_weather_features(weather)
    as_of_date = clock.as_utc(as_of).date()
    with_start_hour = rush_weather.withColumn("hour", _per_rush(min))
    upcoming = with_start_hour.where(
        clock.hour_start("date", "hour") > clock.instant(as_of)
    )
    to_score = salted_join(
        stations, upcoming.select("network_id", *_RUSH_KEY), ["network_id"], STATION_KEY
    )
    history = rush_stats.where(F.col("date") < F.lit(as_of_date))
    timeline = history.unionByName(to_score, allowMissingColumns=True)
    predictions = _predict_needs(timeline, rush_weather, as_of_date, service_level)
    return predictions.select(*STATION_KEY, *_RUSH_KEY, "bikes_needed", "usual_bikes")


def _rush_name(time: str) -> Column:
    names = (
        F.when(clock.hour_of_day(time).isin(*hours), name)
        for name, hours in _RUSH_HOURS.items()
    )
    return F.coalesce(*names).alias("rush")


def _per_rush(agg_func: Callable[[range], int]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("rush") == n, agg_func(hours))
            for n, hours in _RUSH_HOURS.items()
        )
    )


def _rush_weather_features(weather: DataFrame) -> DataFrame:
    """Aggregate weather features per rush period, scaled so one unit is a substantial change."""

    def mean_in_range(col_name: str, lower: float, upper: float) -> Column:
        return F.avg(F.when(F.col(col_name).between(lower, upper), F.col(col_name)))

    hour = "date_hour_utc"
    rush_weather = weather.groupBy(
        "network_id", clock.utc_date(hour).alias("date"), _rush_name(hour)
    ).agg(
        F.log1p(mean_in_range("precip_mm", 0, 200)).alias("rain"),
        F.avg((F.col("precip_mm") > 0).cast("int")).alias("wet"),
        (mean_in_range("wind_mps", 0, 300) / 10).alias("wind"),
        (mean_in_range("temp_c", -70, 60) / 10).alias("temp"),
    )
    return rush_weather.dropna(subset="rush").dropna(
        how="all", subset=_WEATHER_FEATURES
    )


def _predict_needs(
    rush_stats: DataFrame,
    rush_weather: DataFrame,
    train_until: date,
    service_level: float,
) -> DataFrame:
    is_training = F.col("date") < F.lit(train_until)
    draw = F.col("draw")
    station_window = Window.partitionBy(*STATION_KEY)
    slot_window = Window.partitionBy(*STATION_KEY, "rush", "weekend")

    def loo_mean(
        value: Column, window: WindowSpec, prior: Column | float, prior_weight: float
    ) -> Column:
        # Use a leave-one-out mean, otherwise training residuals would be underestimated.
        row_value = F.when(is_training, value).otherwise(0)
        row_weight = is_training.cast("int")
        total = F.sum(row_value).over(window) - row_value + prior * prior_weight
        return total / (F.sum(row_weight).over(window) - row_weight + prior_weight)

    rush_stats = rush_stats.withColumn("weekend", clock.is_weekend("date"))
    day_type_means = (
        F.avg(F.when(F.col("weekend") == is_weekend, draw))
        for is_weekend in (True, False)
    )
    means = rush_stats.where(is_training).agg(F.avg(draw), *day_type_means).first()
    global_mean, weekend_mean, weekday_mean = (mean or 1.0 for mean in means)
    day_factor = F.when(F.col("weekend"), weekend_mean / global_mean).otherwise(
        weekday_mean / global_mean
    )
    baseline = loo_mean(
        draw,
        slot_window,
        loo_mean(draw, station_window, global_mean, _MEAN_PRIOR) * day_factor,
        _MEAN_PRIOR,
    )
    examples = rush_stats.join(
        _center_weather_features(rush_weather, is_training),
        ["network_id", *_RUSH_KEY],
        "left",
    )
    examples = materialize(
        examples.fillna(0.0, _WEATHER_FEATURES).withColumn("usual", baseline), "rushes"
    )

    weather_effect = _weather_effect(examples.where(is_training))
    models = {
        "bikes_needed": F.col("usual") * F.exp(weather_effect),
        "usual_bikes": F.col("usual"),
    }
    for name, mean in models.items():
        scaled_sq_error = (draw - mean) ** 2 / (mean + _MIN_VARIANCE)
        dispersion = loo_mean(scaled_sq_error, station_window, 1.0, _DISPERSION_PRIOR)
        variance = (mean + _MIN_VARIANCE) * loo_mean(
            scaled_sq_error, slot_window, dispersion, _DISPERSION_PRIOR
        )
        models[name] = F.struct(mean.alias("mean"), F.sqrt(variance).alias("deviation"))
    examples = materialize(examples.withColumns(models), "rush-models")

    # An exact percentile keeps every distinct value in memory, so round to limit cardinality.
    z_scores = (
        F.round((draw - F.col(n)["mean"]) / F.col(n)["deviation"], 2) for n in models
    )
    safety_factors = (
        examples.where(is_training)
        .agg(*(F.percentile(z, service_level) for z in z_scores))
        .first()
    )
    requirements = {
        name: F.greatest(
            F.col(name)["mean"] + (factor or 0) * F.col(name)["deviation"], F.lit(0.0)
        )
        for name, factor in zip(models, safety_factors)
    }
    return examples.where(~is_training).withColumns(requirements)


def _center_weather_features(rush_weather: DataFrame, is_training: Column) -> DataFrame:
    """Subtract each weather feature's training mean per network and rush period."""
    rush_window = Window.partitionBy("network_id", "rush")
    return rush_weather.withColumns(
        {
            n: F.col(n) - F.avg(F.when(is_training, F.col(n))).over(rush_window)
            for n in _WEATHER_FEATURES
        }
    )


def _weather_effect(examples: DataFrame) -> Column:
    """Estimate the log of the weather factor with one Newton step of a Poisson regression."""
    features = list(map(F.col, _WEATHER_FEATURES))
    baseline = F.col("usual")
    terms = [a * b * baseline for a in features for b in features]
    terms += [feature * (F.col("draw") - baseline) for feature in features]
    sums = np.array(
        [total or 0.0 for total in examples.agg(*map(F.sum, terms)).first()]
    )
    *hessian, gradient = sums.reshape(-1, len(features))
    weights = np.linalg.solve(
        hessian + _WEATHER_PENALTY * np.eye(len(features)), gradient
    )
    effect = sum(
        feature * weight for feature, weight in zip(features, weights.round(9).tolist())
    )
    return clamp(effect, -_MAX_WEATHER_EFFECT, _MAX_WEATHER_EFFECT)
