"""Hourly ride forecasting with a separate model per network.

The forecast is the network's recency-weighted baseline for the hour and day type, multiplied by
a factor for weather anomalies relative to that hour's average. The baseline is a windowed
average and the factor comes from a ridge regression, so all networks are trained in the same
few stages, each on at most one row per calendar hour.

Bad counts and the ends of feed gaps show up as spikes in rides. The model is fitted on a log
scale to limit the influence of these outliers. Predictions therefore represent a typical hour
and fall slightly below the mean.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import clamp
from spokehouse.functions.stations import NETWORK_HOUR_KEY
from spokehouse.models.marts import get_hourly_rides
from spokehouse.operators.ridge import fit_ridge
from spokehouse.session import materialize

MIN_TRAINING_HOURS = 48
HALF_LIFE = timedelta(days=28)

_WEATHER_PENALTY = 10.0
_MAX_WEATHER_EFFECT = 2.0

# Prior weight, in hours, for shrinking sparse slots towards the next coarser average.
_PRIOR_WEIGHT = 2.0


def _scaled_weather_features() -> dict[str, Column]:
    """Scale weather features so one unit is a substantial change. Implausible values become null."""
    features = {
        "rain": F.log1p("precip_mm"),
        "wind": F.col("wind_mps") / 10,
        "temp": F.col("temp_c") / 10,
    }
    return {name: F.when(F.abs(value) < 30, value) for name, value in features.items()}


def predict_rides(
    movements: DataFrame,
    weather: DataFrame,
    train_until: datetime,
    min_hours: int = MIN_TRAINING_HOURS,
) -> DataFrame:
    """Train on the hours in ``movements`` before ``train_until`` and predict the remaining hours.

    Predicted hours do not affect the model, and their rides may be null. Networks with fewer than
    ``min_hours`` training hours are excluded. Missing weather is imputed with the average.
    """
    is_training = F.col("date_hour_utc") < clock.instant(train_until)
    features = _scaled_weather_features()
    weather_features = weather.withColumns(features).select(
        *NETWORK_HOUR_KEY, *features
    )
    hourly = get_hourly_rides(movements).join(
        weather_features, NETWORK_HOUR_KEY, "left"
    )
    hourly = materialize(
        _with_baseline(hourly, is_training, min_hours), "demand-profile"
    )

    training = hourly.where(is_training).withColumn(
        "excess", F.log1p("rides") - F.col("usual")
    )
    coefficients = fit_ridge(
        training, ["network_id"], list(features), "excess", _WEATHER_PENALTY
    )
    weather_effect = sum(F.col(name) * F.col(f"{name}_coef") for name in features)
    log_rides = F.col("usual") + clamp(
        weather_effect, -_MAX_WEATHER_EFFECT, _MAX_WEATHER_EFFECT
    )
    prediction = F.greatest(F.expm1(log_rides), F.lit(0.0)).alias("predicted_rides")
    to_score = hourly.where(~is_training).join(
        materialize(coefficients, "weather-effects"), "network_id"
    )
    return to_score.select(*NETWORK_HOUR_KEY, "rides", prediction)


def _with_baseline(hourly: DataFrame, is_training: Column, min_hours: int) -> DataFrame:
    """Add baseline log rides as ``usual`` and centre weather features on their hour-of-day means."""
    network_window = Window.partitionBy("network_id")
    hour_window = Window.partitionBy("network_id", "hour_of_day")
    slot_window = Window.partitionBy(
        "network_id", "hour_of_day", clock.is_weekend("date")
    )

    training_rides = F.when(is_training, F.col("rides"))
    last_hour = F.max(F.when(is_training, F.col("date_hour_utc"))).over(network_window)
    weighted = hourly.withColumns(
        {
            "learned": F.log1p(training_rides),
            "weight": F.when(
                is_training, 0.5 ** clock.elapsed("date_hour_utc", last_hour, HALF_LIFE)
            ),
            "past_hours": F.count(training_rides).over(network_window),
        }
    ).where(F.col("past_hours") >= min_hours)

    def mean(name: str, window: WindowSpec, prior: Column | None = None) -> Column:
        weighted_sum = F.sum(F.col(name) * F.col("weight")).over(window)
        total_weight = F.sum(F.when(F.col(name).isNotNull(), F.col("weight"))).over(
            window
        )
        if prior is None:
            return F.try_divide(weighted_sum, total_weight)
        return F.coalesce(
            (weighted_sum + prior * _PRIOR_WEIGHT) / (total_weight + _PRIOR_WEIGHT),
            prior,
        )

    baseline = mean(
        "learned",
        slot_window,
        mean("learned", hour_window, mean("learned", network_window)),
    )
    centred_features = [
        F.coalesce(F.col(name) - mean(name, hour_window), F.lit(0.0)).alias(name)
        for name in _scaled_weather_features()
    ]
    return weighted.select(
        *NETWORK_HOUR_KEY, "rides", baseline.alias("usual"), *centred_features
    )


def demand_outlook(
    movements: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    hours: DataFrame | None = None,
    min_hours: int = MIN_TRAINING_HOURS,
) -> DataFrame:
    """Forecast rides for network ``hours`` after ``as_of`` (default: those with a weather forecast)."""
    hour = F.col("date_hour_utc")
    as_of_ts = clock.instant(as_of)
    future_hours = (
        (weather if hours is None else hours)
        .where(hour > as_of_ts)
        .select(*NETWORK_HOUR_KEY)
    )
    timeline = movements.where(hour < as_of_ts).unionByName(
        future_hours, allowMissingColumns=True
    )
    return predict_rides(timeline, weather, as_of, min_hours).drop("rides")
