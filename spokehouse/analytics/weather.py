"""Analyse observed weather, forecast accuracy and the effect of weather on ridership."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import decimal_mean, decimal_sum
from spokehouse.functions.stations import NETWORK_DAY_KEY, NETWORK_HOUR_KEY
from spokehouse.models.marts import (
    DAILY_HISTORY_DAYS,
    aggregate_daily_rides,
    get_hourly_rides,
)
from spokehouse.models.staging import is_forecast
from spokehouse.operators.ridge import fit_ridge
from spokehouse.operators.significance import coefficient_test, with_q_value
from spokehouse.session import materialize
from spokehouse.sources.polls import POLL, weather_positions

FORECAST_VARIABLES = ["temperature_2m", "precipitation", "wind_speed_10m"]

# Lower bounds of the weather bands, in source units: mm per hour for rain and km/h for wind.
HEAVY_RAIN = 1
MODERATE_WIND = 10
STRONG_WIND = 25

_MIN_TEST_DAYS = 7
_MIN_P_VALUE = 1e-6
_EFFECT_SCHEMA = """network_id string, variable string, days bigint,
    effect double, ci_low double, ci_high double, p_value double"""


def observed_daily_weather(weather: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate observed weather by network and day, reporting forecast hours separately."""
    is_forecast_hour = is_forecast(as_of)

    def mask_forecast(measure: str) -> Column:
        return F.when(~is_forecast_hour, F.col(measure))

    daily = weather.groupBy(
        "network_id", clock.utc_date("date_hour_utc").alias("date")
    ).agg(
        F.count_if(~is_forecast_hour).alias("observed_hours"),
        F.count_if(is_forecast_hour).alias("forecast_hours"),
        decimal_sum(mask_forecast("precip_mm")).alias("rain_mm"),
        decimal_sum(F.when(is_forecast_hour, F.col("precip_mm"))).alias(
            "forecast_rain_mm"
        ),
        decimal_mean(mask_forecast("wind_mps")).alias("wind_mps"),
        decimal_mean(mask_forecast("temp_c")).alias("temp_c"),
        decimal_mean(mask_forecast("rel_humidity_pct")).alias("humidity_pct"),
    )
    return daily.fillna(0.0, ["rain_mm", "forecast_rain_mm"])


def weather_ride_correlation(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute Pearson correlations of rides with rain, wind and temperature from the daily mart."""
    unpivoted = daily.unpivot(
        ["network_id", "rides"], ["rain_mm", "wind_mps", "temp_c"], "variable", "value"
    )
    value = F.col("value")
    rides = F.when(value.isNotNull(), F.col("rides"))
    # Spark's corr raises on a constant series in ANSI mode.
    both_vary = (F.min(value) < F.max(value)) & (F.min(rides) < F.max(rides))
    pearson = F.covar_pop(value, rides) / (F.stddev_pop(value) * F.stddev_pop(rides))
    return unpivoted.groupBy("network_id", "variable").agg(
        F.count(value).alias("days"),
        F.when(both_vary, pearson).alias("correlation"),
        (F.count(value) >= min_days).alias("enough_data"),
    )


def rides_by_weather_band(bikes_moved: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate hourly rides by rain band and by wind band.

    ``demand_index`` normalises rides by the network's mean for the same hour of day, so that
    recurring afternoon wind is not confounded with the evening rush.
    """
    baseline_rides = F.avg("rides").over(
        Window.partitionBy("network_id", "hour_of_day")
    )
    rain, wind = F.col("precip_mm"), F.col("wind_mps")
    bands = {
        "rain": F.when(rain >= HEAVY_RAIN, "heavy")
        .when(rain > 0, "light")
        .when(rain <= 0, "none"),
        "wind": F.when(wind >= STRONG_WIND, "strong")
        .when(wind >= MODERATE_WIND, "moderate")
        .when(wind < MODERATE_WIND, "calm"),
    }
    return (
        get_hourly_rides(bikes_moved)
        .withColumn("usual", baseline_rides)
        .join(weather.withColumns(bands), NETWORK_HOUR_KEY)
        .unpivot(["network_id", "rides", "usual"], list(bands), "variable", "band")
        .where(F.col("band").isNotNull())
        .groupBy("network_id", "variable", "band")
        .agg(
            F.count("*").alias("hours"),
            F.avg("rides").alias("avg_rides"),
            F.try_divide(F.sum("rides"), F.sum("usual")).alias("demand_index"),
        )
    )


def weather_demand_regression(
    bikes_moved: DataFrame, weather: DataFrame, min_days: int = 7, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-network ridge regression of mean hourly rides on daily weather and weekends."""
    conditions = weather.groupBy(
        "network_id", clock.utc_date("date_hour_utc").alias("date")
    ).agg(
        F.sum("precip_mm").alias("rain"),
        F.avg("wind_mps").alias("wind"),
        F.avg("temp_c").alias("temp"),
    )
    derived_cols = {
        "weekend": clock.is_weekend("date").cast("double"),
        "level": F.col("rides") / F.col("hours"),
    }
    training = (
        aggregate_daily_rides(bikes_moved)
        .join(conditions, NETWORK_DAY_KEY)
        .withColumns(derived_cols)
    )
    features = ["rain", "wind", "temp", "weekend"]
    models = fit_ridge(training, ["network_id"], features, "level", penalty)
    return models.withColumnRenamed("examples", "days").where(F.col("days") >= min_days)


def weather_effect_significance(
    bikes_moved: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    days: int = DAILY_HISTORY_DAYS,
    alpha: float = 0.05,
    min_days: int = 30,
) -> DataFrame:
    """Test the effect of daily rain, wind and temperature on each network's mean hourly rides.

    Each fit controls for trend and weekends so that seasonality is not attributed to weather.
    To correct for multiple testing, ``significant`` controls the false discovery rate at ``alpha``;
    it also requires ``min_days`` of data. Each group holds one network's days for one variable.
    """
    since = clock.first_midnight_in_window(as_of, days)
    measures = {
        "rain_mm": F.sum("precip_mm"),
        "wind_mps": F.avg("wind_mps"),
        "temp_c": F.avg("temp_c"),
    }
    conditions = (
        clock.filter_since(weather, "date_hour_utc", since)
        .groupBy("network_id", clock.utc_date("date_hour_utc").alias("date"))
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    terms = {
        "level": F.col("rides") / F.col("hours"),
        "day": F.datediff("date", F.lit(since.date())),
        "weekend": clock.is_weekend("date"),
    }
    daily = (
        aggregate_daily_rides(bikes_moved, since)
        .join(conditions, NETWORK_DAY_KEY)
        .withColumns(terms)
    )
    unpivoted = daily.unpivot(
        ["network_id", *terms], list(measures), "variable", "value"
    ).dropna()

    def fit_effect(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("day")
        controls = np.column_stack(
            [np.ones(len(sample)), sample["day"], sample["weekend"]]
        )
        response, predictor = sample[["level", "value"]].to_numpy().T
        stats = (
            coefficient_test(response, predictor, controls, 1 - alpha) or [np.nan] * 4
        )
        return pd.DataFrame([(*key, len(sample), *stats)])

    effects = unpivoted.groupBy("network_id", "variable").applyInPandas(
        fit_effect, _EFFECT_SCHEMA
    )
    p_value = F.when(F.col("p_value") < _MIN_P_VALUE, _MIN_P_VALUE).otherwise(
        F.col("p_value")
    )
    effects = effects.where(F.col("days") >= _MIN_TEST_DAYS).withColumn(
        "p_value", p_value
    )
    significant = F.coalesce(
        (F.col("q_value") < alpha) & (F.col("days") >= min_days), F.lit(False)
    )
    return with_q_value(materialize(effects, "effects")).withColumn(
        "significant", significant
    )


def forecast_error(polls: DataFrame) -> DataFrame:
    """Compute forecast MAE and RMSE against the latest observations, by variable and lead time."""
    values = materialize(_extract_poll_values(polls), "polled-weather")
    is_future = F.col("ts_utc") > F.col("fetched_at")
    hour_key = ["network_id", "ts_utc"]
    poll_order = F.struct("fetched_at", "poll_id")
    latest_aggs = [
        F.max_by(name, F.when(F.col(name).isNotNull(), poll_order)).alias(name)
        for name in FORECAST_VARIABLES
    ]
    actuals = (
        values.where(~is_future)
        .groupBy(*hour_key)
        .agg(F.struct(*latest_aggs).alias("truth"))
    )

    # Polls between weather model runs repeat the same forecast, so pre-aggregate before the join.
    lead = (
        F.ceil(clock.elapsed("fetched_at", "ts_utc", clock.HOUR))
        .cast("int")
        .alias("lead_hours")
    )
    forecasts = (
        values.where(is_future).groupBy(*hour_key, lead, *FORECAST_VARIABLES).count()
    )
    error, count = F.col("error"), F.col("count")
    return (
        forecasts.join(actuals, hour_key)
        .withColumns(
            {name: F.col(name) - F.col("truth")[name] for name in FORECAST_VARIABLES}
        )
        .unpivot(["lead_hours", "count"], FORECAST_VARIABLES, "variable", "error")
        .where(error.isNotNull())
        .groupBy("variable", "lead_hours")
        .agg(
            F.sum(count).alias("forecasts"),
            (F.sum(F.abs(error) * count) / F.sum(count)).alias("mean_abs_error"),
            F.sqrt(F.sum(error**2 * count) / F.sum(count)).alias("rms_error"),
        )
    )


def _extract_poll_values(polls: DataFrame) -> DataFrame:
    """Return the last non-null value per poll, hour and variable.

    A short array for one variable does not truncate the others.
    """
    last_value_aggs = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("position"))).alias(name)
        for name in FORECAST_VARIABLES
    ]
    return weather_positions(polls).groupBy(*POLL, "ts_utc").agg(*last_value_aggs)
