"""Queries on observed weather, forecast accuracy and the effect of weather on ridership."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import weather as analysis
from spokehouse.functions.clock import first_midnight_in_window
from spokehouse.models import marts
from spokehouse.queries.inputs import AS_OF, moved, raw, weather


def observed_daily_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate daily weather from observed hours only, counting forecast hours separately.

    Use this when an analysis must be based on observations rather than forecasts.
    """
    return analysis.observed_daily_weather(weather(spark, data_dir), as_of)


def weather_ride_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the correlation of each network's daily rides with rain, wind and temperature.

    ``enough_data`` is false for coefficients based on less than a month of data.
    """
    rides = moved(
        spark, data_dir, first_midnight_in_window(as_of, marts.DAILY_HISTORY_DAYS)
    )
    daily_df = marts.daily_weather_rides(rides, weather(spark, data_dir), as_of)
    return analysis.weather_ride_correlation(daily_df)


def rides_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by rain and wind band, adjusted for time of day.

    Bands reveal threshold effects that a linear fit hides, such as ridership dropping only in
    strong wind.
    """
    return analysis.rides_by_weather_band(
        moved(spark, data_dir), weather(spark, data_dir)
    )


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-network linear regression of daily rides on rain, wind, temperature and weekends.

    Rain and wind tend to be correlated, so fitting them jointly separates their effects.
    """
    return analysis.weather_demand_regression(
        moved(spark, data_dir), weather(spark, data_dir)
    )


def weather_effect_significance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Test the effects of rain, wind and temperature on ridership, with confidence intervals.

    Only use a network's weather effect for planning if it is marked ``significant``.
    """
    rides = moved(
        spark, data_dir, first_midnight_in_window(as_of, marts.DAILY_HISTORY_DAYS)
    )
    return analysis.weather_effect_significance(rides, weather(spark, data_dir), as_of)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast error against later observations, by lead time.

    This indicates how far ahead a demand forecast can rely on the weather forecast.
    """
    return analysis.forecast_error(raw(spark, data_dir, "weather_polls"))
