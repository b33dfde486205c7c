"""Plain SQL equivalents of the weather reports."""

from spokehouse.queries.inputs_sql import (
    AS_OF,
    RIDES,
    WEATHER,
    decimal_mean,
    decimal_sum,
    minutes,
)
from spokehouse.queries.landing_sql import deduplicated_polls_sql, parse_weather_time
from spokehouse.queries.models_sql import DAILY_WEATHER_RIDES

OBSERVED_DAILY_WEATHER = f"""
    SELECT network_id, CAST(date_hour_utc AS DATE) AS date,
           count(*) FILTER (seen) AS observed_hours, count(*) FILTER (NOT seen) AS forecast_hours,
           {decimal_sum("if(seen, precip_mm, NULL)")} AS rain_mm,
           {decimal_sum("if(seen, NULL, precip_mm)")} AS forecast_rain_mm,
           {decimal_mean("if(seen, wind_mps, NULL)")} AS wind_mps,
           {decimal_mean("if(seen, temp_c, NULL)")} AS temp_c,
           {decimal_mean("if(seen, rel_humidity_pct, NULL)")} AS humidity_pct
    FROM (SELECT *, (date_hour_utc > {AS_OF} OR date_hour_utc > loaded_at_utc) IS NOT TRUE AS seen
          FROM {WEATHER})
    GROUP BY ALL"""

WEATHER_RIDE_CORRELATION = f"""
    SELECT network_id, variable, count(amount) AS days,
           CASE WHEN count(DISTINCT amount) > 1
                 AND count(DISTINCT rides) FILTER (amount IS NOT NULL) > 1
                THEN corr(amount, rides) END AS correlation,
           count(amount) >= 30 AS enough_data
    FROM ({DAILY_WEATHER_RIDES})
    UNPIVOT INCLUDE NULLS (amount FOR variable IN (rain_mm, wind_mps, temp_c))
    GROUP BY ALL"""

RIDES_BY_WEATHER_BAND = f"""
    WITH banded AS (
        SELECT network_id, rides,
               avg(rides) OVER (PARTITION BY network_id, hour(date_hour_utc)) AS usual,
               CASE WHEN precip_mm <= 0 THEN 'none' WHEN precip_mm < 1 THEN 'light'
                    WHEN precip_mm >= 1 THEN 'heavy' END AS rain,
               CASE WHEN wind_mps < 10 THEN 'calm' WHEN wind_mps < 25 THEN 'moderate'
                    WHEN wind_mps >= 25 THEN 'strong' END AS wind
        FROM {RIDES} LEFT JOIN {WEATHER} USING (network_id, date_hour_utc))
    SELECT network_id, variable, band, count(*) AS hours, avg(rides) AS avg_rides,
           sum(rides) / nullif(sum(usual), 0) AS demand_index
    FROM banded UNPIVOT (band FOR variable IN (rain, wind)) GROUP BY ALL"""

WEATHER_FORECAST_ERROR = f"""
    WITH lists AS (
        SELECT *, doc ->> '$.hourly.time[*]' AS times,
               (doc -> 'hourly' -> variable) ->> '$[*]' AS amounts
        FROM (SELECT *, unnest(['temperature_2m', 'precipitation', 'wind_speed_10m']) AS variable
              FROM {deduplicated_polls_sql("weather_polls")})),
    pairs AS (
        SELECT DISTINCT ON (poll_id, variable, ts) *, {parse_weather_time("moment")} AS ts
        FROM (SELECT poll_id, network_id, fetched_at, variable, unnest(times) AS moment,
                     CAST(unnest(amounts) AS DOUBLE) AS amount, generate_subscripts(times, 1) AS i
              FROM lists)
        WHERE ts IS NOT NULL AND amount IS NOT NULL ORDER BY i DESC),
    truths AS (
        SELECT DISTINCT ON (network_id, variable, ts) network_id, variable, ts, amount AS truth
        FROM pairs WHERE ts <= fetched_at ORDER BY fetched_at DESC, poll_id DESC)
    SELECT variable, CAST(ceil({minutes("fetched_at", "ts")} / 60) AS INT) AS lead_hours,
           count(*) AS forecasts, avg(abs(amount - truth)) AS mean_abs_error,
           sqrt(avg(pow(amount - truth, 2))) AS rms_error
    FROM pairs JOIN truths USING (network_id, variable, ts) WHERE ts > fetched_at GROUP BY ALL"""
