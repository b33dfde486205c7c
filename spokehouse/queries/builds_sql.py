"""SQL equivalents of the build and incremental update queries."""

from spokehouse.queries import models_sql
from spokehouse.queries.inputs_sql import (
    AS_OF,
    EARLIER_RUN,
    EARLIER_SNAPSHOTS,
    HOURS,
    RIDES,
    SNAPSHOTS,
    STATION,
    WEATHER,
    decimal_sum,
    station_hours_sql,
    hourly_rides_sql,
)

_STATION_HOUR = f"{STATION}, date_hour_utc"
_EARLIER_HOURS = station_hours_sql(EARLIER_SNAPSHOTS)
_EARLIER_RIDES = hourly_rides_sql(_EARLIER_HOURS)


def _upsert_sql(target_sql: str, source_sql: str, key: str) -> str:
    """Build SQL that upserts the source into the target on ``key``.

    ``source_sql`` can reference the target as the ``first_run`` CTE.
    """
    return f"""(
        WITH first_run AS {target_sql}, second_run AS {source_sql}
        FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING ({key}))"""


def _lookback_sql(source_sql: str, lookback_hours: int) -> str:
    return f"""(
        FROM {source_sql}
        WHERE date_hour_utc + INTERVAL {lookback_hours} HOUR >= ALL (SELECT date_hour_utc FROM first_run))"""


def _incremental_rides_sql(hours_sql: str) -> str:
    return _upsert_sql(
        _EARLIER_RIDES,
        hourly_rides_sql(_lookback_sql(hours_sql, 72)),
        "network_id, date_hour_utc",
    )


def _incremental_daily_sql(rides_sql: str) -> str:
    def daily_rides_sql(hourly_sql: str, run_time: str) -> str:
        return f"""(
            SELECT network_id, CAST(date_hour_utc AS DATE) AS date,
                   CAST(sum(rides) AS BIGINT) AS rides
            FROM {hourly_sql} WHERE date >= {run_time} - INTERVAL 90 DAY GROUP BY ALL)"""

    updates_sql = f"(FROM {daily_rides_sql(rides_sql, AS_OF)} WHERE date + 1 >= (SELECT max(date) FROM first_run))"
    return _upsert_sql(
        daily_rides_sql(_EARLIER_RIDES, EARLIER_RUN), updates_sql, "network_id, date"
    )


_UPDATED_HOURS = _upsert_sql(_EARLIER_HOURS, _lookback_sql(HOURS, 48), _STATION_HOUR)

# Maps each model to its (skip condition, failure condition).
_GATES = {
    "stg_station_snapshot": ("undated", "uncounted"),
    "stg_weather_hourly": ("weather_undated", "false"),
    "bikes_docked_hourly": ("undated OR uncounted", "negative"),
    "station_status_current": ("undated OR uncounted", "false"),
    "bikes_moved_hourly": ("undated OR uncounted OR negative", "false"),
    "station_problem_summary": ("undated OR uncounted OR negative", "false"),
    "hourly_ride_trend": ("undated OR uncounted OR negative", "false"),
    "rides_by_day_of_week": ("undated OR uncounted OR negative", "false"),
    "daily_weather_rides": (
        "undated OR uncounted OR negative OR weather_undated",
        "false",
    ),
}

BUILD_ALL_MODELS = " UNION ALL ".join(
    f"SELECT '{name}' AS model, count(*) AS row_count FROM ({getattr(models_sql, name.upper())})"
    for name in _GATES
)

REFRESH_ALL_MODELS = f"""
    WITH docked AS {_UPDATED_HOURS},
         moved AS {_incremental_rides_sql("docked")},
         daily AS {_incremental_daily_sql("moved")}
    SELECT model, network_id, count(*) AS row_count, CAST(sum(amount) AS BIGINT) AS total
    FROM (SELECT 'docked' AS model, network_id, bikes_docked AS amount FROM docked
          UNION ALL SELECT 'moved', network_id, rides FROM moved
          UNION ALL SELECT 'daily', network_id, rides FROM daily)
    GROUP BY ALL"""

BUILD_WITH_TEST_GATES = f"""
    WITH faults AS (
        FROM (SELECT network_id, bool_or(loaded_at IS NULL) AS undated,
                     bool_or(capacity IS NULL) AS uncounted
              FROM {SNAPSHOTS} GROUP BY ALL)
        JOIN (SELECT network_id, bool_or(capacity < 0) AS negative FROM {HOURS} GROUP BY ALL)
             USING (network_id)
        FULL JOIN (SELECT network_id, bool_or(loaded_at_utc IS NULL) AS weather_undated
                   FROM {WEATHER} GROUP BY ALL) USING (network_id))
    """ + " UNION ALL ".join(
    f"""SELECT network_id, '{name}' AS model,
               CASE WHEN {skip_condition} THEN 'skipped' WHEN {fail_condition} THEN 'failed' ELSE 'passed' END
                   AS status
        FROM faults""" for name, (skip_condition, fail_condition) in _GATES.items()
)

DOCKED_HOURLY_INCREMENTAL = (
    f"SELECT {_STATION_HOUR}, bikes_docked, capacity FROM {_UPDATED_HOURS}"
)

MOVED_HOURLY_INCREMENTAL = f"""
    SELECT network_id, date_hour_utc, rides AS bikes_moved_estimate
    FROM {_incremental_rides_sql(HOURS)}"""

MOVED_HOURLY_INCREMENTAL_EXACT = f"""
    SELECT * RENAME (rides AS bikes_moved_estimate)
    FROM {_upsert_sql(_EARLIER_RIDES, _lookback_sql(RIDES, 72), "network_id, date_hour_utc")}"""

DAILY_WEATHER_RIDES_INCREMENTAL = f"""
    SELECT daily.*, (SELECT {decimal_sum("precip_mm")} FROM {WEATHER} AS weather
                     WHERE weather.network_id = daily.network_id
                       AND CAST(date_hour_utc AS DATE) = daily.date) AS rain_mm
    FROM {_incremental_daily_sql(RIDES)} AS daily"""

DOCKED_APPEND_COLUMNS = f"""
    WITH first_run AS {_EARLIER_HOURS}, second_run AS {_lookback_sql(HOURS, 48)}
    SELECT {_STATION_HOUR},
           coalesce(second_run.bikes_docked, first_run.bikes_docked) AS bikes_docked,
           first_run.capacity, second_run.empty_slots AS docks_available
    FROM first_run FULL JOIN second_run USING ({_STATION_HOUR})"""

DOCKED_SYNC_COLUMNS = f"SELECT * EXCLUDE (capacity) FROM ({DOCKED_APPEND_COLUMNS})"

INCREMENTAL_DRIFT_AUDIT = f"""
    SELECT network_id, date_hour_utc, bikes_moved_estimate AS incremental_rides,
           rides AS full_rides,
           CASE sign(bikes_moved_estimate - rides)
                WHEN -1 THEN 'undercount' WHEN 1 THEN 'overcount' ELSE 'missing' END AS kind
    FROM {RIDES} LEFT JOIN ({MOVED_HOURLY_INCREMENTAL}) USING (network_id, date_hour_utc)
    WHERE bikes_moved_estimate IS DISTINCT FROM rides"""

DOCKED_HOURLY_LATE_REPAIR = f"""
    SELECT {_STATION_HOUR}, if(earlier.ts IS NULL, 'inserted', 'updated') AS change_kind,
           earlier.bikes_docked AS old_bikes_docked, earlier.capacity AS old_capacity,
           rebuilt.bikes_docked, rebuilt.capacity
    FROM {HOURS} AS rebuilt LEFT JOIN {_EARLIER_HOURS} AS earlier USING ({_STATION_HOUR})
    WHERE earlier.bikes_docked IS DISTINCT FROM rebuilt.bikes_docked
       OR earlier.capacity IS DISTINCT FROM rebuilt.capacity"""
