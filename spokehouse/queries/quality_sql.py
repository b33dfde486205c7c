"""Plain SQL equivalents of the data quality queries."""

from spokehouse.queries.inputs_sql import (
    AS_OF,
    BATCHES,
    HOURS,
    RIDES,
    SNAPSHOTS,
    STATION,
    WEATHER,
    station_hours_sql,
    minutes,
    percent,
    hourly_rides_sql,
    station_runs_sql,
)
from spokehouse.queries.landing_sql import (
    MEASURES,
    READING_KEY,
    READING_VALUES,
    STATION_ENTRIES,
    deduplicated_polls_sql,
    parse_weather_time,
)
from spokehouse.queries.models_sql import BIKES_DOCKED_HOURLY, STG_STATION_SNAPSHOT
from spokehouse.sources.schemas import WEATHER_ARRAYS

_NOT_NULL_COLUMNS = {
    "station_snapshot": ["station_id", "snapshot_ts_utc", "loaded_at_utc"],
    "weather_hourly": ["ts_utc", "loaded_at_utc"],
    "stg_station_snapshot": ["station_id", "capacity"],
    "stg_weather_hourly": ["date_hour_utc"],
    "bikes_docked_hourly": ["station_id", "date_hour_utc", "bikes_docked", "capacity"],
}
_TESTS = [
    *(
        (model, column, "not_null", f"WHERE {column} IS NULL")
        for model, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    ("bikes_docked_hourly", "bikes_docked", "accepted_range", "WHERE bikes_docked < 0"),
    ("bikes_docked_hourly", "capacity", "accepted_range", "WHERE capacity < 0"),
    (
        "bikes_docked_hourly",
        "grain",
        "unique_combination",
        f"GROUP BY {STATION}, date_hour_utc HAVING count(*) > 1",
    ),
    (
        "stg_station_snapshot",
        "capacity",
        "station_capacity_valid",
        "WHERE capacity <> bikes_available + docks_available",
    ),
]

DATA_QUALITY_SUITE = f"""
    WITH stg_station_snapshot AS ({STG_STATION_SNAPSHOT}),
         stg_weather_hourly AS {WEATHER},
         bikes_docked_hourly AS ({BIKES_DOCKED_HOURLY})
    """ + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test,
               count(*) AS failures, if(failures = 0, 'pass', 'fail') AS status
        FROM (SELECT 1 FROM {model} {failure_clause})"""
    for model, column, test, failure_clause in _TESTS
)

FAILED_CHECK_ROWS = f"""
    SELECT 'snapshot_load_time_null' AS check_name, {STATION}, ts, NULL AS bad_value
    FROM {SNAPSHOTS} WHERE loaded_at IS NULL
    UNION ALL
    SELECT 'snapshot_capacity_null', {STATION}, ts, NULL FROM {SNAPSHOTS} WHERE capacity IS NULL
    UNION ALL
    SELECT if(capacity < 0, 'hour_capacity_negative', 'hour_capacity_null'), {STATION},
           date_hour_utc, capacity
    FROM {HOURS} WHERE capacity IS NULL OR capacity < 0
    UNION ALL
    SELECT 'weather_load_time_null', network_id, NULL, date_hour_utc, NULL
    FROM {WEATHER} WHERE loaded_at_utc IS NULL"""

SOURCE_FRESHNESS = f"""
    WITH newest AS (
        FROM (SELECT network_id, max(loaded_at) AS stations_at FROM {SNAPSHOTS} GROUP BY ALL)
        FULL JOIN (SELECT network_id, max(loaded_at_utc) AS weather_at FROM {WEATHER} GROUP BY ALL)
             USING (network_id))
    SELECT source_name, network_id, max_loaded_at,
           (epoch_us({AS_OF}) - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
           CASE WHEN age_seconds <= warn_after THEN 'pass'
                WHEN age_seconds <= error_after THEN 'warn' ELSE 'error' END AS status
    FROM (SELECT 'station_snapshot', network_id, stations_at, 1800, 3600 FROM newest
          UNION ALL SELECT 'weather_hourly', network_id, weather_at, 7200, 14400 FROM newest)
         AS sources(source_name, network_id, max_loaded_at, warn_after, error_after)"""

LATE_SNAPSHOT_REPORT = f"""
    SELECT network_id, CAST(ts AS DATE) AS date, count(*) AS snapshots,
           count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay >= 0 AND delay <= 3600) AS on_time,
           count(*) FILTER (delay > 3600 AND delay <= 48 * 3600) AS late,
           count(*) FILTER (delay > 48 * 3600) AS beyond_lookback, max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(ts)) / 1e6 AS delay FROM {SNAPSHOTS})
    GROUP BY ALL"""

FEED_GAPS = f"""
    WITH gaps AS (
        SELECT {STATION}, ts AS gap_start,
               lead(ts) OVER (PARTITION BY {STATION} ORDER BY ts) AS gap_end
        FROM {SNAPSHOTS} QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE)
    SELECT gaps.*, {minutes("gap_start", "gap_end")} AS minutes, count(ts) AS missed_refreshes,
           if(count(ts) = 0, 'network', 'station') AS scope
    FROM gaps
    LEFT JOIN (SELECT DISTINCT network_id, ts FROM {SNAPSHOTS}) AS refreshes
      ON refreshes.network_id = gaps.network_id AND ts > gap_start AND ts < gap_end
    GROUP BY ALL"""

_UNCHANGED_COUNT_RUNS = station_runs_sql(
    f"(FROM {SNAPSHOTS} WHERE capacity IS NOT NULL)",
    "free_bikes, empty_slots",
    "INTERVAL 6 HOUR",
)
STUCK_STATIONS = f"""
    SELECT {STATION}, first_at AS frozen_from, last_at AS frozen_to, free_bikes, empty_slots,
           snapshots,
           CASE WHEN free_bikes + empty_slots <= 0 THEN 'shut' WHEN free_bikes <= 0 THEN 'empty'
                WHEN empty_slots <= 0 THEN 'full' ELSE 'frozen' END AS kind,
           next_at IS NULL AS ongoing
    FROM {_UNCHANGED_COUNT_RUNS} WHERE last_at >= first_at + INTERVAL 24 HOUR"""

DUPLICATE_KEY_REPORT = f"""
    SELECT {READING_KEY}, count(*) AS copies, count(DISTINCT batch_id) AS batches,
           count(DISTINCT row({READING_VALUES})) AS variants, max(in_batch) > 1 AS within_batch,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM (SELECT *, count(*) OVER (PARTITION BY {READING_KEY}, batch_id) AS in_batch
          FROM {BATCHES} WHERE station_id IS NOT NULL AND snapshot_ts_utc IS NOT NULL)
    GROUP BY ALL HAVING copies > 1"""

REPORTED_CAPACITY_MISMATCHES = f"""
    SELECT {STATION}, count(difference) AS readings_checked,
           count(*) FILTER (difference <> 0) AS mismatches,
           max(abs(difference)) AS max_abs_difference,
           min(fetched_at) FILTER (difference <> 0) AS first_seen,
           max(fetched_at) FILTER (difference <> 0) AS last_seen
    FROM (SELECT *, slots - free_bikes - empty_slots AS difference FROM {STATION_ENTRIES})
    WHERE station_id IS NOT NULL GROUP BY ALL HAVING mismatches > 0"""


def _field_coverage_sql(feed: str, entries_sql: str, fields: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, network_id, field, count(*) AS entries, count(content) AS filled,
               {percent("count(content)", "count(*)")} AS filled_pct
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {entries_sql})
        UNPIVOT INCLUDE NULLS (content FOR field IN ({fields}))
        GROUP BY network_id, field"""


_ENTRIES_WITH_UPDATED_AT = (
    f"(SELECT *, nullif(time_is_fallback, true) AS updated_at FROM {STATION_ENTRIES})"
)
_WEATHER_ARRAY_ELEMENTS = ", ".join(
    f"(doc ->> '$.hourly.{name}[*]')[i] AS {column}"
    for name, (column, _) in WEATHER_ARRAYS.items()
)
_EXPLODED_WEATHER = f"""(
    SELECT network_id, {parse_weather_time("times[i]")} AS ts_utc, {_WEATHER_ARRAY_ELEMENTS}
    FROM (SELECT *, generate_subscripts(times, 1) AS i
          FROM (SELECT *, doc ->> '$.hourly.time[*]' AS times FROM {deduplicated_polls_sql("weather_polls")})))"""
FEED_FIELD_COVERAGE = f"""
    {_field_coverage_sql("station", _ENTRIES_WITH_UPDATED_AT, f"station_id, updated_at, {READING_VALUES}, slots")}
    UNION ALL
    {_field_coverage_sql("weather", _EXPLODED_WEATHER, f"ts_utc, {MEASURES}")}"""

_VALID_SNAPSHOTS = (
    f"(FROM {SNAPSHOTS} WHERE capacity > 0 AND free_bikes NOT IN (-1, 255))"
)
RIDE_ESTIMATE_BIAS = f"""
    WITH steps AS (
        SELECT network_id, date_trunc('hour', ts) AS date_hour_utc,
               level - lag(level) OVER (PARTITION BY {STATION} ORDER BY ts) AS delta
        FROM (SELECT *, greatest(0, least(free_bikes, capacity)) AS level FROM {_VALID_SNAPSHOTS})),
    estimates AS (
        SELECT network_id, date_hour_utc, rides AS plain, 0 AS sound, 0 AS fine FROM {RIDES}
        UNION ALL SELECT network_id, date_hour_utc, 0, rides, 0 FROM {hourly_rides_sql(station_hours_sql(_VALID_SNAPSHOTS))}
        UNION ALL SELECT network_id, date_hour_utc, 0, 0, (sum(abs(delta)) + abs(sum(delta))) // 2
                  FROM steps WHERE delta IS NOT NULL GROUP BY network_id, date_hour_utc)
    SELECT network_id, CAST(date_hour_utc AS DATE) AS date, CAST(sum(plain) AS BIGINT) AS rides,
           CAST(sum(plain - sound) AS BIGINT) AS phantom_rides,
           CAST(sum(fine - sound) AS BIGINT) AS hidden_rides,
           CAST(sum(fine) AS BIGINT) AS corrected_rides
    FROM estimates GROUP BY ALL"""
