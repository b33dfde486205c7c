"""SQL equivalents of the landing queries."""

from spokehouse.queries.inputs_sql import (
    BATCHES,
    SNAPSHOTS,
    STATION,
    WEATHER,
    percent,
    utc,
)

READING_KEY = f"{STATION}, snapshot_ts_utc"
READING_VALUES = "free_bikes, empty_slots, name, lat, lon"
MEASURES = (
    "temp_c, precip_mm, wind_mps, rel_humidity_pct, pressure_hpa, cloud_cover_pct"
)


def deduplicated_polls_sql(table: str) -> str:
    """Build SQL that deduplicates polls and exposes the body as ``doc`` if it is a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
        FROM (SELECT poll_id, network_id, {utc("fetched_at")} AS fetched_at, body,
                     count(*) AS deliveries
              FROM {table} GROUP BY ALL))"""


def parse_iso_time(expr: str) -> str:
    return f"""CASE WHEN regexp_matches({expr}, 'T.*(Z|[+-][0-9:]+)$')
                    THEN {utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")}
                    ELSE TRY_CAST({expr} AS TIMESTAMP) END"""


def parse_weather_time(expr: str) -> str:
    return rf"TRY_CAST(regexp_replace({expr}, '(T[0-9:.]+)(Z|[+-][0-9:]+)$', '\1') AS TIMESTAMP)"


STATION_ENTRIES = f"""(
    WITH listed AS (
        SELECT *, doc -> '$.network.stations[*]' AS stations,
               {parse_iso_time("(doc ->> '$.network.updated_at')")} AS feed_time
        FROM {deduplicated_polls_sql("station_polls")})
    SELECT poll_id, CAST(position AS INT) AS position, network_id, entry ->> 'id' AS station_id,
           coalesce(feed_time, fetched_at) AS snapshot_ts_utc,
           CAST(entry ->> 'free_bikes' AS INT) AS free_bikes,
           CAST(entry ->> 'empty_slots' AS INT) AS empty_slots,
           entry ->> 'name' AS name,
           CAST(entry ->> 'latitude' AS DOUBLE) AS lat,
           CAST(entry ->> 'longitude' AS DOUBLE) AS lon,
           feed_time IS NULL AS time_is_fallback,
           CAST(entry ->> '$.extra.slots' AS INT) AS slots, fetched_at
    FROM (SELECT poll_id, network_id, fetched_at, feed_time, unnest(stations) AS entry,
                 generate_subscripts(stations, 1) AS position
          FROM listed))"""

WEATHER_ENTRIES = f"""(
    WITH lists AS (
        SELECT poll_id, network_id, fetched_at, doc ->> '$.hourly_units.wind_speed_10m' AS unit,
               doc ->> '$.hourly.time[*]' AS times,
               doc ->> '$.hourly.temperature_2m[*]' AS temps,
               doc ->> '$.hourly.precipitation[*]' AS rains,
               doc ->> '$.hourly.wind_speed_10m[*]' AS winds,
               doc ->> '$.hourly.relative_humidity_2m[*]' AS humidities,
               doc ->> '$.hourly.pressure_msl[*]' AS pressures,
               doc ->> '$.hourly.cloud_cover[*]' AS clouds
        FROM {deduplicated_polls_sql("weather_polls")}),
    paired AS (
        SELECT *, unnest(range(1, 1 + least(len(times), len(temps), len(rains), len(winds),
                                            len(humidities), len(pressures), len(clouds)))) AS i
        FROM lists)
    SELECT poll_id, CAST(i AS INT) AS position, network_id, {parse_weather_time("times[i]")} AS ts_utc,
           CAST(temps[i] AS DOUBLE) AS temp_c, CAST(rains[i] AS DOUBLE) AS precip_mm,
           CAST(winds[i] AS DOUBLE) AS wind_mps,
           CAST(trunc(CAST(humidities[i] AS DOUBLE)) AS INT) AS rel_humidity_pct,
           CAST(pressures[i] AS DOUBLE) AS pressure_hpa,
           CAST(trunc(CAST(clouds[i] AS DOUBLE)) AS INT) AS cloud_cover_pct,
           CASE WHEN unit = 'm/s' THEN wind_mps ELSE wind_mps / 3.6 END AS wind_true_mps,
           list_count([{MEASURES}]) < 6 AS has_null,
           ts_utc > fetched_at AS is_forecast, fetched_at
    FROM paired WHERE ts_utc IS NOT NULL)"""

_STORED_ENTRIES = f"""(
    SELECT * REPLACE (coalesce(station_id, 'None') AS station_id) FROM {STATION_ENTRIES})"""

STATION_WRITES = f"""(
    SELECT {READING_KEY}, {READING_VALUES}, fetched_at AS written_at, poll_id AS write_id
    FROM {_STORED_ENTRIES} WINDOW poll AS (PARTITION BY poll_id)
    QUALIFY count(DISTINCT station_id) OVER poll = count(*) OVER poll)"""

LAST_POLLED_WEATHER = f"""(
    SELECT network_id, ts_utc, {MEASURES}, fetched_at AS loaded_at_utc
    FROM (FROM {WEATHER_ENTRIES} WINDOW poll AS (PARTITION BY poll_id)
          QUALIFY count(DISTINCT ts_utc) OVER poll = count(*) OVER poll
              AND NOT bool_or(has_null) OVER poll)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY network_id, ts_utc ORDER BY fetched_at DESC, poll_id DESC))"""


def _upsert_snapshots_sql(updates_sql: str) -> str:
    return f"""
        WITH everything AS (
            SELECT {STATION}, ts AS snapshot_ts_utc, {READING_VALUES}, source, loaded_at
            FROM {SNAPSHOTS}
            UNION ALL BY NAME
            SELECT *, 'bikefeed' AS source, written_at AS loaded_at FROM {updates_sql})
        SELECT {READING_KEY}, {READING_VALUES}, first_value(source) OVER in_order AS source,
               first_value(loaded_at) OVER in_order AS loaded_at_utc
        FROM everything
        WINDOW in_order AS (PARTITION BY {READING_KEY} ORDER BY written_at NULLS FIRST, write_id)
        QUALIFY lead(write_id) OVER in_order IS NULL"""


def _poll_outcomes_sql(
    feed: str, entries_sql: str, key: str, null_condition: str
) -> str:
    return f"""
        SELECT '{feed}' AS feed, poll_id, network_id, deliveries,
               coalesce(listed, 0) AS rows_parsed,
               CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'invalid_json'
                    WHEN listed IS NULL THEN 'empty' WHEN holes THEN 'null_measure'
                    WHEN keyed < listed THEN 'duplicate_key' ELSE 'ok' END AS outcome
        FROM {deduplicated_polls_sql(f"{feed}_polls")}
        LEFT JOIN (SELECT poll_id, count(*) AS listed, count(DISTINCT {key}) AS keyed,
                          bool_or({null_condition}) AS holes
                   FROM {entries_sql} GROUP BY poll_id) USING (poll_id)"""


DECODE_STATION_POLLS = f"""
    SELECT * EXCLUDE (slots, fetched_at),
           coalesce(slots, free_bikes + empty_slots) AS reported_capacity
    FROM {STATION_ENTRIES}"""

DECODE_WEATHER_POLLS = f"SELECT * EXCLUDE (fetched_at) FROM {WEATHER_ENTRIES}"

POLL_OUTCOME_LOG = f"""
    {_poll_outcomes_sql("station", _STORED_ENTRIES, "station_id", "false")}
    UNION ALL
    {_poll_outcomes_sql("weather", WEATHER_ENTRIES, "ts_utc", "has_null")}"""

INGEST_STATION_POLLS = _upsert_snapshots_sql(STATION_WRITES)

INGEST_WEATHER_POLLS = f"""
    WITH polled AS {LAST_POLLED_WEATHER}
    FROM polled
    UNION ALL BY NAME
    FROM (SELECT * RENAME (date_hour_utc AS ts_utc) FROM {WEATHER}) AS earlier
    ANTI JOIN polled USING (network_id, ts_utc)"""

UPSERT_STATION_BATCHES = _upsert_snapshots_sql(f"""(
    SELECT {READING_KEY}, {READING_VALUES}, received_at AS written_at, batch_id AS write_id
    FROM {BATCHES} WINDOW batch AS (PARTITION BY batch_id)
    QUALIFY count(DISTINCT ({READING_KEY})) OVER batch = count(*) OVER batch
        AND NOT bool_or(station_id IS NULL OR snapshot_ts_utc IS NULL) OVER batch)""")

POLLS_TO_STATUS_BOARD = f"""
    SELECT {STATION}, name AS station_name, free_bikes AS bikes_available,
           free_bikes + empty_slots AS capacity,
           {percent("free_bikes", "capacity")} AS occupancy_pct,
           snapshot_ts_utc AS last_updated_utc
    FROM ({INGEST_STATION_POLLS})
    QUALIFY snapshot_ts_utc = max(snapshot_ts_utc) OVER (PARTITION BY {STATION}) AND capacity > 0"""
