"""Plain SQL equivalents of the streaming jobs' final output tables."""

from spokehouse.queries.inputs_sql import (
    AS_OF,
    BATCHES,
    LATEST_SNAPSHOTS,
    RIDES,
    SNAPSHOTS,
    STATE,
    STATION,
    TIMELY_SNAPSHOTS,
    WEATHER,
    station_hours_sql,
    minutes,
    percent,
    hourly_rides_sql,
)
from spokehouse.queries.landing_sql import (
    LAST_POLLED_WEATHER,
    READING_KEY,
    READING_VALUES,
    STATION_WRITES,
)

STREAM_STATION_INGEST = f"""
    SELECT DISTINCT ON ({READING_KEY}) {READING_KEY}, {READING_VALUES}, 'bikefeed' AS source,
           min(written_at) OVER (PARTITION BY {READING_KEY}) AS loaded_at_utc
    FROM {STATION_WRITES} ORDER BY written_at DESC, write_id DESC"""

STREAM_WEATHER_INGEST = f"""
    SELECT *, ts_utc > loaded_at_utc AS is_forecast FROM {LAST_POLLED_WEATHER}"""

STREAM_READING_DEDUP = f"""
    SELECT DISTINCT {READING_KEY}, {READING_VALUES} FROM {BATCHES}
    WHERE station_id IS NOT NULL AND received_at <= snapshot_ts_utc + INTERVAL 48 HOUR"""

STREAM_READING_UPSERT = f"""
    SELECT DISTINCT ON ({READING_KEY}) {READING_KEY}, {READING_VALUES},
           min(received_at) OVER (PARTITION BY {READING_KEY}) AS loaded_at_utc
    FROM {BATCHES} WHERE station_id IS NOT NULL AND snapshot_ts_utc IS NOT NULL
    ORDER BY received_at DESC, batch_id DESC, free_bikes DESC NULLS LAST,
             empty_slots DESC NULLS LAST, name DESC NULLS LAST, lat DESC NULLS LAST,
             lon DESC NULLS LAST"""

STREAM_DOCKED_HOURLY = f"""
    SELECT {STATION}, date_hour_utc, bikes_docked, capacity, ts AS last_snapshot_ts
    FROM {station_hours_sql(TIMELY_SNAPSHOTS)}"""

STREAM_MOVED_HOURLY = f"""
    SELECT * RENAME (rides AS bikes_moved_estimate) FROM {hourly_rides_sql(station_hours_sql(TIMELY_SNAPSHOTS))}"""

STREAM_RIDES_WITH_WEATHER = f"""
    SELECT network_id, date_hour_utc, rides, weather.network_id IS NOT NULL AS has_weather,
           temp_c, precip_mm, wind_mps
    FROM {RIDES} LEFT JOIN {WEATHER} AS weather USING (network_id, date_hour_utc)"""

STREAM_STATION_STATUS = f"""
    SELECT {STATION}, name AS station_name, free_bikes AS bikes_available, capacity,
           {percent("free_bikes", "capacity")} AS occupancy_pct, ts AS last_updated_utc,
           if(least(free_bikes, empty_slots) <= 0, 'red', 'green') AS alert
    FROM {LATEST_SNAPSHOTS} WHERE capacity > 0"""

STREAM_STATUS_CHANGES = f"""
    SELECT {STATION}, ts AS changed_at,
           lag({STATE}, 1, 'ok') OVER (PARTITION BY {STATION} ORDER BY ts) AS from_state,
           {STATE} AS to_state, free_bikes
    FROM {TIMELY_SNAPSHOTS} WHERE capacity > 0 QUALIFY from_state <> to_state"""

STREAM_FEED_SILENCE = f"""
    SELECT network_id, loaded_at AS silent_from,
           lead(loaded_at) OVER (PARTITION BY network_id ORDER BY loaded_at) AS silent_to,
           {minutes("loaded_at", f"coalesce(silent_to, {AS_OF})")} AS minutes,
           if(minutes > 60, 'error', 'warn') AS status
    FROM (SELECT DISTINCT network_id, loaded_at FROM {SNAPSHOTS} WHERE loaded_at <= {AS_OF})
    QUALIFY minutes > 30"""
