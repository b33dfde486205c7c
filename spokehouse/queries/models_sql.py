"""Plain SQL equivalents of the warehouse models."""

from spokehouse.queries.inputs_sql import (
    AS_OF,
    DOWNTIME,
    HOURS,
    LAST_30_DAYS,
    LATEST_SNAPSHOTS,
    RIDE_DAYS,
    RIDES,
    SNAPSHOTS,
    STATION,
    WEATHER,
    decimal_mean,
    decimal_sum,
    percent,
    divide_to_tenths,
)

STG_STATION_SNAPSHOT = f"""
    SELECT {STATION}, name, ts AS snapshot_ts_utc, free_bikes AS bikes_available,
           empty_slots AS docks_available, capacity, lat AS latitude, lon AS longitude
    FROM {SNAPSHOTS}"""

STG_WEATHER_HOURLY = f"FROM {WEATHER}"

BIKES_DOCKED_HOURLY = (
    f"SELECT {STATION}, date_hour_utc, bikes_docked, capacity FROM {HOURS}"
)

BIKES_MOVED_HOURLY = (
    f"SELECT network_id, date_hour_utc, rides AS bikes_moved_estimate FROM {RIDES}"
)

STATION_HOURLY_DELTAS = f"""
    WITH hours AS ({BIKES_DOCKED_HOURLY})
    SELECT this.* EXCLUDE (capacity), this.bikes_docked - prior.bikes_docked AS delta,
           CAST(date_diff('hour', prior.date_hour_utc, this.date_hour_utc) AS INT)
               AS hours_since_previous,
           (abs(delta) + delta) // 2 AS arrivals, (abs(delta) - delta) // 2 AS departures
    FROM hours AS this ASOF LEFT JOIN hours AS prior
      ON this.network_id = prior.network_id AND this.station_id = prior.station_id
     AND this.date_hour_utc > prior.date_hour_utc"""

STATION_HOURLY_OCCUPANCY = f"""
    SELECT {STATION}, date_hour_utc, snapshots, bikes_docked, capacity,
           if(capacity > 0, bikes_docked / capacity, 0) AS occupancy_ratio,
           {percent("bikes_docked", "capacity")} AS occupancy_pct
    FROM {HOURS}"""

HOURLY_RIDE_TREND = f"""
    SELECT network_id, CAST(hour(date_hour_utc) AS INT) AS hour_of_day,
           {divide_to_tenths("sum(rides)", "count(*)")} AS avg_rides, median(rides) AS median_rides,
           min(rides) AS min_rides, max(rides) AS max_rides, count(*) AS sample_count
    FROM {RIDES} WHERE {LAST_30_DAYS} GROUP BY ALL"""

RIDES_BY_DAY_OF_WEEK = f"""
    SELECT network_id, CAST(dayofweek(date_hour_utc) AS INT) AS day_of_week,
           CAST(hour(date_hour_utc) AS INT) AS hour_of_day, dayname(date_hour_utc) AS day_name,
           CAST(sum(rides) AS BIGINT) AS total_trips, avg(rides) AS avg_trips_per_hour,
           count(*) AS sample_size
    FROM {RIDES} WHERE {LAST_30_DAYS} GROUP BY ALL"""

DAILY_WEATHER_RIDES = f"""
    SELECT network_id, date, rides, {decimal_sum("precip_mm")} AS rain_mm,
           {decimal_mean("wind_mps")} AS wind_mps, {decimal_mean("temp_c")} AS temp_c,
           {decimal_mean("rel_humidity_pct")} AS humidity_pct,
           CAST(dayofweek(date) AS INT) AS day_of_week, CAST(week(date) AS INT) AS week_of_year,
           CAST(year(date) AS INT) AS year
    FROM {RIDE_DAYS}
    LEFT JOIN (SELECT *, CAST(date_hour_utc AS DATE) AS date FROM {WEATHER})
         USING (network_id, date)
    WHERE date >= {AS_OF} - INTERVAL 90 DAY
    GROUP BY network_id, date, rides"""

STATION_STATUS_CURRENT = f"""
    SELECT {STATION}, name AS station_name, free_bikes AS bikes_available, capacity,
           {percent("free_bikes", "capacity")} AS occupancy_pct, ts AS last_updated_utc,
           lat AS latitude, lon AS longitude
    FROM {LATEST_SNAPSHOTS} WHERE capacity > 0"""

STATION_PROBLEM_SUMMARY = f"""
    SELECT {STATION}, unnest(if(names = [], [NULL], names)) AS station_name, total_hours,
           hours_empty, hours_full, hours_problem, downtime_pct,
           {percent("hours_empty", "total_hours")} AS empty_pct,
           {percent("hours_full", "total_hours")} AS full_pct
    FROM {DOWNTIME}
    JOIN (SELECT {STATION}, list_distinct(list(name)) AS names FROM {SNAPSHOTS} GROUP BY ALL)
         USING ({STATION})
    WHERE hours_problem > 0"""
