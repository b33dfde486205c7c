"""Brute-force SQL equivalents of the rebalancing queries, for validation on small datasets."""

from spokehouse.queries.inputs_sql import HOURS, LATEST_SNAPSHOTS, STATE

_GEOLOCATED_STATIONS = f"""(
    SELECT *, {STATE} AS state FROM {LATEST_SNAPSHOTS}
    WHERE capacity > 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0))"""

_HAVERSINE_DISTANCE_M = """CAST(round(2 * 6371000 * asin(sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
    AS BIGINT)"""

RUSH_HOUR_PREPOSITIONING = f"""
    WITH usable AS (
        FROM {HOURS} WHERE capacity IS NOT NULL AND isodow(ts) <= 5 AND ts >= DATE '2025-12-21')
    SELECT a.network_id, a.station_id, if(hour(a.ts) = 6, 'morning', 'evening') AS rush,
           count(*) AS days, avg(b.bikes_docked - a.bikes_docked) AS avg_change,
           CAST(round(sum(a.bikes_docked - b.bikes_docked) / count(*)) AS INT) AS bikes_to_bring,
           count(*) FILTER (b.bikes_docked = 0) AS days_run_out
    FROM usable AS a JOIN usable AS b
      ON a.network_id = b.network_id AND a.station_id = b.station_id
     AND b.date_hour_utc = a.date_hour_utc + INTERVAL 3 HOUR
    WHERE hour(a.ts) IN (6, 15) GROUP BY ALL"""

NEAREST_RELIEF_STATION = f"""
    WITH located AS {_GEOLOCATED_STATIONS}
    SELECT DISTINCT ON (a.network_id, a.station_id) a.network_id, a.station_id, a.state,
           b.station_id AS relief_station_id, {_HAVERSINE_DISTANCE_M} AS distance_m,
           b.free_bikes AS relief_free_bikes
    FROM located AS a LEFT JOIN located AS b
      ON a.network_id = b.network_id
     AND sign(b.free_bikes - b.empty_slots) = if(a.state = 'empty', 1, -1)
    WHERE a.state <> 'ok' ORDER BY distance_m, relief_station_id"""

REBALANCING_ZONES = f"""
    WITH RECURSIVE located AS {_GEOLOCATED_STATIONS},
    links AS (
        SELECT network_id, a.station_id, b.station_id AS other
        FROM located AS a JOIN located AS b USING (network_id) WHERE {_HAVERSINE_DISTANCE_M} <= 500),
    reached AS (
        FROM links
        UNION
        SELECT reached.network_id, reached.station_id, links.other
        FROM reached JOIN links
          ON links.network_id = reached.network_id AND links.station_id = reached.other)
    SELECT reached.network_id, reached.station_id, min(other) AS zone_id, count(*) AS zone_stations,
           CAST(sum(free_bikes) AS BIGINT) AS zone_bikes,
           CAST(sum(capacity) AS BIGINT) AS zone_capacity
    FROM reached JOIN located
      ON located.network_id = reached.network_id AND located.station_id = other
    GROUP BY ALL"""
