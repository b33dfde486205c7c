"""SQL equivalents of the station history queries."""

from spokehouse.queries.inputs_sql import SNAPSHOTS, STATION, station_runs_sql

_ATTRIBUTES = "name, capacity, latitude, longitude"
_COMPLETE_SNAPSHOTS = f"""(
    SELECT * RENAME (lat AS latitude, lon AS longitude)
    FROM {SNAPSHOTS} WHERE capacity IS NOT NULL)"""

LATEST_STATION_ATTRIBUTES = f"""
    SELECT DISTINCT ON ({STATION}) {STATION}, {_ATTRIBUTES}, ts AS updated_at
    FROM {_COMPLETE_SNAPSHOTS} ORDER BY ts DESC"""

STATION_CAPACITY_HISTORY = f"""
    WITH seen AS (
        SELECT DISTINCT ON ({STATION}, run_at) *
        FROM (SELECT *, unnest(CAST(['2025-12-20', '2026-01-05', '2026-01-15', '2026-01-20']
                                    AS TIMESTAMP[])) AS run_at
              FROM {_COMPLETE_SNAPSHOTS})
        WHERE loaded_at IS NULL OR loaded_at < run_at
        ORDER BY ts DESC),
    opened AS (
        FROM seen
        QUALIFY row({_ATTRIBUTES}) IS DISTINCT FROM
                lag(row({_ATTRIBUTES})) OVER (PARTITION BY {STATION} ORDER BY run_at))
    SELECT {STATION}, run_at AS valid_from,
           lead(run_at) OVER (PARTITION BY {STATION} ORDER BY run_at) AS valid_to,
           {_ATTRIBUTES}, ts AS updated_at,
           sha256(CAST(json_object('network_id', network_id, 'station_id', station_id,
                                   'valid_from', epoch_us(run_at)) AS VARCHAR)) AS version_id
    FROM opened"""

STATION_HISTORY_BACKFILL = f"""
    SELECT {STATION}, run AS version_no, first_at AS valid_from, next_at AS valid_to,
           {_ATTRIBUTES}, snapshots
    FROM {station_runs_sql(_COMPLETE_SNAPSHOTS, _ATTRIBUTES)}"""

STATION_ATTRIBUTES_AS_OF = f"""
    SELECT audit_time, {STATION}, {_ATTRIBUTES}, valid_from, valid_to
    FROM generate_series(TIMESTAMP '2025-10-13', TIMESTAMP '2026-01-19', INTERVAL 7 DAY)
         AS audits(audit_time)
    JOIN ({STATION_HISTORY_BACKFILL})
      ON valid_from <= audit_time AND audit_time < coalesce(valid_to, 'infinity')"""
