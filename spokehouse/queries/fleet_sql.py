"""SQL equivalents of the fleet reports."""

from spokehouse.queries.inputs_sql import AS_OF, HOURS, STATION


def _fleet_size_sql(hours_sql: str, group_cols: str) -> str:
    return f"""
        WITH given AS ({hours_sql})
        SELECT {group_cols}, stations, count(*) FILTER (10 * reporting >= 7 * stations) AS hours_used,
               quantile_cont(total, 0.99) FILTER (10 * reporting >= 7 * stations) AS fleet_size
        FROM (SELECT {group_cols}, count(DISTINCT station_id) AS stations FROM given GROUP BY ALL)
        JOIN (SELECT {group_cols}, date_hour_utc, CAST(sum(bikes_docked) AS DOUBLE) AS total,
                     count(*) AS reporting
              FROM given GROUP BY ALL) USING ({group_cols})
        GROUP BY ALL"""


FLEET_SIZE_ESTIMATE = _fleet_size_sql(
    f"FROM {HOURS} WHERE ts >= {AS_OF} - INTERVAL 168 HOUR AND ts < {AS_OF}",
    "network_id",
)

FLEET_SIZE_ROLLING = _fleet_size_sql(
    f"""FROM (SELECT *, CAST(ts AS DATE) + unnest([0, 1, 2, 3, 4, 5, 6]) AS date FROM {HOURS})
        JOIN (SELECT DISTINCT network_id, CAST(ts AS DATE) AS date FROM {HOURS})
             USING (network_id, date)""",
    "network_id, date",
)

HOURLY_STATION_COVERAGE = f"""
    WITH hours AS {HOURS}
    SELECT network_id, date_hour_utc, count(*) AS stations_expected,
           count(ts) AS stations_reporting, count(ts) / count(*) AS coverage,
           10 * count(ts) >= 7 * count(*) AS meets_threshold
    FROM (SELECT {STATION}, unnest(generate_series(min(date_hour_utc), max(date_hour_utc),
                                                   INTERVAL 1 HOUR)) AS date_hour_utc
          FROM hours GROUP BY {STATION})
    LEFT JOIN hours USING ({STATION}, date_hour_utc)
    GROUP BY ALL"""
