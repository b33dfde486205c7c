"""Shared SQL subqueries. All timestamps are timezone-naive and represent UTC."""

AS_OF = "TIMESTAMP '2026-01-19 12:00'"
EARLIER_RUN = "TIMESTAMP '2026-01-15 10:25'"
LAST_30_DAYS = f"date_hour_utc >= {AS_OF} - INTERVAL 30 DAY"
STATION = "network_id, station_id"


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def divide_to_tenths(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers to one decimal place, rounding half away from zero."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"CAST(nullif({denominator}, 0) AS HUGEINT)"
    abs_tenths = f"(20 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"CAST(sign({dividend} * {divisor}) * ({abs_tenths}) AS DOUBLE) / 10"


def percent(numerator: str, denominator: str) -> str:
    return divide_to_tenths(f"100 * CAST({numerator} AS HUGEINT)", denominator)


def decimal_mean(measure: str) -> str:
    return divide_to_tenths(
        f"sum(CAST(1e9 * ({measure}) AS HUGEINT))", f"1000000000 * count({measure})"
    )


def decimal_sum(measure: str) -> str:
    return f"CAST(coalesce(sum(CAST({measure} AS DECIMAL(18, 9))), 0) AS DOUBLE)"


def minutes(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 60e6"


SNAPSHOTS = f"""(
    SELECT {STATION}, {utc("snapshot_ts_utc")} AS ts, free_bikes, empty_slots,
           free_bikes + empty_slots AS capacity, name, lat, lon, source,
           {utc("loaded_at_utc")} AS loaded_at
    FROM station_snapshot)"""
EARLIER_SNAPSHOTS = f"(FROM {SNAPSHOTS} WHERE loaded_at < {EARLIER_RUN})"
TIMELY_SNAPSHOTS = (
    f"(FROM {SNAPSHOTS} WHERE (loaded_at > ts + INTERVAL 48 HOUR) IS NOT TRUE)"
)
LATEST_SNAPSHOTS = (
    f"(FROM {SNAPSHOTS} QUALIFY ts = max(ts) OVER (PARTITION BY {STATION}))"
)
STATE = "CASE WHEN free_bikes <= 0 THEN 'empty' WHEN empty_slots <= 0 THEN 'full' ELSE 'ok' END"

WEATHER = f"""(
    SELECT network_id, {utc("ts_utc")} AS date_hour_utc, temp_c, precip_mm, wind_mps,
           rel_humidity_pct, pressure_hpa, cloud_cover_pct, {utc("loaded_at_utc")} AS loaded_at_utc
    FROM weather_hourly)"""

BATCHES = f"""(
    SELECT * REPLACE ({utc("snapshot_ts_utc")} AS snapshot_ts_utc,
                      {utc("received_at")} AS received_at)
    FROM station_batches)"""


def station_hours_sql(snapshots_sql: str) -> str:
    """Build SQL that selects the latest snapshot per station and hour."""
    return f"""(
        SELECT *, date_trunc('hour', ts) AS date_hour_utc, count(*) OVER same_hour AS snapshots,
               CASE WHEN capacity IS NULL OR capacity < 0 OR free_bikes < 0 THEN 0
                    WHEN free_bikes > capacity THEN capacity
                    ELSE free_bikes END AS bikes_docked
        FROM {snapshots_sql}
        WINDOW same_hour AS (PARTITION BY {STATION}, date_trunc('hour', ts))
        QUALIFY ts = max(ts) OVER same_hour)"""


def hourly_rides_sql(hours_sql: str) -> str:
    """Build SQL that aggregates arrivals, departures and rides per network and hour."""
    return f"""(
        WITH given AS (SELECT {STATION}, date_hour_utc, bikes_docked FROM {hours_sql})
        SELECT this.network_id, this.date_hour_utc,
               CAST(sum(greatest(this.bikes_docked - prior.bikes_docked, 0)) AS INT) AS arrivals,
               CAST(sum(greatest(prior.bikes_docked - this.bikes_docked, 0)) AS INT) AS departures,
               greatest(arrivals, departures) AS rides
        FROM given AS this ASOF JOIN given AS prior
          ON this.network_id = prior.network_id AND this.station_id = prior.station_id
         AND this.date_hour_utc > prior.date_hour_utc
        GROUP BY this.network_id, this.date_hour_utc)"""


HOURS = station_hours_sql(SNAPSHOTS)
RIDES = hourly_rides_sql(HOURS)
RIDE_DAYS = f"""(
    SELECT network_id, CAST(date_hour_utc AS DATE) AS date, CAST(sum(rides) AS BIGINT) AS rides,
           avg(rides) AS level
    FROM {RIDES} GROUP BY ALL)"""

LATEST_NAMES = f"""(
    SELECT {STATION}, arg_max(name, ts) AS station_name FROM {SNAPSHOTS} GROUP BY ALL)"""

DOWNTIME = f"""(
    SELECT {STATION}, docks AS capacity, count(*) AS total_hours,
           count(*) FILTER (bikes_docked = 0) AS hours_empty,
           count(*) FILTER (bikes_docked = docks) AS hours_full,
           hours_empty + hours_full AS hours_problem,
           {percent("hours_problem", "total_hours")} AS downtime_pct
    FROM {HOURS}
    JOIN (SELECT {STATION}, arg_max(capacity, ts) AS docks FROM {SNAPSHOTS} GROUP BY ALL)
         USING ({STATION})
    WHERE {LAST_30_DAYS} AND docks <> 0
    GROUP BY {STATION}, docks)"""


def station_runs_sql(
    snapshots_sql: str, value_cols: str, max_gap: str = "INTERVAL 10000 YEAR"
) -> str:
    """Build gaps-and-islands SQL grouping a station's consecutive snapshots with equal values."""
    return f"""(
        WITH marked AS (
            SELECT *, lead(ts) OVER in_order AS next_ts,
                   (row({value_cols}) IS NOT DISTINCT FROM lag(row({value_cols})) OVER in_order
                    AND ts <= lag(ts) OVER in_order + {max_gap}) IS NOT TRUE AS starts
            FROM {snapshots_sql} WINDOW in_order AS (PARTITION BY {STATION} ORDER BY ts))
        SELECT {STATION}, {value_cols}, CAST(run AS INT) AS run, min(ts) AS first_at,
               max(ts) AS last_at, arg_max_null(next_ts, ts) AS next_at, count(*) AS snapshots
        FROM (SELECT *, count_if(starts) OVER (PARTITION BY {STATION} ORDER BY ts) AS run
              FROM marked)
        GROUP BY ALL)"""
