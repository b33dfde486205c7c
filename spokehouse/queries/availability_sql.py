"""Reference SQL for the availability reports."""

from spokehouse.queries.inputs_sql import (
    DOWNTIME,
    HOURS,
    LAST_30_DAYS,
    LATEST_NAMES,
    LATEST_SNAPSHOTS,
    SNAPSHOTS,
    STATE,
    STATION,
    minutes,
    percent,
    station_runs_sql,
)

STATION_STATUS_ALERTS = f"""
    SELECT {STATION}, name AS station_name, free_bikes AS bikes_available, capacity,
           ts AS last_updated_utc, {STATE} AS state, if(state = 'ok', 'green', 'red') AS alert,
           count(*) FILTER (state <> 'ok') OVER (PARTITION BY network_id) AS red_in_network
    FROM {LATEST_SNAPSHOTS} WHERE capacity > 0"""

TOP_PROBLEM_STATIONS = f"""
    SELECT {STATION},
           CAST(row_number() OVER (PARTITION BY network_id ORDER BY downtime_pct DESC, station_id)
                AS INT) AS downtime_rank,
           station_name, total_hours, hours_problem, downtime_pct
    FROM {DOWNTIME} JOIN {LATEST_NAMES} USING ({STATION})
    WHERE hours_problem > 0 QUALIFY downtime_rank <= 10"""

CHRONIC_STATIONS = f"""
    SELECT {STATION}, station_name, capacity, total_hours, hours_problem, downtime_pct,
           ['full', 'both', 'empty'][2 + sign(hours_empty - hours_full)] AS main_problem
    FROM {DOWNTIME} JOIN {LATEST_NAMES} USING ({STATION}) WHERE downtime_pct >= 20"""

DOWNTIME_CONCENTRATION = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY hours_problem DESC)
                  <= (count(*) OVER (PARTITION BY network_id) + 4) // 5 AS is_worst
        FROM {DOWNTIME})
    SELECT network_id, count(*) AS stations,
           count(*) FILTER (hours_problem > 0) AS problem_stations,
           CAST(sum(hours_problem) AS BIGINT) AS problem_hours,
           count(*) FILTER (is_worst) AS worst_stations,
           CAST(sum(hours_problem) FILTER (is_worst) AS BIGINT) AS worst_hours,
           {percent("worst_hours", "problem_hours")} AS worst_share_pct
    FROM ranked GROUP BY network_id"""

STATION_DOWNTIME_OWN_CAPACITY = f"""
    SELECT {STATION}, station_name, count(*) - count(state) AS hours_unusable,
           count(state) AS hours_usable, count(*) FILTER (state = 'empty') AS hours_empty,
           count(*) FILTER (state = 'full') AS hours_full,
           {percent("hours_empty + hours_full", "hours_usable")} AS downtime_pct
    FROM (SELECT *, CASE WHEN capacity > 0 THEN {STATE} END AS state FROM {HOURS})
    JOIN {LATEST_NAMES} USING ({STATION})
    WHERE {LAST_30_DAYS} GROUP BY {STATION}, station_name"""

_STATE_RUNS = station_runs_sql(
    f"(SELECT *, {STATE} AS state FROM {SNAPSHOTS} WHERE capacity > 0)",
    "state",
    "INTERVAL 2 HOUR",
)
STATION_OUTAGE_EPISODES = f"""
    SELECT {STATION}, first_at AS started_at, state, last_at AS last_seen_at,
           CASE WHEN next_at <= last_at + INTERVAL 2 HOUR THEN next_at END AS ended_at, snapshots,
           {minutes("first_at", "coalesce(ended_at, last_at)")} AS minutes
    FROM {_STATE_RUNS} WHERE state <> 'ok'"""

LOST_RIDES_ESTIMATE = f"""
    WITH usable AS (FROM {HOURS} WHERE {LAST_30_DAYS} AND capacity > 0),
    steps AS (
        SELECT this.network_id, this.station_id, prior.bikes_docked = 0 AS starved,
               avg(greatest(prior.bikes_docked - this.bikes_docked, 0)) FILTER (NOT starved) OVER (
                   PARTITION BY this.network_id, this.station_id, hour(this.ts)) AS usual
        FROM usable AS this JOIN usable AS prior
          ON this.network_id = prior.network_id AND this.station_id = prior.station_id
         AND this.date_hour_utc = prior.date_hour_utc + INTERVAL 1 HOUR)
    SELECT {STATION}, count(*) AS starved_hours, count(*) - count(usual) AS unpriced_hours,
           coalesce(sum(usual), 0) AS lost_rides
    FROM steps WHERE starved GROUP BY ALL"""

_PRICED_STEPS = f"""(
    WITH usable AS (FROM {HOURS} WHERE {LAST_30_DAYS} AND capacity > 0),
    steps AS (
        SELECT this.network_id, this.station_id, this.ts, prior.bikes_docked = 0 AS starved,
               prior.empty_slots <= 0 AS blocked, this.bikes_docked - prior.bikes_docked AS change,
               CASE WHEN NOT starved THEN greatest(-change, 0) END AS fall,
               CASE WHEN NOT blocked THEN greatest(change, 0) END AS rise
        FROM usable AS this JOIN usable AS prior
          ON this.network_id = prior.network_id AND this.station_id = prior.station_id
         AND this.date_hour_utc = prior.date_hour_utc + INTERVAL 1 HOUR)
    SELECT *, avg(rise) OVER own AS own_rise,
           CASE WHEN starved THEN coalesce(avg(fall) OVER own, avg(fall) OVER network)
                WHEN blocked THEN coalesce(own_rise, avg(rise) OVER network) END AS loss
    FROM steps
    WINDOW own AS (PARTITION BY {STATION}, hour(ts)),
           network AS (PARTITION BY network_id, hour(ts)))"""

DOCK_EXPANSION_ESTIMATE = f"""
    SELECT {STATION}, count(*) AS days_full, CAST(sum(hours) AS BIGINT) AS hours_full,
           CAST(sum(hours - priced) AS BIGINT) AS unpriced_hours, sum(lost) AS lost_returns,
           nullif(CAST(ceil(round(quantile_cont(lost, 0.9), 6)) AS BIGINT),
                  CASE WHEN bool_or(observed < hours) THEN 0 END) AS extra_docks
    FROM (SELECT {STATION}, count(*) AS hours, count(loss) AS priced, count(own_rise) AS observed,
                 coalesce(sum(loss), 0) AS lost
          FROM {_PRICED_STEPS} WHERE blocked GROUP BY {STATION}, CAST(ts AS DATE))
    GROUP BY {STATION}"""

DOWNTIME_COST_PAYBACK = f"""
    SELECT {STATION}, count(*) AS hours, count(*) FILTER (starved OR blocked) AS hours_problem,
           hours_problem - count(loss) AS unpriced_hours,
           coalesce(sum(loss) FILTER (starved), 0) AS lost_rides,
           coalesce(sum(loss) FILTER (blocked), 0) AS lost_returns,
           2.5 * (lost_rides + lost_returns) AS lost_revenue,
           CASE WHEN lost_revenue > 0 AND 5 * hours_problem >= hours
                THEN 10000 * hours / (24 * lost_revenue) END AS payback_days
    FROM {_PRICED_STEPS} GROUP BY {STATION} HAVING hours_problem > 0"""

CAPACITY_CHANGE_IMPACT = f"""
    WITH kept AS (
        SELECT {STATION}, CAST(ts AS DATE) AS date, capacity, {STATE} <> 'ok' AS is_problem
        FROM {HOURS} WHERE capacity > 0),
    changes AS (
        SELECT {STATION}, date AS change_date,
               lag(max(capacity)) OVER (PARTITION BY {STATION} ORDER BY date) AS old_capacity,
               max(capacity) AS new_capacity
        FROM kept GROUP BY {STATION}, date QUALIFY old_capacity <> new_capacity),
    around AS (
        SELECT *, change_date - date BETWEEN 1 AND 7 AS earlier,
               date - change_date BETWEEN 1 AND 7 AS later
        FROM changes JOIN kept USING ({STATION}))
    SELECT {STATION}, change_date, old_capacity, new_capacity,
           count(*) FILTER (earlier) AS hours_before, count(*) FILTER (later) AS hours_after,
           {percent("count_if(earlier AND is_problem)", "hours_before")} AS downtime_before_pct,
           {percent("count_if(later AND is_problem)", "hours_after")} AS downtime_after_pct
    FROM around GROUP BY {STATION}, change_date, old_capacity, new_capacity"""
