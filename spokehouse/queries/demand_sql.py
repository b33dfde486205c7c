"""SQL equivalents of the ridership reports."""

from spokehouse.queries.inputs_sql import AS_OF, LAST_30_DAYS, RIDE_DAYS, RIDES, percent

_RIDES_BY_TIME_SLOT = f"""(
    SELECT *, CAST(hour(date_hour_utc) AS INT) AS hour_of_day,
           if(isodow(date_hour_utc) > 5, 'weekend', 'weekday') AS day_type
    FROM {RIDES})"""

DEMAND_PEAKS = f"""
    SELECT network_id, day_type, hour_of_day, sum(rides) / count(*) AS avg_rides,
           CAST(rank() OVER (PARTITION BY network_id, day_type ORDER BY avg_rides DESC) AS INT)
               AS demand_rank,
           CASE WHEN hour_of_day = 23 OR hour_of_day <= 5 THEN 'overnight'
                WHEN day_type = 'weekday' AND hour_of_day IN (7, 8, 9) THEN 'morning_rush'
                WHEN day_type = 'weekday' AND hour_of_day IN (16, 17, 18) THEN 'evening_rush'
                WHEN day_type = 'weekend' AND hour_of_day IN (11, 12, 13, 14) THEN 'midday_peak'
                ELSE 'other' END AS period
    FROM {_RIDES_BY_TIME_SLOT} WHERE {LAST_30_DAYS} GROUP BY network_id, day_type, hour_of_day"""

MAINTENANCE_WINDOWS = f"""
    SELECT DISTINCT ON (network_id) network_id, CAST(opens AS INT) AS start_hour,
           CAST((opens + 6) % 24 AS INT) AS end_hour, sum(rides) / count(*) AS avg_rides,
           count(*) AS hours
    FROM {_RIDES_BY_TIME_SLOT} JOIN range(24) AS starts(opens) ON (hour_of_day - opens + 24) % 24 < 6
    WHERE {LAST_30_DAYS}
    GROUP BY network_id, opens HAVING count(DISTINCT hour_of_day) = 6
    ORDER BY avg_rides, opens"""

WEEKLY_RIDE_TREND = f"""
    WITH weeks AS (
        SELECT network_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
               CAST(sum(rides) AS BIGINT) AS rides, count(*) AS days
        FROM {RIDE_DAYS} GROUP BY ALL)
    SELECT this.network_id, this.week_start, CAST(isoyear(this.week_start) AS INT) AS iso_year,
           CAST(week(this.week_start) AS INT) AS iso_week, this.rides, this.days,
           prior.rides AS previous_rides,
           {percent("this.rides - prior.rides", "prior.rides")} AS growth_pct
    FROM weeks AS this LEFT JOIN weeks AS prior
      ON prior.network_id = this.network_id AND prior.week_start = this.week_start - 7
    WHERE this.week_start BETWEEN DATE '2025-11-17' AND DATE '2026-01-19'"""

RIDERSHIP_GROWTH = f"""
    SELECT network_id, count(*) AS days, avg(level) AS avg_rides,
           CASE WHEN count(*) > 1 THEN 7 * regr_slope(level, date - DATE '2026-01-01') END
               AS slope_per_week,
           CASE WHEN count(*) < 14 THEN 'unknown'
                WHEN abs(slope_per_week) <= avg_rides / 100 THEN 'flat'
                WHEN slope_per_week > 0 THEN 'growing' ELSE 'declining' END AS trend
    FROM {RIDE_DAYS} WHERE date >= {AS_OF} - INTERVAL 90 DAY GROUP BY network_id"""

RIDERSHIP_LEVEL_SHIFT = f"""
    WITH points AS {RIDE_DAYS},
    sides AS (
        SELECT network_id, cut.date AS shift_date, point.level, point.date < cut.date AS earlier
        FROM points AS cut JOIN points AS point USING (network_id))
    SELECT DISTINCT ON (network_id) network_id, shift_date,
           count(*) FILTER (earlier) AS days_before, count(*) FILTER (NOT earlier) AS days_after,
           avg(level) FILTER (earlier) AS mean_before, avg(level) FILTER (NOT earlier) AS mean_after
    FROM sides GROUP BY network_id, shift_date HAVING least(days_before, days_after) >= 7
    ORDER BY round(days_before * var_pop(level) FILTER (earlier)
                   + days_after * var_pop(level) FILTER (NOT earlier), 9), shift_date"""

DEMAND_ANOMALIES = f"""
    SELECT network_id, date_hour_utc, rides, median(rides) OVER peers AS usual_rides,
           greatest(mad(CAST(rides AS DOUBLE)) OVER peers, 1) AS spread,
           (rides - usual_rides) / spread AS score
    FROM {_RIDES_BY_TIME_SLOT} WINDOW peers AS (PARTITION BY network_id, hour_of_day, day_type)
    QUALIFY count(*) OVER peers >= 10 AND abs(score) > 5"""
