"""Station availability reports: empty and full outages, their duration and their cost."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.numeric import clamp, percentage, meets_min_ratio
from spokehouse.functions.stations import (
    STATION_KEY,
    alert_colour,
    availability,
    in_service,
    is_unavailable,
)
from spokehouse.models.hourly import aggregate_station_hours
from spokehouse.models.marts import RECENT_DAYS, get_latest_station_info
from spokehouse.operators.sequences import collapse_runs
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

REVENUE_PER_RIDE = 2.5
EXPANSION_COST = 10_000.0

_DOWNTIME_METRICS = ["total_hours", "hours_problem", "downtime_pct"]


def status_alerts(status: DataFrame) -> DataFrame:
    """Add an alert colour and the network's red alert count to each stored status row."""
    alerts = status.drop("occupancy_pct", "latitude", "longitude").withColumns(
        {"state": availability(), "alert": alert_colour()}
    )
    red_count = F.count_if(F.col("alert") == "red").alias("red_in_network")
    network_counts = alerts.groupBy("network_id").agg(red_count)
    return salted_join(alerts, network_counts, ["network_id"], spread=["station_id"])


def top_problem_stations(downtime: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations with the highest downtime in each network.

    ``downtime`` is the output of ``compute_station_downtime``. Spark applies the rank limit in
    each task before the shuffle, so no task processes an entire network.
    """
    rank_window = Window.partitionBy("network_id").orderBy(
        F.desc("downtime_pct"), "station_id"
    )
    return (
        downtime.where(F.col("hours_problem") > 0)
        .withColumn("downtime_rank", F.row_number().over(rank_window))
        .where(F.col("downtime_rank") <= top_n)
        .select(*STATION_KEY, "downtime_rank", "station_name", *_DOWNTIME_METRICS)
    )


def chronic_stations(downtime: DataFrame, min_pct: float = 20.0) -> DataFrame:
    """Return stations with at least ``min_pct`` percent downtime and their main outage type."""
    hours_empty = F.col("hours_empty")
    hours_full = F.col("hours_full")
    main_problem = (
        F.when(hours_empty > hours_full, "empty")
        .when(hours_empty < hours_full, "full")
        .otherwise("both")
    )
    return downtime.where(F.col("downtime_pct") >= min_pct).select(
        *STATION_KEY,
        "station_name",
        "capacity",
        *_DOWNTIME_METRICS,
        main_problem.alias("main_problem"),
    )


def downtime_concentration(downtime: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Compute each network's share of outage hours in its worst ``1 / num_quantiles`` of stations.

    Stations are grouped by their number of outage hours rather than ranked individually, which
    limits each network to one row per hour of the reporting window.
    """
    outage_hours = F.col("hours_problem")
    station_count = F.col("count")
    network_window = Window.partitionBy("network_id")
    rank_cutoff = F.ceil(F.sum(station_count).over(network_window) / num_quantiles)
    worse_count = (
        F.sum(station_count).over(network_window.orderBy(outage_hours.desc()))
        - station_count
    )
    return (
        downtime.groupBy("network_id", outage_hours)
        .count()
        .withColumn("taken", clamp(rank_cutoff - worse_count, 0, station_count))
        .groupBy("network_id")
        .agg(
            F.sum(station_count).alias("stations"),
            F.sum(F.when(outage_hours > 0, station_count).otherwise(0)).alias(
                "problem_stations"
            ),
            F.sum(outage_hours * station_count).alias("problem_hours"),
            F.sum("taken").alias("worst_stations"),
            F.sum(outage_hours * F.col("taken")).alias("worst_hours"),
        )
        .withColumn("worst_share_pct", percentage("worst_hours", "problem_hours"))
    )


def downtime_by_hourly_capacity(
    snapshots: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute recent downtime from each hour's own counts, reporting unusable hours separately.

    Unlike the dashboard metric, this is not distorted by capacity changes or null counts.
    """
    is_usable = in_service()
    hour_counts = (
        aggregate_station_hours(snapshots, clock.first_hour_in_window(as_of, days))
        .groupBy(*STATION_KEY)
        .agg(
            (F.count("*") - F.count_if(is_usable)).alias("hours_unusable"),
            F.count_if(is_usable).alias("hours_usable"),
            F.count_if(is_usable & (F.col("bikes_available") <= 0)).alias(
                "hours_empty"
            ),
            F.count_if(is_usable & (F.col("docks_available") <= 0)).alias("hours_full"),
        )
    )
    station_info = get_latest_station_info(snapshots).drop("capacity")
    downtime_pct = percentage(
        F.col("hours_empty") + F.col("hours_full"), "hours_usable"
    )
    return station_info.join(hour_counts, STATION_KEY).withColumn(
        "downtime_pct", downtime_pct
    )


def outage_episodes(
    snapshots: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return one row per continuous period in which a station was empty or full.

    A reporting gap longer than ``max_gap`` closes the episode with a null ``ended_at``.
    """
    states = snapshots.where(in_service()).withColumn("state", availability())
    episodes = collapse_runs(
        states,
        STATION_KEY,
        "snapshot_ts_utc",
        ["state"],
        max_gap,
        F.col("state") != "ok",
    )
    ended_at = F.when(
        ~clock.longer_than("last_at", "next_at", max_gap), F.col("next_at")
    )
    return episodes.select(
        *STATION_KEY,
        F.col("first_at").alias("started_at"),
        "state",
        F.col("last_at").alias("last_seen_at"),
        ended_at.alias("ended_at"),
        F.col("rows").alias("snapshots"),
        clock.elapsed("first_at", F.coalesce(ended_at, "last_at"), clock.MINUTE).alias(
            "minutes"
        ),
    )


def _steps(docked_bikes: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the bike count delta and starting state for recent consecutive in-service hours."""
    recent_hours = clock.filter_since(
        docked_bikes, "date_hour_utc", clock.first_hour_in_window(as_of, days)
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("date_hour_utc")
    bikes = F.col("bikes_docked")
    derived_cols = {
        "hour_of_day": clock.hour_of_day("date_hour_utc"),
        "hour_before": F.lag("date_hour_utc").over(station_window),
        "delta": bikes - F.lag(bikes).over(station_window),
        "began_empty": F.lag(bikes == 0).over(station_window),
        "began_full": F.lag(bikes == F.col("capacity")).over(station_window),
    }
    hourly_deltas = recent_hours.where(in_service()).withColumns(derived_cols)
    return hourly_deltas.where(
        ~clock.longer_than("hour_before", "date_hour_utc", clock.HOUR)
    )


def lost_rides(
    docked_bikes: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate the rides each station lost in recent hours that started empty.

    Each such hour is imputed with the station's mean departures for that hour of day when bikes
    were available. Hours with no such baseline are counted in ``unpriced_hours``.
    """
    departures = F.greatest(-F.col("delta"), F.lit(0))
    hourly_stats = (
        _steps(docked_bikes, as_of, days)
        .groupBy(*STATION_KEY, "hour_of_day")
        .agg(
            F.count_if("began_empty").alias("starved"),
            F.avg(F.when(~F.col("began_empty"), departures)).alias("usual"),
        )
    )
    hours_empty = F.col("starved")
    avg_departures = F.col("usual")
    return (
        hourly_stats.where(hours_empty > 0)
        .groupBy(*STATION_KEY)
        .agg(
            F.sum(hours_empty).alias("starved_hours"),
            F.sum(F.when(avg_departures.isNull(), hours_empty).otherwise(0)).alias(
                "unpriced_hours"
            ),
            F.sum(hours_empty * F.coalesce(avg_departures, F.lit(0.0))).alias(
                "lost_rides"
            ),
        )
    )


def _hourly_outage_stats(
    docked_bikes: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Aggregate observed hours, outages and expected demand by station and hour of day.

    ``rides_each`` is the mean decrease in bikes over hours that started non-empty, and
    ``returns_each`` is the mean increase over hours that started with free docks. If a station has
    no such hours, the matching ``own_*`` column is null and the network mean is used instead. If
    the network has none either, the estimate is null.
    """
    delta = F.col("delta")
    began_empty = F.col("began_empty")
    began_full = F.col("began_full")
    flows = {
        "rides": F.when(~began_empty, F.greatest(-delta, F.lit(0))),
        "returns": F.when(~began_full, F.greatest(delta, F.lit(0))),
    }
    hourly_stats = _steps(docked_bikes, as_of, days).groupBy(
        *STATION_KEY, "hour_of_day"
    )
    hourly_stats = hourly_stats.agg(
        F.count("*").alias("steps"),
        F.count_if(began_empty).alias("empty"),
        F.collect_list(F.when(began_full, clock.utc_date("date_hour_utc"))).alias(
            "full_dates"
        ),
        *(F.sum(flow).alias(name) for name, flow in flows.items()),
        *(F.count(flow).alias(f"{name}_steps") for name, flow in flows.items()),
    )
    hourly_stats = materialize(hourly_stats, "blocked-hours")
    join_keys = ["network_id", "hour_of_day"]
    network_means = hourly_stats.groupBy(*join_keys).agg(
        *(
            F.try_divide(F.sum(n), F.sum(f"{n}_steps")).alias(f"typical_{n}")
            for n in flows
        )
    )
    return (
        salted_join(hourly_stats, network_means, join_keys, ["station_id"])
        .withColumns(
            {f"own_{name}": F.try_divide(name, f"{name}_steps") for name in flows}
        )
        .withColumns(
            {f"{n}_each": F.coalesce(f"own_{n}", f"typical_{n}") for n in flows}
        )
    )


def dock_expansion(
    docked_bikes: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    quantile: float = 0.9,
) -> DataFrame:
    """Estimate each station's recent lost returns and the extra docks needed to accept them.

    An hour that starts full is imputed with the station's mean arrivals for that hour of day when
    docks were free, falling back to the network mean. Hours with neither count as
    ``unpriced_hours``. ``extra_docks`` covers the given ``quantile`` of daily lost returns on days
    the station was full. It is null rather than 0 unless the station's own demand is known for all
    those hours, because demand cannot be observed at a station that is always full.
    """
    extra_docks = F.ceil(F.round(F.percentile("lost", quantile), 6))
    return (
        _hourly_outage_stats(docked_bikes, as_of, days)
        .withColumn("date", F.explode("full_dates"))
        .groupBy(*STATION_KEY, "date")
        .agg(
            F.count("*").alias("hours"),
            F.count("own_returns").alias("observed"),
            F.count("returns_each").alias("priced"),
            F.coalesce(F.sum("returns_each"), F.lit(0.0)).alias("lost"),
        )
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("days_full"),
            F.sum("hours").alias("hours_full"),
            (F.sum("hours") - F.sum("priced")).alias("unpriced_hours"),
            F.sum("lost").alias("lost_returns"),
            F.when(
                (extra_docks > 0) | (F.sum("observed") == F.sum("hours")), extra_docks
            ).alias("extra_docks"),
        )
    )


def downtime_cost(
    docked_bikes: DataFrame,
    as_of: datetime,
    revenue_per_ride: float = REVENUE_PER_RIDE,
    expansion_cost: float = EXPANSION_COST,
    days: int = RECENT_DAYS,
    min_outage_ratio: float = 0.2,
) -> DataFrame:
    """Estimate each station's revenue lost to recent outages and its expansion payback period.

    Lost demand is imputed as in ``dock_expansion``. ``payback_days`` is null unless the station
    lost revenue and was empty or full for at least ``min_outage_ratio`` of its hours.
    """
    outage_hours = {"rides": F.col("empty"), "returns": F.size("full_dates")}
    losses = {
        name: F.col(f"{name}_each") * hours for name, hours in outage_hours.items()
    }
    unpriced_hours = [
        F.nvl2(losses[name], F.lit(0), hours) for name, hours in outage_hours.items()
    ]
    station_totals = _hourly_outage_stats(docked_bikes, as_of, days).groupBy(
        *STATION_KEY
    )
    station_totals = station_totals.agg(
        F.sum("steps").alias("hours"),
        F.sum(sum(outage_hours.values())).alias("hours_problem"),
        F.sum(sum(unpriced_hours)).alias("unpriced_hours"),
        *(
            F.sum(F.zeroifnull(loss)).alias(f"lost_{name}")
            for name, loss in losses.items()
        ),
    )
    lost_revenue = (F.col("lost_rides") + F.col("lost_returns")) * revenue_per_ride
    payback_days = F.try_divide(
        F.lit(expansion_cost), 24 * lost_revenue / F.col("hours")
    )
    is_chronic = meets_min_ratio("hours_problem", "hours", min_outage_ratio)
    return station_totals.where(F.col("hours_problem") > 0).withColumns(
        {"lost_revenue": lost_revenue, "payback_days": F.when(is_chronic, payback_days)}
    )


def capacity_change_impact(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Compare a station's downtime in the ``days`` before and after each capacity change.

    Daily capacity is the maximum hourly capacity, so a brief dock failure is not a change.
    """
    daily_stats = (
        aggregate_station_hours(snapshots)
        .where(in_service())
        .groupBy(*STATION_KEY, clock.utc_date("date_hour_utc").alias("change_date"))
        .agg(
            F.max("capacity").alias("new_capacity"),
            F.count("*").alias("hours"),
            F.count_if(is_unavailable()).alias("problems"),
        )
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("day_number")
    frames = {
        "before": station_window.rangeBetween(-days, -1),
        "after": station_window.rangeBetween(1, days),
    }
    hours = {period: F.sum("hours").over(frame) for period, frame in frames.items()}
    comparison = daily_stats.withColumn(
        "day_number", F.unix_date("change_date")
    ).select(
        *STATION_KEY,
        "change_date",
        F.lag("new_capacity").over(station_window).alias("old_capacity"),
        "new_capacity",
        *(
            F.coalesce(hours[period], F.lit(0)).alias(f"hours_{period}")
            for period in frames
        ),
        *(
            percentage(F.sum("problems").over(frame), hours[period]).alias(
                f"downtime_{period}_pct"
            )
            for period, frame in frames.items()
        ),
    )
    return comparison.where(F.col("old_capacity") != F.col("new_capacity"))
