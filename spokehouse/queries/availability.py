"""Reports on empty and full stations: current status, chronic downtime and its cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import availability
from spokehouse.functions.clock import first_hour_in_window
from spokehouse.models import marts
from spokehouse.queries.inputs import AS_OF, docked, snapshots
from spokehouse.session import materialize


def _load_recent_hours(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return docked(spark, data_dir, first_hour_in_window(as_of, marts.RECENT_DAYS))


def _compute_downtime(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    recent_hours = _load_recent_hours(spark, data_dir, as_of)
    return marts.compute_station_downtime(
        recent_hours, snapshots(spark, data_dir), as_of
    )


def station_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current state, with a red alert if it is empty or full.

    Dispatchers use this to send trucks to red stations and to see their network's alert count.
    """
    status = marts.station_status_current(snapshots(spark, data_dir))
    return availability.status_alerts(materialize(status, "status"))


def top_problem_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten stations per network with the highest downtime in the last 30 days.

    These are the candidates for more frequent rebalancing.
    """
    return availability.top_problem_stations(_compute_downtime(spark, data_dir, as_of))


def chronic_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stations with at least 20% downtime in the last 30 days.

    Occasional rebalancing will not fix these. ``main_problem`` shows if they lack bikes or docks.
    """
    return availability.chronic_stations(_compute_downtime(spark, data_dir, as_of))


def downtime_concentration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of each network's downtime that comes from its worst 20% of stations.

    A high share means that fixing a few stations is more effective than a network-wide change.
    """
    return availability.downtime_concentration(
        _compute_downtime(spark, data_dir, as_of)
    )


def station_downtime_own_capacity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute downtime using each hour's reported capacity, counting unknown hours separately.

    Use this when a station rebuild or gaps in the feed make the dashboard metric misleading.
    """
    return availability.downtime_by_hourly_capacity(snapshots(spark, data_dir), as_of)


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period during which a station was empty or full.

    Unlike a downtime percentage, durations distinguish many short outages from one long outage.
    """
    return availability.outage_episodes(snapshots(spark, data_dir))


def lost_rides_estimate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the rides each station lost while empty in the last 30 days.

    An empty hour costs less at night than at peak times, so this ranks where more bikes help most.
    """
    return availability.lost_rides(_load_recent_hours(spark, data_dir, as_of), as_of)


def dock_expansion_estimate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate bike returns lost at full stations in the last 30 days, and the docks to add."""
    return availability.dock_expansion(
        _load_recent_hours(spark, data_dir, as_of), as_of
    )


def downtime_cost_payback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    revenue_per_ride: float = availability.REVENUE_PER_RIDE,
    expansion_cost: float = availability.EXPANSION_COST,
) -> DataFrame:
    """Estimate each station's revenue lost while empty or full, and its expansion payback period.

    Uses the last 30 days of downtime to show whether each expansion is worth the investment.
    """
    recent_hours = _load_recent_hours(spark, data_dir, as_of)
    return availability.downtime_cost(
        recent_hours, as_of, revenue_per_ride, expansion_cost
    )


def capacity_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a station's downtime in the week before and the week after each capacity change.

    Use this to check whether adding docks helped before expanding other stations.
    """
    return availability.capacity_change_impact(snapshots(spark, data_dir))
