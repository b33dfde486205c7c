"""Predictive maintenance: identify stations likely to need repair and schedule crew visits.

Locks wear with use, faster in rain and frost, and some stations are prone to damage. A model trained
on repair tickets predicts which stations will get a new ticket in the next week. Existing faults are
detected by rules instead: an open ticket, stale data, or an anomaly in the counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import clock
from spokehouse.functions.stations import (
    NETWORK_DAY_KEY,
    NETWORK_HOUR_KEY,
    STATION_KEY,
    is_unavailable,
)
from spokehouse.learning.demand import demand_outlook
from spokehouse.learning.logistic import fit_logistic_regression
from spokehouse.operators.districts import DISTRICT_M, with_district
from spokehouse.operators.latest import latest
from spokehouse.operators.skew import salted_join
from spokehouse.operators.slots import pivot_hours, with_date_and_hour
from spokehouse.session import materialize

HORIZON_DAYS = 7
MIN_RISK = 1 / 3
VISITS_PER_DAY = 6
STALE_AFTER = clock.DAY

# Minimum hours per day that a symptom must be present to count as a fault.
_FAULT_HOURS = 3
_FROZEN_HOURS = 18
# Additional lock wear in an hour of rain or frost, relative to normal wear.
_WET_WEAR, _FROST_WEAR = 2.0, 1.0
# The prior for a station's ticket rate is one ticket in this many days.
_PRIOR_DAYS = 50


def daily_faults(hourly: DataFrame) -> DataFrame:
    """Return the ``fault`` (null if none) and ``usage`` (bikes moved) per station and day.

    Hours are pivoted into daily rows before the shuffle. Overnight usage compares each day's first
    reading with the last reading of the previous reported day.
    """
    bikes = F.col("bikes_available")
    capacity = F.col("capacity")
    pivoted = pivot_hours(
        with_date_and_hour(hourly, "date_hour_utc"),
        STATION_KEY,
        F.max("last_snapshot_ts").alias("last_seen_at"),
        F.count_if(capacity == 0).alias("shut"),
        F.count_if(capacity.isNull() | (bikes < 0)).alias("unreadable"),
        F.count_if(~is_unavailable()).alias("stocked"),
        (F.max("bikes_docked") - F.min("bikes_docked")).alias("swing"),
        # Keep hours with a null bike count. Their capacity is also null, so they add no rides.
        bikes="max(coalesce(bikes_available, 0))",
        capacity="max(capacity)",
    )
    reported = F.filter(
        F.arrays_zip("bikes", "capacity"), lambda hour: hour["bikes"].isNotNull()
    )
    capacities = F.sort_array(F.filter("capacity", lambda docks: docks > 0))
    hourly_usage = F.transform(
        "reported", lambda hour, i: _bikes_moved(F.get("reported", i - 1), hour)
    )
    daily_stats = pivoted.withColumns(
        {"reported": reported, "capacities": capacities}
    ).withColumns(
        {
            "opening": F.get("reported", 0),
            "closing": F.try_element_at("reported", F.lit(-1)),
            "usage": F.aggregate(
                hourly_usage, F.lit(None).cast("long"), _null_safe_add
            ),
            "typical": F.get("capacities", (F.size("capacities") / 2).cast("int")),
            "lasting_low": F.get("capacities", _FAULT_HOURS - 1),
        }
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("day_number")
    overnight_usage = _bikes_moved(
        F.lag("closing").over(station_window), F.col("opening")
    )
    daily = daily_stats.withColumn("day_number", F.unix_date("date")).withColumns(
        {
            "usage": _null_safe_add(F.col("usage"), overnight_usage),
            "docks": F.max("typical").over(station_window.rangeBetween(-6, 0)),
        }
    )
    fault = (
        F.when(F.col("shut") >= _FAULT_HOURS, "shut")
        .when(F.col("unreadable") >= _FAULT_HOURS, "no_counts")
        .when((F.col("stocked") >= _FROZEN_HOURS) & (F.col("swing") == 0), "frozen")
        .when(F.col("lasting_low") < F.col("docks"), "docks_lost")
    )
    return daily.select(
        *STATION_KEY, "date", "usage", "last_seen_at", fault.alias("fault")
    )


def _bikes_moved(prev: Column, curr: Column) -> Column:
    """Return the absolute change in bikes, or null if capacity changed (a bad count or a rebuild)."""
    return F.when(
        prev["capacity"] == curr["capacity"], F.abs(curr["bikes"] - prev["bikes"])
    )


def _null_safe_add(total: Column, more: Column) -> Column:
    return F.coalesce(total + more, total, more)


def repair_risk(
    hourly: DataFrame, weather: DataFrame, tickets: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each station's ``risk`` of a new ticket within a week, along with its current status.

    The status is ``symptom`` (from the last two reported days), ``has_open_ticket`` and ``last_seen_at``.
    Data after ``as_of`` is ignored. With no tickets to train on, all stations get the same low risk.
    """
    as_of_ts = clock.instant(as_of)
    as_of_date = F.lit(clock.as_utc(as_of).date())
    daily = _daily_repair_history(
        hourly.where(F.col("last_snapshot_ts") <= as_of_ts), weather, tickets, as_of_ts
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("day_number")
    running_totals = {
        f"past_{name}": F.sum(name).over(station_window) for name in ("locks", "others")
    }
    smoothed_age = (
        F.col("day_number") - F.min("day_number").over(station_window) + _PRIOR_DAYS
    )
    repair_cycle_window = Window.partitionBy(*STATION_KEY, "past_locks").orderBy(
        "day_number"
    )
    wear_since_repair = F.sum("wear").over(repair_cycle_window)
    daily_wear = F.avg("wear").over(station_window.rangeBetween(-13, 0))
    features = {
        "worn": F.sqrt(wear_since_repair),
        "worn_in_a_week": F.log1p(wear_since_repair + HORIZON_DAYS * daily_wear),
        "daily_wear": F.log1p(daily_wear),
        "lock_rate": F.log((F.col("past_locks") + 1) / smoothed_age),
        "damage_rate": F.log((F.col("past_others") + 1) / smoothed_age),
        "never_repaired": (F.col("past_locks") == 0).cast("double"),
    }
    future_tickets = F.sum(F.col("locks") + F.col("others")).over(
        station_window.rangeBetween(1, HORIZON_DAYS)
    )
    status_cols = {
        "symptom": F.last("fault", ignorenulls=True).over(
            station_window.rangeBetween(-1, 0)
        ),
        "has_open_ticket": F.sum("still_open").over(station_window) > 0,
        "last_seen_at": F.max("last_seen_at").over(station_window),
    }
    labelled = daily.withColumns(running_totals).withColumns(
        {
            **features,
            **status_cols,
            "fails_next": F.coalesce(future_tickets > 0, F.lit(False)),
        }
    )
    observed = labelled.dropna(subset="last_seen_at")
    examples = observed.select(
        *STATION_KEY, "date", "fails_next", *features, *status_cols
    )
    examples = materialize(examples, "repair-days")

    training = examples.where(F.date_add("date", HORIZON_DAYS) < as_of_date)
    risk = fit_logistic_regression(
        training, list(features), "fails_next", penalty=0.01
    ).alias("risk")
    return latest(
        examples.select(*STATION_KEY, "date", risk, *status_cols), STATION_KEY, "date"
    ).drop("date")


def _daily_repair_history(
    hourly: DataFrame, weather: DataFrame, tickets: DataFrame, as_of_ts: Column
) -> DataFrame:
    """Compute ``wear`` and new ticket counts for each station day that has readings or tickets."""
    observed_weather = weather.where(F.col("date_hour_utc") <= as_of_ts)
    exposure = observed_weather.groupBy(
        "network_id", clock.utc_date("date_hour_utc").alias("date")
    ).agg(
        F.avg((F.col("precip_mm") > 0).cast("int")).alias("wet"),
        F.avg((F.col("temp_c") < 0).cast("int")).alias("frost"),
    )
    is_lock_ticket = F.col("cause").rlike(r"(?i)^\s*lock\s*$")
    valid_tickets = (
        tickets.where(F.col("opened_at") <= as_of_ts)
        .dropna(subset="station_id")
        .distinct()
    )
    ticket_counts = valid_tickets.groupBy(
        *STATION_KEY, clock.utc_date("opened_at").alias("date")
    ).agg(
        F.count_if(is_lock_ticket).alias("locks"),
        (F.count("*") - F.count_if(is_lock_ticket)).alias("others"),
        (F.count("*") - F.count_if(F.col("closed_at") <= as_of_ts)).alias("still_open"),
    )
    daily = daily_faults(hourly).join(exposure, NETWORK_DAY_KEY, "left")
    daily = daily.join(ticket_counts, [*STATION_KEY, "date"], "full").fillna(0)
    wear_factor = 1 + _WET_WEAR * F.col("wet") + _FROST_WEAR * F.col("frost")
    return daily.withColumns(
        {"wear": F.col("usage") * wear_factor, "day_number": F.unix_date("date")}
    )


def select_stations_due(
    risks: DataFrame,
    as_of: datetime,
    min_risk: float = MIN_RISK,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the stations that need attention, each with the first matching ``reason``.

    ``open_ticket``, ``silent`` and ``symptom`` indicate existing faults, while ``predicted``
    marks a healthy station whose risk is at least ``min_risk``. ``network_silent`` means the
    entire feed is stale, which does not require a crew visit.
    """

    def is_stale(timestamp_col: str) -> Column:
        return clock.longer_than(timestamp_col, clock.instant(as_of), stale_after)

    risks = materialize(risks, "risks")
    feed_freshness = risks.groupBy("network_id").agg(
        F.max("last_seen_at").alias("network_seen_at")
    )
    reason = (
        F.when(F.col("has_open_ticket"), "open_ticket")
        .when(is_stale("network_seen_at"), "network_silent")
        .when(is_stale("last_seen_at"), "silent")
        .when(F.col("symptom").isNotNull(), "symptom")
        .when(F.col("risk") >= min_risk, "predicted")
    )
    classified = salted_join(
        risks, feed_freshness, ["network_id"], ["station_id"]
    ).withColumn("reason", reason)
    due_stations = classified.dropna(subset="reason")
    return due_stations.select(
        *STATION_KEY, "reason", "risk", "symptom", "last_seen_at"
    )


def low_demand_slots(
    networks: DataFrame,
    movements: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    slots_per_day: int = VISITS_PER_DAY,
) -> DataFrame:
    """Select the ``slots_per_day`` hours with the lowest predicted demand for each upcoming day.

    ``slot`` is a zero-based index in time order. Networks with no training data default to night hours.
    """
    start = clock.ceil_time(clock.as_utc(as_of) + clock.MICROSECOND, clock.HOUR)
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(24 * HORIZON_DAYS - 1)))
    hour = F.timestamp_seconds(
        F.col("ahead") * 3600 + F.unix_seconds(clock.instant(start))
    )
    candidate_hours = networks.withColumn("ahead", hour_offset).withColumn(
        "date_hour_utc", hour
    )
    forecast = demand_outlook(movements, weather, as_of, candidate_hours, min_hours=1)

    time_window = Window.partitionBy("network_id").orderBy("ahead")
    demand_window = Window.partitionBy(
        "network_id", F.floor(F.col("ahead") / 24)
    ).orderBy("predicted_rides", clock.hour_of_day("date_hour_utc"))
    return (
        candidate_hours.join(forecast, NETWORK_HOUR_KEY, "left")
        .withColumn("quietness", F.row_number().over(demand_window))
        .where(F.col("quietness") <= slots_per_day)
        .select(
            "network_id",
            (F.row_number().over(time_window) - 1).alias("slot"),
            F.col("date_hour_utc").alias("visit_at"),
            F.col("predicted_rides").alias("expected_rides"),
        )
    )


def schedule_visits(
    due_stations: DataFrame,
    positions: DataFrame,
    depots: DataFrame,
    slots: DataFrame,
    district_m: float = DISTRICT_M,
) -> DataFrame:
    """Schedule one visit per due station in one of its network's ``low_demand_slots``.

    Each ``crew`` covers one ``district`` and makes one visit per hour, handling existing faults first
    and then ordering by risk. A district gets enough crews to finish within the week. Stations with
    no coordinates go in the ``unplaced`` district. Those flagged ``network_silent`` get no visit.
    """
    locations = materialize(
        positions.select(*STATION_KEY, "latitude", "longitude"), "places"
    )
    districts = with_district(locations, depots, district_m).select(
        *STATION_KEY, "district"
    )
    due_with_district = due_stations.join(districts, STATION_KEY, "left").fillna(
        {"district": "unplaced"}
    )
    slots = materialize(slots, "slots")
    needs_crew = F.col("reason") != "network_silent"
    slots_per_crew = (slots.agg(F.max("slot")).first()[0] or 0) + 1

    district_window = Window.partitionBy("network_id", "district", needs_crew)
    priority_window = district_window.orderBy(
        F.col("reason") == "predicted", F.desc("risk"), "station_id"
    )
    rank = F.when(needs_crew, F.row_number().over(priority_window) - 1)
    num_crews = F.ceil(F.count("*").over(district_window) / slots_per_crew)
    assignments = due_with_district.withColumns(
        {
            "crew": (rank % num_crews + 1).cast("int"),
            "slot": F.floor(rank / num_crews).cast("int"),
        }
    )
    visits = materialize(assignments, "queue").join(
        slots, ["network_id", "slot"], "left"
    )
    return visits.select(
        *due_stations.columns, "district", "crew", "visit_at", "expected_rides"
    )
