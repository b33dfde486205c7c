"""ML models: accuracy on a time-based holdout set and absence of future data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.functions.clock import instant
from spokehouse.learning import demand, deployment, outage, repairs, targets, usage
from spokehouse.models.hourly import bikes_docked_hourly, aggregate_station_hours
from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries import inputs, learning
from spokehouse.queries.inputs_sql import HOURS, RIDE_DAYS, RIDES, WEATHER
from spokehouse.queries.learning import TRAIN_UNTIL
from spokehouse.queries.weather import (
    weather_demand_regression,
    weather_effect_significance,
)
from tests.builders import (
    at,
    make_df,
    make_raw_df,
    reading,
    make_rides_df,
    make_staged_snapshots,
    make_staged_weather,
    weather_hour,
)
from tests.compare import assert_tables_equal, rows, run_sql, to_arrow_table

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
CUTOFF = TRAIN_UNTIL.replace(tzinfo=None)
NOW = at("2026-01-19 12:00")
STATION_KEY = ["network_id", "station_id"]
parametrize_datasets = pytest.mark.parametrize("data", ["sf0.01", "awkward"])


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_datasets
def test_demand_forecast_covers_every_hour_from_cutoff(
    spark, data_sets, concurrently, data
):
    def check(data):
        expected = run_sql(
            f"""SELECT network_id, date_hour_utc, rides,
                       avg(rides) FILTER (past) OVER network AS usual
                FROM (SELECT *, date_hour_utc < '{CUTOFF}' AS past FROM {RIDES})
                WINDOW network AS (PARTITION BY network_id)
                QUALIFY NOT past AND count_if(past) OVER network >= 48""",
            data_sets[data],
        )
        warehouse = Warehouse.scratch(spark)
        forecast_df = learning.hourly_demand_forecast(
            spark, data_sets[data], warehouse=warehouse.root
        )
        future_hours_sql = f"""
            SELECT network_id, date_hour_utc FROM {WEATHER}
            WHERE date_hour_utc > '{NOW}' AND network_id IN (
                SELECT network_id FROM {RIDES} WHERE date_hour_utc < '{NOW}'
                GROUP BY ALL HAVING count(*) >= 48)"""
        outlook_df = warehouse.read("demand_outlook").where("predicted_rides >= 0")
        assert_tables_equal(
            outlook_df.drop("predicted_rides"),
            run_sql(future_hours_sql, data_sets[data]),
        )
        assert not outlook_df.isEmpty()
        assert_tables_equal(
            forecast_df.drop("predicted_rides"), expected.drop_columns("usual")
        )
        actual = to_arrow_table(forecast_df).to_pandas()
        baseline = expected.to_pandas()
        assert (
            np.isfinite(actual.predicted_rides).all()
            and (actual.predicted_rides >= 0).all()
        )
        # Counts in the "awkward" dataset vary randomly, so the model cannot beat the mean baseline.
        if data != "awkward":
            mae = (actual.rides - actual.predicted_rides).abs().mean()
            assert mae <= 0.85 * (baseline.rides - baseline.usual).abs().mean()

    concurrently(check)


def test_demand_model_learns_rain_effect_without_leakage(spark):
    times = [CUTOFF + n * HOUR for n in range(-24 * 28, 48)]
    is_rainy = {time: time.toordinal() % 2 == 0 for time in times}
    weather_df = make_staged_weather(
        spark, *(weather_hour(t, precip_mm=4.0 * is_rainy[t]) for t in times)
    )
    true_rides = {
        t: (100 if t.hour == 8 else 40) // (2 if is_rainy[t] else 1) for t in times
    }
    corrupted_rides = {
        time: count if time < CUTOFF else 9999 for time, count in true_rides.items()
    }

    columns = "date_hour_utc", "predicted_rides"
    backtest = dict(
        rows(
            demand.predict_rides(
                make_rides_df(spark, corrupted_rides), weather_df, CUTOFF
            ),
            *columns,
        )
    )
    outlook = dict(
        rows(
            demand.demand_outlook(make_rides_df(spark, true_rides), weather_df, CUTOFF),
            *columns,
        )
    )
    assert backtest == pytest.approx(
        {time: true_rides[time] for time in times[-48:]}, rel=0.15
    )
    assert outlook == pytest.approx({time: backtest[time] for time in times[-47:]})


@parametrize_datasets
def test_outage_risk_scores_every_held_out_example(
    spark, data_sets, concurrently, data
):
    def check(data):
        examples_sql = f"""
            WITH hours AS {HOURS}
            SELECT a.network_id, a.station_id, a.date_hour_utc,
                   least(b.free_bikes, b.empty_slots) <= 0 AS outage
            FROM hours AS a JOIN hours AS b
              ON a.network_id = b.network_id AND a.station_id = b.station_id
             AND b.date_hour_utc = a.date_hour_utc + INTERVAL 3 HOUR
            WHERE a.free_bikes > 0 AND a.empty_slots > 0 AND b.capacity > 0
              AND a.date_hour_utc >= '{CUTOFF}'"""
        risks_df = learning.station_outage_risk(spark, data_sets[data])
        assert_tables_equal(
            risks_df.drop("risk"), run_sql(examples_sql, data_sets[data])
        )
        actual = to_arrow_table(risks_df).to_pandas()
        assert actual.risk.between(0, 1).all()
        if data != "awkward":
            assert roc_auc(actual.risk, actual.outage) >= 0.8

    concurrently(check)


def test_outage_risk_has_no_future_leakage(spark, data_sets):
    snapshots_df = inputs.snapshots(spark, data_sets["awkward"])
    now = instant(CUTOFF + 2 * DAY)
    live_df = outage.outage_risk(
        snapshots_df.where(F.col("snapshot_ts_utc") < now), CUTOFF
    )
    backtest_df = outage.outage_risk(snapshots_df, CUTOFF).where(
        F.col("date_hour_utc") < now
    )
    assert live_df.count() > 100
    assert_tables_equal(live_df.drop("outage"), backtest_df.drop("outage"))


def test_usage_clusters_are_compact_and_stable(spark, data_sets, warehouse):
    occupancy_sql = f"""
        SELECT network_id, station_id, hour(ts) AS hour, avg(bikes_docked / capacity) AS occupancy,
               count(*) AS hours
        FROM {HOURS} WHERE capacity > 0 AND isodow(ts) <= 5 GROUP BY ALL"""
    pivoted = (
        run_sql(occupancy_sql, data_sets["sf0.01"])
        .to_pandas()
        .pivot(index=STATION_KEY, columns="hour")
    )
    pivoted = pivoted.dropna().sort_index()
    profiles = pivoted.occupancy.sub(pivoted.occupancy.mean(axis=1), axis=0)
    clusters_df = learning.station_usage_clusters(
        spark, data_sets["sf0.01"], warehouse.root
    )
    actual = to_arrow_table(clusters_df).to_pandas().set_index(STATION_KEY).sort_index()

    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.hours.to_dict() == pivoted.hours.sum(axis=1).to_dict()
    assert list(centroids.index) == [0, 1, 2, 3]
    _, sizes, stored_centroids = zip(*rows(warehouse.read("usage_profiles")))
    assert list(sizes) == actual.cluster.value_counts().sort_index().tolist()
    assert np.array(stored_centroids) == pytest.approx(centroids.to_numpy())
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert (actual.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_rare_profiles_form_separate_clusters(spark, concurrently, shapes):
    def check(shapes):
        peak_hours = [0] * 40 + list(range(shapes))
        readings = [
            reading(
                CUTOFF + hour * HOUR,
                *((9, 1) if hour == peak_hour else (1, 9)),
                f"s{index}",
            )
            for index, peak_hour in enumerate(peak_hours)
            for hour in range(24)
        ]
        profiles_df = usage.weekday_profiles(
            bikes_docked_hourly(make_staged_snapshots(spark, *readings))
        )
        assert len(set(rows(usage.assign_clusters(profiles_df), "cluster"))) == shapes

    concurrently(check)


@parametrize_datasets
def test_weather_regression_matches_closed_form(spark, data_sets, data):
    examples_sql = f"""
        SELECT network_id, level, 1 AS one, sum(precip_mm), avg(wind_mps), avg(temp_c),
               CAST(isodow(date) > 5 AS INT)
        FROM {RIDE_DAYS}
        JOIN (SELECT *, CAST(date_hour_utc AS DATE) AS date FROM {WEATHER}) USING (network_id, date)
        GROUP BY network_id, date, level"""
    examples = run_sql(examples_sql, data_sets[data]).to_pandas().dropna()
    samples = [group for group in examples.groupby("network_id") if len(group[1]) >= 7]
    fits = rows(weather_demand_regression(spark, data_sets[data]))
    assert fits
    for fit, (network_id, sample) in zip(fits, samples, strict=True):
        x = sample.iloc[:, 2:].to_numpy(float)
        y = sample.level.to_numpy()
        weights = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ y)
        rmse = np.sqrt(np.mean((x @ weights - y) ** 2))
        assert fit[:2] == (network_id, len(y))
        assert list(fit[2:]) == pytest.approx([*weights, rmse], abs=1e-8)


@parametrize_datasets
def test_weather_effects_match_closed_form(spark, data_sets, data):
    examples_sql = f"""
        SELECT network_id, variable, level, value, 1 AS one, date - DATE '2025-10-22' AS day,
               CAST(isodow(date) > 5 AS INT)
        FROM (SELECT network_id, CAST(date_hour_utc AS DATE) AS date, sum(precip_mm) AS rain_mm,
                     avg(wind_mps) AS wind_mps, avg(temp_c) AS temp_c
              FROM {WEATHER} GROUP BY ALL)
             UNPIVOT (value FOR variable IN (rain_mm, wind_mps, temp_c))
        JOIN {RIDE_DAYS} USING (network_id, date) WHERE day >= 0"""
    examples = run_sql(examples_sql, data_sets[data]).to_pandas()
    samples = [
        group
        for group in examples.groupby(["network_id", "variable"])
        if len(group[1]) >= 7
    ]
    effects = rows(weather_effect_significance(spark, data_sets[data]))
    assert effects
    for effect, (key, sample) in zip(effects, samples, strict=True):
        weights, _, rank, _ = np.linalg.lstsq(
            sample.iloc[:, 3:].to_numpy(float), sample.level
        )
        assert effect[:4] == (
            *key,
            len(sample),
            pytest.approx(weights[0]) if rank == 4 else None,
        )


def test_daily_faults_require_persistent_symptoms(spark):
    def make_day_readings(station_id, fault_counts=None, fault_hours=0):
        normal_counts = [(hour % 5 + 1, 9 - hour % 5) for hour in range(24)]
        counts = [fault_counts] * fault_hours + normal_counts[fault_hours:]
        return [
            reading(CUTOFF + n * HOUR, *pair, station_id)
            for n, pair in enumerate(counts)
        ]

    readings = [
        *make_day_readings("sound"),
        *make_day_readings("blip", (0, 0), 2),
        *make_day_readings("shut", (0, 0), 3),
        *make_day_readings("no_counts", (None, 4), 3),
        *make_day_readings("docks_lost", (2, 3), 3),
        *make_day_readings("frozen", (4, 6), 24),
    ]
    daily_df = repairs.daily_faults(
        aggregate_station_hours(make_staged_snapshots(spark, *readings))
    )
    faults = dict(rows(daily_df, "station_id", "fault"))
    assert faults.pop("sound") is None and faults.pop("blip") is None
    assert faults == {
        name: name for name in ("shut", "no_counts", "docks_lost", "frozen")
    }


def test_repair_risk_beats_ticket_count_baseline_on_held_out_week(spark, data_sets):
    data_dir = data_sets["sf0.1"]
    opened_at = F.col("opened_at")
    hourly_df = aggregate_station_hours(inputs.snapshots(spark, data_dir))
    tickets_df = inputs.raw(spark, data_dir, "repair_tickets")
    risks_df = repairs.repair_risk(
        hourly_df, inputs.weather(spark, data_dir), tickets_df, CUTOFF
    )
    healthy_df = repairs.select_stations_due(risks_df, CUTOFF, min_risk=0).where(
        "reason = 'predicted'"
    )
    ticket_counts_df = (
        tickets_df.distinct()
        .groupBy(*STATION_KEY)
        .agg(
            F.count_if(
                opened_at.between(instant(CUTOFF - 28 * DAY), instant(CUTOFF))
            ).alias("past"),
            F.count_if(
                opened_at.between(instant(CUTOFF), instant(CUTOFF + 7 * DAY))
            ).alias("coming"),
        )
    )
    actual = to_arrow_table(
        healthy_df.join(ticket_counts_df, STATION_KEY, "left").fillna(0)
    ).to_pandas()
    model_auc, baseline_auc = (
        roc_auc(scores, actual.coming > 0) for scores in (actual.risk, actual.past)
    )
    assert model_auc > max(0.68, baseline_auc + 0.1)


def test_usage_spans_gaps_and_day_boundaries_without_sorting_by_hour(spark, capsys):
    counts = {
        1: (1, 9),
        5: (4, 6),
        6: (None, 6),
        7: (9, 1),
        8: (7, 3),
        50: (0, 10),
        80: (5, 6),
    }
    readings = [reading(CUTOFF + hour * HOUR, *pair) for hour, pair in counts.items()]
    daily_df = repairs.daily_faults(
        aggregate_station_hours(make_staged_snapshots(spark, *readings))
    )
    assert [bikes_moved for _, bikes_moved in rows(daily_df, "date", "usage")] == [
        3 + 2,
        7,
        None,
    ]
    daily_df.explain()
    sort_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "Sort [" in node
    ]
    assert sort_nodes and not any("date_hour_utc" in node for node in sort_nodes)


def test_stations_due_distinguishes_active_from_predicted_faults(spark):
    fresh_ts = NOW - DAY
    stale_ts = NOW - DAY - timedelta(seconds=1)
    stations = [
        ("north", "open_ticket", 0.9, "shut", True, stale_ts),
        ("north", "silent", 0.0, None, False, stale_ts),
        ("north", "symptom", 0.9, "frozen", False, NOW),
        ("north", "predicted", 0.5, None, False, fresh_ts),
        ("north", "sound", 0.49, None, False, fresh_ts),
        ("south", "network_silent", 0.0, None, False, stale_ts),
    ]
    schema = """network_id string, station_id string, risk double, symptom string,
        has_open_ticket boolean, last_seen_at timestamp"""
    due_df = repairs.select_stations_due(
        make_df(spark, schema, stations), NOW, min_risk=0.5
    )
    reasons = dict(rows(due_df, "station_id", "reason"))
    assert reasons == {row[1]: row[1] for row in stations if row[1] != "sound"}


def test_open_ticket_flag_is_point_in_time_correct(spark):
    ticket_times = {
        "open": ("01:00", None),
        "closing": ("01:00", "09:00"),
        "closed": ("01:00", "02:00"),
    }
    ticket_times |= {"later": ("09:00", None), "unlisted": ("01:00", None)}
    tickets = [
        (
            ticket_id,
            "north",
            station_id,
            at(opened_at),
            closed_at and at(closed_at),
            " Lock",
        )
        for ticket_id, (station_id, (opened_at, closed_at)) in enumerate(
            ticket_times.items()
        )
    ]
    readings = [
        reading("00:00", 1, 1, name) for name in ticket_times if name != "unlisted"
    ]
    hourly_df = aggregate_station_hours(make_staged_snapshots(spark, *readings))
    tickets_df = make_raw_df(spark, "repair_tickets", tickets * 2)
    risks_df = repairs.repair_risk(
        hourly_df, make_staged_weather(spark), tickets_df, at("08:00")
    )
    has_open_ticket = dict(rows(risks_df, "station_id", "has_open_ticket"))
    assert has_open_ticket == {
        "open": True,
        "closing": True,
        "closed": False,
        "later": False,
    }


def test_schedules_one_off_peak_visit_per_due_station_with_active_faults_first(spark):
    stations_df = make_staged_snapshots(
        spark, *(reading("00:00", 1, 1, f"s{n:03d}") for n in range(60))
    )
    due_df = stations_df.selectExpr(
        *STATION_KEY, "int(substr(station_id, 2)) / 60 AS risk"
    )
    due_df = due_df.withColumn(
        "reason", F.when(F.col("risk") < 0.1, "silent").otherwise("predicted")
    )
    past_hours = [CUTOFF - n * HOUR for n in range(1, 24 * 14)]
    rides_df = make_rides_df(
        spark, {time: 1 if 12 <= time.hour < 18 else 30 for time in past_hours}
    )
    networks_df = due_df.select("network_id").distinct()
    slots_df = repairs.low_demand_slots(
        networks_df, rides_df, make_staged_weather(spark), CUTOFF
    )

    schedule_df = repairs.schedule_visits(
        due_df, stations_df, make_raw_df(spark, "truck_depots", []), slots_df
    )
    visits = (
        to_arrow_table(schedule_df)
        .to_pandas()
        .sort_values(["reason", "risk"], ascending=False)
    )
    assert sorted(visits.station_id) == [f"s{n:03d}" for n in range(60)]
    assert visits.visit_at.dt.hour.between(12, 17).all()
    assert visits.visit_at.between(CUTOFF, CUTOFF + 7 * DAY).all()
    assert visits.visit_at.is_monotonic_increasing
    assert not visits.duplicated(["district", "crew", "visit_at"]).any()


@parametrize_datasets
def test_maintenance_is_scheduled_within_next_week(
    spark, data_sets, concurrently, data
):
    def check(data):
        schedule_df = learning.predictive_maintenance_schedule(spark, data_sets[data])
        actual = to_arrow_table(schedule_df).to_pandas()
        assert len(actual) > 0 and not actual.duplicated(STATION_KEY).any()
        is_scheduled = actual.visit_at.between(NOW + HOUR, NOW + 7 * DAY)
        assert (is_scheduled == (actual.reason != "network_silent")).all()

    concurrently(check)


def test_rush_stats_require_four_valid_hours(spark):
    counts = {"sound": [9, 4, 2, 6], "spike": [9, 255, 2, 6], "short": [9, 4, 2]}
    readings = [
        reading(CUTOFF + hour * HOUR, bikes, 3, station_id)
        for station_id, hourly_bikes in counts.items()
        for hour, bikes in enumerate(hourly_bikes, 6)
    ]
    rush_stats_df = deployment.station_rush_stats(
        make_staged_snapshots(spark, *readings)
    )
    assert rows(rush_stats_df) == [
        ("north", "sound", CUTOFF.date(), "morning", 9, 12, 7)
    ]


def test_deployment_beats_quantile_baseline_and_needs_fewer_bikes_in_rain(
    spark, data_sets, warehouse
):
    rush_columns = "if(hour(date_hour_utc) < 12, 'morning', 'evening') AS rush, date_hour_utc::DATE AS date"
    rush_filter = "hour(date_hour_utc) IN (6, 7, 8, 9, 15, 16, 17, 18)"
    rush_stats_sql = f"""
        SELECT *, quantile_cont(draw, 0.9) FILTER (date < '{CUTOFF}')
                      OVER (PARTITION BY network_id, station_id, rush) AS plain
        FROM (SELECT network_id, station_id, {rush_columns}, arg_min(capacity, ts) AS capacity,
                     arg_min(free_bikes, ts) AS stock, stock - min(free_bikes) AS draw
              FROM {HOURS} WHERE {rush_filter} AND free_bikes BETWEEN 0 AND 254 AND capacity > 0
              GROUP BY 1, 2, 3, 4 HAVING count(*) = 4)
        LEFT JOIN (SELECT network_id, {rush_columns}, sum(precip_mm) AS rain
                   FROM {WEATHER} WHERE {rush_filter} GROUP BY ALL) USING (network_id, rush, date)
        QUALIFY date >= '{CUTOFF}'"""
    expected = run_sql(rush_stats_sql, data_sets["sf0.01"]).to_pandas()
    deployment_df = learning.weather_aware_deployment(
        spark, data_sets["sf0.01"], warehouse=warehouse.root
    )
    actual = to_arrow_table(deployment_df).to_pandas().merge(expected, validate="1:1")
    assert len(actual) == len(expected) == deployment_df.count() > 1000

    def quantile_loss(predicted):
        shortfall = (actual.draw - predicted)[actual.plain.notna()]
        return np.maximum(9 * shortfall, -shortfall).mean()

    assert quantile_loss(actual.bikes_needed) <= min(
        0.9 * quantile_loss(actual.plain), quantile_loss(actual.usual_bikes)
    )
    assert (
        actual.bikes_needed[actual.rain > 0].sum()
        < actual.usual_bikes[actual.rain > 0].sum()
    )
    assert 0.85 <= (actual.draw <= actual.bikes_needed).mean() <= 0.95
    deficit = np.minimum(np.ceil(actual.bikes_needed), actual.capacity) - actual.stock
    assert (actual.bikes_to_bring == deficit.clip(lower=0)).all()
    outlook = to_arrow_table(warehouse.read("deployment_outlook")).to_pandas()
    assert set(zip(outlook.date, outlook.rush)) == {(NOW.date(), "evening")}
    assert (outlook.bikes_needed >= 0).all() and not outlook.duplicated(
        STATION_KEY
    ).any()


def test_targets_require_four_complete_weeks_and_ignore_future_data(spark):
    monday = date(2025, 12, 1)
    daily_rides = {
        at("2025-11-03 08:00") + n * DAY: 100 if n < 28 else 900 for n in range(41)
    }
    mondays = [monday - 7 * DAY, monday]
    week_1, week_2 = rows(
        targets.growth_targets(
            make_rides_df(spark, daily_rides), mondays, horizon_weeks=2
        )
    )
    assert week_1[:6] == ("north", monday, monday, 700, 6300, pytest.approx(700))
    assert week_2[:6] == (
        "north",
        monday,
        monday + 7 * DAY,
        700,
        None,
        pytest.approx(700),
    )
    assert week_2[6] < week_1[6] < 700 < week_1[7] < week_2[7]


def test_targets_beat_last_week_baseline_with_calibrated_intervals(
    spark, data_sets, warehouse
):
    targets_df = learning.ridership_growth_targets(
        spark, data_sets["sf0.1"], warehouse=warehouse.root
    )
    actual = to_arrow_table(targets_df).to_pandas().dropna()
    assert len(actual) >= 500
    mae, baseline_mae = (
        (actual.rides - actual[name]).abs().mean()
        for name in ("target_rides", "base_rides")
    )
    assert mae <= 0.95 * baseline_mae
    assert (
        0.65 <= actual.rides.between(actual.low_rides, actual.high_rides).mean() <= 0.9
    )
    assert_tables_equal(
        warehouse.read("growth_targets"),
        targets_df.where(F.col("set_on") == NOW.date()),
    )
