from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.operators import checks
from spokehouse.operators.components import connected_components
from spokehouse.operators.latest import latest
from spokehouse.operators.merge import OnSchemaChange, last_write_wins, upsert
from spokehouse.operators.ridge import fit_ridge
from spokehouse.operators.sequences import collapse_runs, with_row_number
from spokehouse.operators.significance import (
    coefficient_test,
    student_critical_value,
    with_q_value,
)
from spokehouse.operators.skew import salted_join
from spokehouse.operators.versions import apply_scd2_changes, get_versions_as_of
from tests.builders import at, make_df
from tests.compare import rows

SERIES_SCHEMA = "id string, ts timestamp, value int"


@pytest.fixture(scope="module")
def series():
    """Return time series with nulls, runs that cross midnight, and multi-day gaps."""
    rng, points = Random(1), []
    for series_id in "abc":
        time, value = at("00:00"), 0
        for _ in range(300):
            time += timedelta(hours=rng.choice([1, 1, 1, 3, 4, 24, 80]))
            value = value if rng.random() < 0.7 else rng.choice([0, 1, None])
            points.append((series_id, time, value))
    return points


def test_latest_takes_all_values_from_one_row(spark):
    records = [
        ("a", 1, "old", 5),
        ("a", 3, None, None),
        ("a", 2, "old", 7),
        ("b", 1, "only", 1),
    ]
    latest_df = latest(
        make_df(spark, "id string, ts int, name string, n int", records), ["id"], "ts"
    )
    assert rows(latest_df) == [("a", 3, None, None), ("b", 1, "only", 1)]


def test_upsert_overwrites_with_nulls_but_preserves_insert_only_columns(spark):
    schema = "id int, value string, born int"
    target_df = make_df(
        spark, schema, [(1, "stays", 1), (2, "old", None), (3, "old", 3)]
    )
    batch_df = make_df(spark, schema, [(2, "new", 9), (3, None, 9), (4, "new", 9)])
    merged_df = upsert(target_df, batch_df, ["id"], insert_only=["born"])
    assert rows(merged_df) == [
        (1, "stays", 1),
        (2, "new", None),
        (3, None, 3),
        (4, "new", 9),
    ]


def test_upsert_follows_the_schema_change_policy(spark):
    target_df = make_df(spark, "id int, gone int", [(1, 10), (2, 20)])
    batch_df = make_df(spark, "id int, added int", [(2, 7), (3, 8)])
    synced_df = upsert(
        target_df, batch_df, ["id"], on_schema_change=OnSchemaChange.SYNC
    )
    appended_df = upsert(
        target_df, batch_df, ["id"], on_schema_change=OnSchemaChange.APPEND
    )
    assert rows(synced_df) == [(1, None), (2, 7), (3, 8)]
    assert rows(appended_df) == [(1, 10, None), (2, 20, 7), (3, None, 8)]
    with pytest.raises(ValueError, match="added"):
        upsert(target_df, batch_df, ["id"])


def test_last_write_wins_breaks_ties_by_value_and_preserves_first_seen(spark):
    writes = [(1, 1, 9, 10), (1, 2, None, 30), (1, 2, 4, 20), (1, 2, 4, 20)]
    input_df = make_df(spark, "id int, seq int, value int, seen int", writes)
    assert rows(last_write_wins(input_df, ["id"], ["seq"], ["seen"])) == [(1, 2, 4, 10)]


@pytest.mark.parametrize("max_gap", [None, timedelta(hours=3), timedelta(hours=24)])
def test_collapse_runs_matches_sequential_scan(spark, series, max_gap):
    expected = []
    for series_id, time, value in series:
        run = expected[-1] if expected and expected[-1][0] == series_id else None
        if run and run[1] == value and (max_gap is None or time - run[3] <= max_gap):
            run[3], run[4] = time, run[4] + 1
            continue
        if run:
            run[5] = time
        expected.append([series_id, value, time, time, 1, None])

    input_df = make_df(spark, SERIES_SCHEMA, series)
    runs_df = collapse_runs(input_df, ["id"], "ts", ["value"], max_gap)
    long_runs_df = collapse_runs(
        input_df, ["id"], "ts", ["value"], max_gap, keep=F.col("rows") >= 3
    )
    assert runs_df.count() == len(expected)
    assert set(rows(runs_df)) == set(map(tuple, expected))
    assert set(rows(long_runs_df)) == {tuple(run) for run in expected if run[4] >= 3}


@pytest.mark.parametrize("period", [timedelta(days=1), timedelta(minutes=1)])
def test_row_numbers_are_contiguous_across_empty_periods(spark, series, period):
    numbered_df = with_row_number(
        make_df(spark, SERIES_SCHEMA, series), ["id"], "ts", "position", period
    )
    assert rows(numbered_df) == [
        (*point, index % 300 + 1) for index, point in enumerate(series)
    ]


def test_scd2_creates_version_only_when_tracked_column_changes(spark):
    schema = "id int, size int, note string"
    first_ts = at("01:00")
    second_ts = at("02:00")
    initial_df = make_df(
        spark, schema, [(1, 5, "x"), (2, None, "x"), (3, None, "x"), (4, 5, "x")]
    )
    updates_df = make_df(
        spark, schema, [(1, 5, "y"), (2, None, "y"), (3, 6, "y"), (5, 1, "y")]
    )
    history_df = apply_scd2_changes(None, initial_df, ["id"], ["size"], first_ts)
    history_df = apply_scd2_changes(history_df, updates_df, ["id"], ["size"], second_ts)
    assert rows(history_df, "id", "valid_from", "valid_to", "size", "note") == [
        (1, first_ts, None, 5, "x"),
        (2, first_ts, None, None, "x"),
        (3, first_ts, second_ts, None, "x"),
        (3, second_ts, None, 6, "y"),
        (4, first_ts, None, 5, "x"),
        (5, second_ts, None, 1, "y"),
    ]
    assert len(set(rows(history_df, "version_id"))) == 6
    as_of_df = get_versions_as_of(
        history_df.where("id = 3"), [at("00:59"), first_ts, second_ts]
    )
    assert rows(as_of_df, "audit_time", "size") == [(first_ts, None), (second_ts, 6)]


def test_violations_are_counted_per_check(spark):
    records = [(1, 5, 2, 3), (1, 5, 2, 2), (1, None, 2, 3)]
    records += [(2, -1, None, 0), (2, 0, 0, 0), (3, 9, 4, 5)]
    input_df = make_df(spark, "id int, size int, bikes int, docks int", records)
    expected = {
        checks.not_null("size"): 1,
        checks.unique_combination(["id"]): 2,
        checks.accepted_range("size", low=0): 1,
        checks.accepted_range("docks", low=0, high=5, inclusive=False): 3,
        checks.station_capacity_valid("size", "bikes", "docks"): 1,
    }
    failure_counts = rows(checks.count_failures(input_df, list(expected)).drop("model"))
    assert failure_counts == sorted(
        (check.column, check.test, n) for check, n in expected.items()
    )
    assert {check: check.violations(input_df).count() for check in expected} == expected


def test_ridge_matches_closed_form_even_with_constant_feature(spark):
    samples = {
        group: np.random.default_rng(group).normal(size=(30, 4)) for group in (0, 1)
    }
    samples[1][:, 1] = 3.0
    records = [
        (group, *row) for group, sample in samples.items() for row in sample.tolist()
    ]
    schema = "g int, a double, b double, c double, y double"
    training_df = make_df(spark, schema, [*records, (0, None, 1.0, 1.0, 99.0)])
    for group, count, *fit in rows(
        fit_ridge(training_df, ["g"], list("abc"), "y", penalty=2.0)
    ):
        x = np.column_stack([np.ones(30), samples[group][:, :3]])
        y = samples[group][:, 3]
        weights = np.linalg.solve(x.T @ x + np.diag([0, 2, 2, 2]), x.T @ y)
        assert count == 30
        assert fit == pytest.approx(
            [*weights, np.sqrt(np.mean((x @ weights - y) ** 2))], abs=1e-9
        )


def test_connected_components_of_path_and_star_graphs_across_arrow_batches(spark):
    nodes = [f"n{number}" for number in Random(2).sample(range(1000), 130)]
    groups = [nodes[:80], nodes[80:82], nodes[82:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        tuple(groups[1]),
        *((nodes[82], n) for n in groups[2]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    nodes_by_component = {}
    for node, component in rows(
        connected_components(make_df(session, "a string, b string", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, groups))


def test_salted_join_matches_unsalted_join(spark):
    left_df = make_df(
        spark, "k int, n int", [(n % 7 if n % 3 == 0 else 1, n) for n in range(500)]
    )
    right_df = make_df(
        spark, "k int, label string", [(1, "x"), (1, "y"), (2, "z"), (9, "unmatched")]
    )
    assert rows(salted_join(left_df, right_df, ["k"], spread=["n"])) == rows(
        left_df.join(right_df, "k")
    )


def test_critical_values_match_student_t_table():
    expected = {1: 12.7062, 2: 4.3027, 3: 3.1824, 10: 2.2281, 25: 2.0595, 120: 1.9799}
    assert {
        dof: round(student_critical_value(0.95, dof), 4) for dof in expected
    } == expected


def test_coefficient_test_matches_closed_form_and_returns_none_for_degenerate_fits():
    rng = np.random.default_rng(2)
    controls = np.column_stack([np.ones(14), np.arange(14), np.arange(14) % 7 >= 5])
    predictor, target = rng.normal(size=(2, 14))
    design = np.column_stack([predictor, controls])
    weights, [rss], *_ = np.linalg.lstsq(design, target)
    std_err = np.sqrt(rss / 10 * np.linalg.inv(design.T @ design)[0, 0])
    grid = np.linspace(0, abs(weights[0]) / std_err, 20_001)
    p_value = 1 - 2 * np.trapezoid(0.3891084 * (1 + grid**2 / 10) ** -5.5, grid)
    expected = (
        weights[0],
        weights[0] - 2.228139 * std_err,
        weights[0] + 2.228139 * std_err,
        p_value,
    )
    assert coefficient_test(target, predictor, controls, 0.95) == pytest.approx(
        expected, abs=1e-6
    )
    assert coefficient_test(target, np.full(14, 0.1), controls, 0.95) is None
    assert (
        coefficient_test(3 * predictor + controls[:, 1], predictor, controls, 0.95)
        is None
    )


def test_q_values_match_benjamini_hochberg(spark):
    p_values = (np.random.default_rng(3).random(900) ** 4).round(3).tolist() + [1.0]
    sorted_p_values = sorted(p_values)
    scaled = [
        p * len(sorted_p_values) / rank for rank, p in enumerate(sorted_p_values, 1)
    ]
    p_values_df = make_df(spark, "p_value double", [(p,) for p in [None, *p_values]])
    null_row, *adjusted = rows(with_q_value(p_values_df))
    assert null_row == (None, None)
    assert [q for _, q in adjusted] == pytest.approx(
        [min(scaled[i:]) for i in range(len(scaled))]
    )
