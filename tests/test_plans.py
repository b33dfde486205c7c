"""Test physical plan properties that matter at scale but are not visible in small test results."""

import re

import pytest

from spokehouse.plans import quality
from spokehouse.queries.catalog import all_queries
from spokehouse.queries.inputs import AS_OF, docked, moved
from spokehouse.sources.raw import RawFolder

# Queries with no materialized intermediate results, so explain() shows the full plan.
SINGLE_PLAN_QUERIES = """
    approx_active_stations approx_hourly_ride_trend approx_occupancy_quantiles
    capacity_change_impact chronic_stations decode_station_polls decode_weather_polls
    demand_anomalies demand_peaks downtime_concentration duplicate_key_report
    latest_station_attributes lost_rides_estimate maintenance_windows ridership_growth
    ridership_level_shift rides_by_weather_band rush_hour_prepositioning station_attributes_as_of
    station_hourly_deltas station_outage_episodes stuck_stations top_problem_stations
    weather_demand_regression weather_ride_correlation weekly_ride_trend""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, data_sets, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_sets["sf0.001"]))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan
    )


def test_rides_use_one_column_pruned_scan_and_aggregate_before_shuffle(
    spark, data_sets, plan_of
):
    plan = plan_of(moved(spark, data_sets["sf0.001"]))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert read_schema.count(":") == 5
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert "SortAggregate" not in nodes


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_first_snapshot_shuffle_is_preaggregated_or_partitioned_by_day(
    spark, data_sets, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_sets["sf0.001"]))
    for after_scan in re.split(r"\n\(\d+\) Scan parquet", plan)[1:]:
        before_shuffle, shuffle, after_shuffle = after_scan.partition(") Exchange\n")
        if shuffle and "station_snapshot" in before_shuffle:
            assert (
                "Aggregate" in before_shuffle or "_lane" in after_shuffle.split("\n")[1]
            )


def test_lookback_filter_is_pushed_down_to_parquet_scan(spark, data_sets, plan_of):
    plan = plan_of(docked(spark, data_sets["sf0.001"], since=AS_OF))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(snapshot_ts_utc", plan)


def test_top_stations_apply_partial_window_limit_before_shuffle(
    spark, data_sets, plan_of
):
    plan = plan_of(all_queries()["top_problem_stations"](spark, data_sets["sf0.001"]))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_related_metrics_share_snapshot_scans(spark, data_sets, plan_of):
    def count_scans(df):
        return len(re.findall("ReadSchema: .*snapshot_ts_utc", plan_of(df)))

    models = quality.get_models_to_test(RawFolder(spark, data_sets["sf0.001"]))
    assert (
        count_scans(all_queries()["ride_estimate_bias"](spark, data_sets["sf0.001"]))
        == 1
    )
    assert (
        count_scans(quality.run_checks(models))
        == count_scans(quality.failed_check_rows(models))
        == 2
    )
