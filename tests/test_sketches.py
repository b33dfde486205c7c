"""Test the accuracy of sketch-based approximate reports against exact results."""

import pytest

from spokehouse.queries import sketches
from spokehouse.queries.inputs_sql import RIDES, SNAPSHOTS
from tests.compare import rows, fetch_sql_rows

parametrize_datasets = pytest.mark.parametrize("data", ["sf0.01", "awkward"])


def assert_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) / len(values) <= quantile + 0.01
    assert sum(value <= estimate for value in values) / len(values) >= quantile - 0.01


@parametrize_datasets
def test_occupancy_quantile_rank_error_is_within_one_percent(spark, data_sets, data):
    exact_sql = f"""
        SELECT network_id, hour(ts), list(greatest(0, least(1, free_bikes / capacity)))
        FROM {SNAPSHOTS} WHERE capacity > 0 GROUP BY 1, 2 ORDER BY 1, 2"""
    actual = rows(sketches.approx_occupancy_quantiles(spark, data_sets[data]))
    for row, (*group_key, values) in zip(
        actual, fetch_sql_rows(exact_sql, data_sets[data]), strict=True
    ):
        assert row[:3] == (*group_key, len(values))
        for estimate, quantile in zip(row[3:], (0.1, 0.5, 0.9), strict=True):
            assert_quantile(estimate, values, quantile)


@parametrize_datasets
def test_pooled_ride_quantile_rank_error_is_within_one_percent(spark, data_sets, data):
    exact_sql = (
        f"SELECT hour(date_hour_utc), list(rides) FROM {RIDES} GROUP BY 1 ORDER BY 1"
    )
    actual = rows(sketches.approx_hourly_ride_trend(spark, data_sets[data]))
    for row, (hour, values) in zip(
        actual, fetch_sql_rows(exact_sql, data_sets[data]), strict=True
    ):
        assert row[:4] == (hour, len(values), min(values), max(values))
        assert_quantile(row[4], values, 0.5)
        assert_quantile(row[5], values, 0.99)


@parametrize_datasets
def test_station_counts_are_within_five_percent(spark, data_sets, data):
    exact_sql = f"""
        SELECT CAST(ts AS DATE), count(*), list(DISTINCT station),
               list(DISTINCT station) FILTER (capacity > 0 AND least(free_bikes, empty_slots) <= 0)
        FROM (SELECT *, network_id || '/' || station_id AS station FROM {SNAPSHOTS})
        GROUP BY 1 ORDER BY 1"""
    daily_rows = fetch_sql_rows(exact_sql, data_sets[data])
    actual = rows(sketches.approx_active_stations(spark, data_sets[data]))
    for row, (date, count, *_) in zip(actual, daily_rows, strict=True):
        exact_counts = [
            len(
                {
                    s
                    for day in daily_rows
                    if 0 <= (date - day[0]).days < window_days
                    for s in day[col_idx] or []
                }
            )
            for window_days in (1, 7)
            for col_idx in (2, 3)
        ]
        assert row[:2] == (date, count)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)
