from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from spokehouse.functions import clock, geo, numeric, stations
from tests.builders import at, make_df, reading, make_staged_snapshots
from tests.compare import rows


def evaluate(spark, schema, inputs, *expressions):
    """Evaluate the column expressions and return a dict mapping each input to its results."""
    inputs = [value if isinstance(value, tuple) else (value,) for value in inputs]
    result_columns = [
        expression.alias(f"result{n}") for n, expression in enumerate(expressions)
    ]
    num_input_columns = len(inputs[0])

    def unwrap_scalar(values):
        return values[0] if len(values) == 1 else values

    results = rows(make_df(spark, schema, inputs).select("*", *result_columns))
    return {
        unwrap_scalar(row[:num_input_columns]): unwrap_scalar(row[num_input_columns:])
        for row in results
    }


def test_hours_and_dates_use_utc_regardless_of_session_time_zone(spark):
    expected = {
        at("2026-01-12 00:00"): (at("2026-01-12 00:00"), date(2026, 1, 12), 0),
        at("2025-11-02 04:59:59.999999"): (
            at("2025-11-02 04:00"),
            date(2025, 11, 2),
            4,
        ),
        at("1969-12-31 23:59:59.5"): (at("1969-12-31 23:00"), date(1969, 12, 31), 23),
    }
    expressions = (
        clock.truncate_to_hour("ts"),
        clock.utc_date("ts"),
        clock.hour_of_day("ts"),
    )
    assert evaluate(spark, "ts timestamp", expected, *expressions) == expected


def test_weeks_start_on_monday_across_year_boundary(spark):
    expected = {
        date(2025, 12, 28): (0, "Sunday", True, date(2025, 12, 22), 2025),
        date(2025, 12, 29): (1, "Monday", False, date(2025, 12, 29), 2026),
        date(2026, 1, 3): (6, "Saturday", True, date(2025, 12, 29), 2026),
    }
    date_funcs = (
        clock.day_of_week,
        clock.day_name,
        clock.is_weekend,
        clock.week_start,
        clock.iso_year,
    )
    assert (
        evaluate(spark, "day date", expected, *(func("day") for func in date_funcs))
        == expected
    )


def test_window_start_rounds_up_to_period_boundary():
    assert clock.first_hour_in_window(at("2026-01-19 12:00"), 30) == datetime(
        2025, 12, 20, 12, tzinfo=UTC
    )
    assert clock.first_hour_in_window(at("2026-01-19 12:01"), 30) == datetime(
        2025, 12, 20, 13, tzinfo=UTC
    )
    assert clock.first_midnight_in_window(at("2026-01-19 12:00"), 90) == datetime(
        2025, 10, 22, tzinfo=UTC
    )
    assert clock.first_midnight_in_window(at("2026-01-19 00:00"), 90) == datetime(
        2025, 10, 21, tzinfo=UTC
    )


def test_iso_timestamps_are_parsed_strictly(spark):
    expected = {
        "2026-01-12T05:00": at("05:00"),
        "2026-01-12T05:00:07Z": at("05:00:07"),
        "2026-01-12 05:00:07.1234567": at("05:00:07.123456"),
        "2026-01-12T05:00:00+01:30": at("03:30"),
        "2026-01-12T05:00-0200": at("07:00"),
        "20260112T050007Z": at("05:00:07"),
        "2026-01-12": at("00:00"),
        **dict.fromkeys(
            ["", "now", "2026", "12:30", "2026-02-30T05:00", "2026-01-12T25:00"]
        ),
        **dict.fromkeys(["2026-01-12T05:00\n", "2026-01-12T05:00 Europe/Oslo", None]),
    }
    parsed = clock.parse_iso_timestamp(F.col("text"))
    assert evaluate(spark, "text string", expected, parsed) == expected


def test_percentage_rounds_half_away_from_zero(spark):
    def compute_expected_percentage(numerator, denominator):
        if not denominator:
            return None
        return float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )

    pairs = [
        (numerator, denominator)
        for numerator in range(-90, 91)
        for denominator in (-80, 0, 3, 16, 80, 2000, None)
    ]
    actual = evaluate(
        spark, "part int, whole int", pairs, numeric.percentage("part", "whole")
    )
    assert actual == {pair: compute_expected_percentage(*pair) for pair in pairs}


def test_decimal_mean_uses_decimal_arithmetic(spark):
    groups = {
        "half": [2.3, 2.4],
        "below": [-2.3, -2.4, None],
        "none": [None],
        "huge": [1e20, 3e20],
    }
    groups["tiny"] = [2.3, 2.4, 4.7, 1e-300]
    groups["large"], groups["absurd"] = [90_000_002.3, 90_000_002.4], [2.3, 2.4, 1e300]
    values = [(group, value) for group, values in groups.items() for value in values]
    means = (
        make_df(spark, "g string, x double", values)
        .groupBy("g")
        .agg(numeric.decimal_mean("x"))
    )
    expected = {"half": 2.4, "below": -2.4, "none": None, "huge": 2e20, "tiny": 2.4}
    expected |= {"large": 90_000_002.4, "absurd": 2.4}
    assert dict(rows(means)) == expected


def test_safe_divide_returns_default_only_for_zero_or_null_denominator(spark):
    expected = {(1, 4): 0.25, (1, 0): -1.0, (1, None): -1.0, (None, 4): None}
    quotient = numeric.safe_divide("a", "b", default=-1.0)
    assert evaluate(spark, "a int, b int", expected, quotient) == expected


def test_meets_min_ratio_at_exact_threshold(spark):
    expected = {(7, 10): True, (63, 90): True, (69, 100): False}
    meets_threshold = numeric.meets_min_ratio("a", "b", 0.7)
    assert evaluate(spark, "a int, b int", expected, meets_threshold) == expected


def test_distance_is_correct_across_date_line_and_pole(spark):
    expected = {
        (0.0, 1.0, 1.0, 1.0): 111_195,
        (0.0, 179.5, 0.0, -179.5): 111_195,
        (89.5, 0.0, 89.5, 180.0): 111_195,
        (10.0, 20.0, -10.0, -160.0): 20_015_087,
    }
    schema = "a double, b double, c double, d double"
    assert evaluate(spark, schema, expected, geo.distance_m(*"abcd")) == expected


def test_docked_bikes_are_clamped_and_never_null(spark):
    expected = {
        (3, 5): 3,
        (9, -2): 7,
        (-1, 5): 0,
        (-1, -1): 0,
        (4, None): 0,
        (2**31 - 1, 1): 0,
    }
    readings = make_staged_snapshots(
        spark, *(reading("08:00", *counts) for counts in expected)
    )
    docked = readings.select(
        "bikes_available", "docks_available", stations.bikes_docked()
    )
    assert {row[:2]: row[2] for row in rows(docked)} == expected
