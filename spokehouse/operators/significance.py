"""Student's t-test for a regression coefficient, and false discovery rate control."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.session import materialize

# A residual is treated as zero if its norm is at most this fraction of the original vector's norm.
_ROUNDING_TOLERANCE = 1e-11
_NUM_BUCKETS = 256


def student_interval_mass(angle: float, dof: int) -> float:
    """Return P(|T| < sqrt(dof) * tan(angle)), following Abramowitz and Stegun, 26.7.3 and 26.7.4."""
    powers = np.arange(dof % 2, dof - 1, 2)
    factors = np.cumprod(np.where(powers > 1, (powers - 1) / np.maximum(powers, 1), 1))
    series = math.sin(angle) * float(factors @ math.cos(angle) ** powers)
    return 2 / math.pi * (angle + series) if dof % 2 else series


def student_critical_value(confidence: float, dof: int) -> float:
    low, high = 0.0, math.pi / 2
    while low < (middle := (low + high) / 2) < high:
        if student_interval_mass(middle, dof) < confidence:
            low = middle
        else:
            high = middle
    return math.sqrt(dof) * math.tan(middle)


def coefficient_test(
    target: np.ndarray, predictor: np.ndarray, controls: np.ndarray, confidence: float
) -> tuple[float, float, float, float] | None:
    """Return the OLS coefficient, confidence bounds and p-value of ``predictor`` given ``controls``.

    Returns ``None`` if the terms are linearly dependent or fit the target perfectly.
    """
    scale = np.abs(predictor).max()
    dof = len(target) - controls.shape[1] - 1
    if not 0 < scale < np.inf or dof < 1:
        return None
    stacked = np.column_stack([predictor / scale, target])
    control_coefs, _, rank, _ = np.linalg.lstsq(controls, stacked)
    x, y = (stacked - controls @ control_coefs).T
    if rank < controls.shape[1] or np.linalg.norm(
        x
    ) <= _ROUNDING_TOLERANCE * np.linalg.norm(stacked[:, 0]):
        return None
    slope = x @ y / (x @ x)
    residual_norm = np.linalg.norm(y - slope * x)
    if residual_norm <= _ROUNDING_TOLERANCE * np.linalg.norm(target):
        return None
    std_error = residual_norm / math.sqrt(dof) / np.linalg.norm(x)
    margin = student_critical_value(confidence, dof) * std_error
    p_value = 1 - student_interval_mass(
        math.atan(abs(slope) / std_error / math.sqrt(dof)), dof
    )
    return slope / scale, (slope - margin) / scale, (slope + margin) / scale, p_value


def with_q_value(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment over all rows with a non-null ``p_value``.

    This needs each p-value's global rank and a cumulative minimum from the highest p-value down.
    Both are computed within a fixed number of buckets, then combined using one aggregate per
    bucket. ``tests`` is read multiple times.
    """
    p_value, bucket = F.col("p_value"), F.col("band")

    def collect_by_bucket(rows: DataFrame, aggregate: Column, default: float) -> list:
        by_bucket = dict(rows.groupBy("band").agg(aggregate).collect())
        return [by_bucket.get(index, default) for index in range(_NUM_BUCKETS + 1)]

    value_counts = tests.dropna(subset="p_value").groupBy("p_value").count()
    value_counts = value_counts.withColumn(
        "band", F.floor(p_value * _NUM_BUCKETS).cast("int")
    )
    *offsets, total = accumulate(
        collect_by_bucket(value_counts, F.sum("count"), 0), initial=0
    )
    bucket_window = Window.partitionBy("band")
    rank = F.lit(np.array(offsets))[bucket] + F.sum("count").over(
        bucket_window.orderBy(p_value)
    )
    scaled = value_counts.withColumn("scaled", p_value * total / rank)
    running_min = F.min("scaled").over(bucket_window.orderBy(p_value.desc()))
    adjusted = materialize(scaled.withColumn("q_value", running_min), "q-values")

    _, *bucket_mins = collect_by_bucket(adjusted, F.min("q_value"), 1.0)
    suffix_mins = np.minimum.accumulate([1.0, *reversed(bucket_mins)])[::-1]
    q_value = F.least("q_value", F.lit(suffix_mins)[bucket]).alias("q_value")
    joined = tests.join(adjusted.select("p_value", q_value), "p_value", "left")
    return joined.select(*tests.columns, "q_value")
