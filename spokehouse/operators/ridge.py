"""Fit one ridge regression per group.

Spark ML fits one model at a time. With a model for every network, it is cheaper to reduce each
group to its covariances in one aggregation and solve the small systems with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    examples: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Minimise each group's squared error plus ``penalty`` times its squared coefficients.

    Examples with nulls are dropped, features are unscaled, and the intercept is not penalised.
    Returns the ``examples`` count, ``intercept``, one ``<feature>_coef`` per feature, and ``rmse``.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive, or constant features have no solution"
        )
    variables = [*features, target]
    target_idx = len(features)
    count = F.count("*")

    def regularized_scatter(row: int, column: int) -> Column:
        total = F.covar_pop(variables[row], variables[column]) * count
        return total + penalty if row == column != target_idx else total

    upper_triangle = combinations_with_replacement(range(target_idx + 1), 2)
    system = (
        examples.dropna(subset=variables)
        .groupBy(*group_cols)
        .agg(
            count.alias("examples"),
            *(
                F.avg(name).alias(f"_mean{index}")
                for index, name in enumerate(variables)
            ),
            *(
                regularized_scatter(row, column).alias(f"_s{row}_{column}")
                for row, column in upper_triangle
            ),
        )
    )

    def entry(row: int, column: int) -> Column:
        return F.col(f"_s{row}_{column}")

    # Gaussian elimination. The matrix is positive definite, so no pivoting is needed, and
    # the target's diagonal entry ends up holding the minimised objective.
    for pivot in range(target_idx):
        reduced = {
            f"_s{i}_{j}": entry(i, j)
            - entry(pivot, i) * entry(pivot, j) / entry(pivot, pivot)
            for i, j in combinations_with_replacement(
                range(pivot + 1, target_idx + 1), 2
            )
        }
        system = system.withColumns(reduced)
    coefficients = [F.col(f"{name}_coef") for name in features]
    for row in reversed(range(target_idx)):
        known_terms = sum(
            entry(row, column) * coefficients[column]
            for column in range(row + 1, target_idx)
        )
        solution = (entry(row, target_idx) - known_terms) / entry(row, row)
        system = system.withColumn(f"{features[row]}_coef", solution)

    mean_contribution = sum(
        coef * F.col(f"_mean{index}") for index, coef in enumerate(coefficients)
    )
    squared_error = entry(target_idx, target_idx) - penalty * sum(
        coef**2 for coef in coefficients
    )
    return system.select(
        *group_cols,
        "examples",
        (F.col(f"_mean{target_idx}") - mean_contribution).alias("intercept"),
        *coefficients,
        F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.col("examples")).alias("rmse"),
    )
