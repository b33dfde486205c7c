"""Logistic regression trained with Spark ML and scored as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1e-3,
) -> Column:
    """Fit the boolean ``label_col`` and return its probability as an expression over ``feature_cols``.

    All examples are used without resampling. They are scanned more than once, so materialize them
    first. Unless both classes are present, fitting is skipped and the smoothed base rate is returned.
    """
    count, positives = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))

    feature_vector = array_to_vector(F.array(*feature_cols)).alias("features")
    training = examples.select(
        feature_vector, F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(training)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
