"""Resample a corpus to target domain weights, using soft domain assignments.

A document of ``t`` tokens sampled at rate ``r`` contributes an expected ``r * t * p`` tokens to a
domain for which its posterior is ``p``. The rates are fitted by accelerated projected gradient
descent on the squared distance between these totals and the targets.

A gradient step updates each rate by the document's posteriors times one small vector, so the rates
are never stored: each task replays the vectors of all previous steps and returns only sums.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.domains import DomainClassifier
from spokehouse.session import materialize


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` for a token budget of ``size`` times the corpus's token count.

    Sampling rates are capped at ``max_rate``. The fit stops once all totals are within
    ``tolerance`` times the budget of their targets, or a step moves them by under a tenth of that.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 2e-3
    max_steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class _DescentState:
    """The initial sampling rate of all documents, and each step's momentum and gradient factors."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, factors in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ factors, 0, self.max_rate),
                rates,
            )
        return rates


def assign_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, the fitted ``rate`` and ``copies`` to ``docs``.

    ``copies`` is the rate after unbiased stochastic rounding by a seeded hash of id and text, so
    duplicate rows get the same count. A domain without a weight has a target of 0. The weight of a
    domain unknown to the classifier is redistributed among the others; if all are unknown, every
    document gets the same rate. Infeasible targets are approximated as closely as possible.
    """
    if min(mixture.weights.values(), default=0) < 0 or mixture.size <= 0:
        raise ValueError("weights must not be negative, and the size must be positive")
    prediction = classifier.classify(F.col("text"))
    scores = materialize(
        docs.select(prediction.alias("scores")).select("scores.*"), "posteriors"
    )
    weights = np.array(
        [mixture.weights.get(domain, 0.0) for domain in classifier.domains]
    )
    state = _fit_rates(scores, weights, mixture)

    @F.arrow_udf("double")
    def compute_rates(scores: pa.Array) -> pa.Array:
        return pa.array(
            state.rates(_to_matrix(scores.field("posteriors"), len(weights)))
        )

    domains = F.lit(list(classifier.domains)).cast("array<string>")
    with_rates = docs.withColumn("posteriors", prediction).withColumns(
        {
            "n_tokens": F.col("posteriors.n_tokens"),
            "posteriors": F.map_from_arrays(domains, F.col("posteriors.posteriors")),
            "rate": compute_rates("posteriors"),
        }
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 11)
        / 2.0**53
    )
    return with_rates.withColumn("copies", F.ceil(F.col("rate") - uniform).cast("int"))


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Repeat each row ``copies`` times (see ``assign_sampling_rates``). No text is shuffled."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_rates = assign_sampling_rates(wrapped, classifier, mixture)
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _fit_rates(
    scores: DataFrame, weights: np.ndarray, mixture: Mixture
) -> _DescentState:
    state = _DescentState(float(min(mixture.size, mixture.max_rate)), mixture.max_rate)
    if not weights.any():
        return state
    totals = prev_totals = _expected_totals(scores, state, len(weights))
    available = totals / state.start
    budget = mixture.size * available.sum()
    targets = budget * weights / weights.sum()
    # Dividing each squared error by at least its domain's token count makes a step size of 1 safe.
    scale = np.maximum(np.maximum(available, targets), 1)
    steps_since_restart = 0
    while np.abs(totals - targets).max() > mixture.tolerance * budget:
        if len(state.steps) == mixture.max_steps:
            warnings.warn(
                "the mixing rates have not settled; raise max_steps", stacklevel=3
            )
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        factors = np.round(
            (totals + momentum * (totals - prev_totals) - targets) / scale, 9
        )
        state = replace(state, steps=(*state.steps, (momentum, factors)))
        totals, prev_totals = _expected_totals(scores, state, len(weights)), totals
        if np.abs(totals - prev_totals).max() <= mixture.tolerance * budget / 10:
            break
        loss, prev_loss = (
            np.sum((x - targets) ** 2 / scale) for x in (totals, prev_totals)
        )
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
    return state


def _expected_totals(
    scores: DataFrame, state: _DescentState, n_domains: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(n_domains)
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"], n_domains)
            tokens += (
                state.rates(posteriors) * batch["n_tokens"].to_numpy() @ posteriors
            )
        yield pa.record_batch({"domain": np.arange(n_domains), "tokens": tokens})

    partial_sums = scores.mapInArrow(sum_partition, "domain bigint, tokens double")
    sums = (
        F.sum(F.when(F.col("domain") == domain, F.col("tokens")))
        for domain in range(n_domains)
    )
    return np.array([total or 0.0 for total in partial_sums.agg(*sums).first()])


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)
