"""Secret detection using regex patterns, plus a neural classifier for the secrets they miss."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import lengths_to_offsets, text_slices
from spokehouse.llm.char_cnn import (
    CONTEXT,
    Weights,
    encode,
    predict_logits,
    sigmoid,
    train,
)
from spokehouse.llm.columns import text_or_empty

LEARNED_KIND = "learned"
_CONFIDENCE = 0.95


class _Pattern(NamedTuple):
    """A detection regex whose value (the last capture group) must be at least ``min_length`` long."""

    kind: str
    regex: str
    min_length: int
    skips_plain_words: bool = False


class _Span(NamedTuple):
    """A span to report, with the offsets of the ``value`` inside it that the model scores."""

    kind: str
    start: int
    end: int
    value: tuple[int, int]


# Patterns whose full matches are always reported.
_BASE_PATTERNS = (
    _Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    _Pattern("access", r"(AKIA[A-Z0-9]+)", 20),
    _Pattern("hex", r"([0-9a-f]{24,})", 24),
)
# Candidates for the model to classify: passwords in URLs, assigned values, and long tokens.
_CANDIDATE_PATTERNS = (
    _Pattern(LEARNED_KIND, r"://[^\s:/@]+:([^\s/@]+)@", 4),
    _Pattern(LEARNED_KIND, r"""\w["']?\x20?[:=]\x20?["']?([^\s"',;/][^\s"',;]*)""", 8),
    _Pattern(LEARNED_KIND, r"([A-Za-z0-9+/_-]{16,}=?=?)", 16, skips_plain_words=True),
)
_PLAIN_WORD = re.compile(r"[A-Z]*[a-z]*")


@dataclass(frozen=True)
class SecretModel:
    """Classifier weights, Platt scaling coefficients and the probability threshold for a finding."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[np.ndarray]) -> np.ndarray:
        return sigmoid(
            self.slope * predict_logits(self.weights, candidates) + self.intercept
        )


def fit_secret_model(
    findings: DataFrame, min_recall: float = 0.97, max_findings: int = 20_000
) -> SecretModel:
    """Train on reviewed findings: ``before``, ``candidate``, ``after`` and ``is_secret``.

    Uses at most ``max_findings`` distinct rows, sampled by hash. A third of the candidates
    is held out to calibrate the probabilities and set the threshold: 0.5, or lower if needed
    to reach a recall of ``min_recall`` with 95% confidence.

    Rows with a null candidate or label are skipped, and null context is treated as empty. Raises
    ``ValueError`` unless both splits contain positive and negative examples.
    """
    before = F.right(F.coalesce("before", F.lit("")), F.lit(CONTEXT))
    after = F.left(F.coalesce("after", F.lit("")), F.lit(CONTEXT))
    is_held_out = F.pmod(F.xxhash64("candidate"), F.lit(3)) == 0
    examples_df = findings.select(before, "candidate", after, "is_secret", is_held_out)
    examples_df = examples_df.toDF(
        "before", "candidate", "after", "is_secret", "held_out"
    ).dropna()
    rows = (
        examples_df.distinct()
        .orderBy(F.xxhash64(*examples_df.columns))
        .limit(max_findings)
        .collect()
    )

    def encode_split(held_out: bool) -> tuple[list[np.ndarray], np.ndarray]:
        split_rows = [row for row in rows if row.held_out == held_out]
        labels = np.array([row.is_secret for row in split_rows], bool)
        if labels.all() or not labels.any():
            raise ValueError(
                "too few findings: both secrets and harmless strings are needed"
            )
        return [
            encode(prefix + value + suffix, len(prefix), len(prefix + value))
            for prefix, value, suffix, *_ in split_rows
        ], labels

    weights = train(*encode_split(held_out=False))
    candidates, labels = encode_split(held_out=True)
    logits = predict_logits(weights, candidates)
    slope, intercept = _platt_scaling(logits, labels)
    max_threshold = recall_threshold(
        sigmoid(slope * logits[labels] + intercept), min_recall
    )
    return SecretModel(weights, slope, intercept, min(0.5, max_threshold))


def recall_threshold(scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold that achieves ``min_recall`` with 95% confidence.

    Picks one of the positive-class ``scores``, or the lowest if there are too few for that confidence.
    """
    n, k = len(scores), np.arange(len(scores))
    log_binom_coeffs = np.append(0, np.cumsum(np.log((n - k) / (k + 1))))[:-1]
    pmf = np.exp(
        log_binom_coeffs + k * np.log1p(-min_recall) + (n - k) * np.log(min_recall)
    )
    max_false_negatives = (
        int(np.searchsorted(np.cumsum(pmf), 1 - _CONFIDENCE, "right")) - 1
    )
    return float(np.sort(scores)[max(max_false_negatives, 0)])


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start``, ``end`` and ``probability``.

    Offsets are in code points, and the end is exclusive. Three kinds are always reported, using
    leftmost non-overlapping matches per kind: ``assign`` (a password, secret, token or API key
    assigned a value of 6 or more characters, from the name to the end of the value), ``access``
    (a cloud access key ID) and ``hex`` (24 or more lowercase hex digits). The model scores their
    values and all other candidates; candidates that reach its threshold are added as ``learned``.
    Spans are ordered by start, then by kind.

    Null text has no secrets. Does not trigger a shuffle.
    """
    patterns = _BASE_PATTERNS + _CANDIDATE_PATTERNS

    def scan_batch(texts: pa.Array) -> pa.Array:
        match_masks = [
            pc.match_substring_regex(texts, p.regex).to_pylist() for p in patterns
        ]
        spans, encoded = [], []
        for row, (text, *match_flags) in enumerate(
            zip(texts.to_pylist(), *match_masks)
        ):
            row_spans = _find_spans(
                text,
                [
                    pattern
                    for pattern, has_match in zip(patterns, match_flags)
                    if has_match
                ],
            )
            spans += [(row, span.kind, span.start, span.end) for span in row_spans]
            encoded += [encode(text, *span.value) for span in row_spans]
        counts = np.zeros(len(texts), np.int64)
        findings = []
        for (row, kind, start, end), probability in zip(
            spans, model.probabilities(encoded)
        ):
            if kind != LEARNED_KIND or probability >= model.threshold:
                counts[row] += 1
                findings.append((kind, start, end, probability))
        fields = {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "probability": "double",
        }
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(findings, pa.struct(fields)))

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
    )
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_batch(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return docs.withColumn("secrets", find_secrets(text_or_empty()))


def summarize_secrets(scanned_df: DataFrame) -> DataFrame:
    """Return counts and offsets of each document's ``secrets`` without exposing their values."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
    return scanned_df.select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in _BASE_PATTERNS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(LEARNED_KIND).alias("n_learned"),
    )


def _find_spans(text: str, patterns: Sequence[_Pattern]) -> list[_Span]:
    """Return all base spans, plus candidates that are neither plain words nor already covered."""
    spans, covered = [], np.zeros(len(text), bool)
    for kind, regex, min_length, skips_plain_words in patterns:
        for match in re.finditer(regex, text, re.ASCII):
            start, end = value_span = match.span(match.lastindex)
            if end - start < min_length:
                continue
            if skips_plain_words and _PLAIN_WORD.fullmatch(text, start, end):
                continue
            if kind != LEARNED_KIND:
                start, end = match.span()
            elif covered[start:end].all():
                continue
            covered[start:end] = True
            spans.append(_Span(kind, start, end, value_span))
    return sorted(spans, key=lambda span: span.start)


def _platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to the logits, using the smoothed targets of Platt (1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coeffs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coeffs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coeffs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coeffs[0]), float(coeffs[1])
