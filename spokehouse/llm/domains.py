"""A classifier that gives each text a probability of belonging to each domain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    ALPHANUMERIC,
    PUNCTUATION,
    RaggedArray,
    differs_from_previous,
    hash_words,
    lengths_to_offsets,
    text_slices,
)
from spokehouse.session import materialize

_HASH_SLOTS = 1 << 16
_PENALTY = 3e-5
_TRAINING_STEPS = 400
# Minimum document frequency and maximum p-value for a token to be selected as a domain's feature.
_MIN_SUPPORT = 3
_SIGNIFICANCE = 0.01
_SPARSITY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on token presence. ``vocabulary`` holds the sorted token hashes."""

    domains: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def classify(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` and ``posteriors``, in the order of ``domains``.

        Tokens are runs of letters and digits, and runs of punctuation.
        """

        def classify_chunk(texts: pa.Array) -> pa.Array:
            n_tokens, features = _token_presence(texts, self.vocabulary)
            posteriors = _softmax(
                np.add.reduceat(self.weights[features.values], features.offsets[:-1])
            )
            offsets = pa.array(
                np.arange(len(texts) + 1) * len(self.domains), pa.int32()
            )
            lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
            return pa.StructArray.from_arrays(
                [n_tokens, lists], ["n_tokens", "posteriors"]
            )

        @F.arrow_udf("n_tokens bigint, posteriors array<double>")
        def classify_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [classify_chunk(texts[rows]) for rows in text_slices(texts)]
            )

        return classify_batch(text)


def fit_domain_classifier(
    labelled: DataFrame, max_labelled: int = 5000
) -> DomainClassifier:
    """Train on at most ``max_labelled`` rows of ``(doc_id, text, domain)``, sampled by hash.

    The sample is uniform, so it preserves the class priors. Rows with a null domain are skipped;
    if no rows remain, the classifier has no domains. Every token that is significantly
    over-represented in a domain becomes a feature, with no cap on the vocabulary size.
    """
    labelled = labelled.where(F.col("domain").isNotNull()).select(
        "doc_id", "text", "domain"
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled.count(), 1)))
    sample = labelled.where(sample_key < max_labelled).orderBy(
        sample_key, F.xxhash64("text", "domain")
    )
    sample = materialize(sample.limit(max_labelled).hint("rebalance"), "labelled")
    domain_sizes = dict(sample.groupBy("domain").count().collect())
    domains = tuple(sorted(domain_sizes))
    if not domains:
        return DomainClassifier((), np.zeros(0, np.uint64), np.zeros((1, 0)))
    vocabulary, feature_mask = _select_significant_tokens(sample, domain_sizes)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = (
            _token_presence(texts[rows], vocabulary)[1].rows()
            for rows in text_slices(texts)
        )
        return pa.array(
            [row.tobytes() for chunk in chunks for row in chunk], pa.binary()
        )

    rows = sorted(sample.select(extract_features("text"), "domain").collect())
    token_ids = [np.frombuffer(row[0], np.int32) for row in rows]
    features = RaggedArray(
        np.concatenate(token_ids), lengths_to_offsets([len(ids) for ids in token_ids])
    )
    labels = np.eye(len(domains))[[domains.index(row[1]) for row in rows]]
    weights = _fit_softmax(features, feature_mask, labels)
    # Prune tokens with all-zero weights: they affect no posterior, so they need no lookup.
    nonzero = weights[:-1].any(axis=1)
    return DomainClassifier(
        domains, vocabulary[nonzero], weights[np.append(nonzero, True)]
    )


def _hash_tokens(texts: pa.Array) -> list[RaggedArray]:
    return [
        hash_words(pc.ascii_lower(texts), ALPHANUMERIC),
        hash_words(texts, PUNCTUATION),
    ]


def _token_presence(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return each text's token count and distinct ``vocabulary`` indices, plus a bias index."""
    n_tokens = np.zeros(len(texts), np.int64)
    n_features = len(vocabulary) + 1
    bounds = np.arange(len(texts) + 1) * n_features
    flat_indices = [bounds[1:] - 1]
    occupied = np.zeros(_HASH_SLOTS, bool)
    occupied[vocabulary.astype(np.uint16)] = True
    for tokens in _hash_tokens(texts):
        n_tokens += tokens.lengths()
        candidates = tokens.where(occupied[tokens.values.astype(np.uint16)])
        column = np.searchsorted(vocabulary, candidates.values, "right") - 1
        in_vocab = vocabulary[column] == candidates.values
        flat_indices.append(
            candidates.row_numbers()[in_vocab] * n_features + column[in_vocab]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[differs_from_previous(flat_indices)]
    return n_tokens, RaggedArray(
        (flat_indices % n_features).astype(np.int32),
        np.searchsorted(flat_indices, bounds),
    )


def _select_significant_tokens(
    sample: DataFrame, domain_sizes: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significantly over-represented tokens and a mask of tokens by sorted domains."""

    @F.arrow_udf("array<bigint>")
    def distinct_tokens(texts: pa.Array) -> pa.Array:
        chunks = (
            [hashes.rows() for hashes in _hash_tokens(texts[rows])]
            for rows in text_slices(texts)
        )
        merged = (
            np.union1d(*pair).view(np.int64) for chunk in chunks for pair in zip(*chunk)
        )
        return pa.array(list(merged), pa.list_(pa.int64()))

    tokens = sample.select("domain", F.explode(distinct_tokens("text")).alias("token"))
    counts = tokens.groupBy("token", "domain").count()
    counts = counts.withColumn(
        "holders", F.sum("count").over(Window.partitionBy("token"))
    )
    frequent = counts.where(F.col("count") >= _MIN_SUPPORT).toArrow()
    selected = []
    for domain, size in sorted(domain_sizes.items()):
        stats = frequent.filter(pc.field("domain") == domain)
        token, count, doc_freqs = (
            stats[name].to_numpy() for name in ("token", "count", "holders")
        )
        p_values = _fisher_p_values(count, doc_freqs, size, sum(domain_sizes.values()))
        selected.append(token[p_values <= _SIGNIFICANCE].astype(np.uint64))
    vocabulary = np.unique(np.concatenate(selected))
    return vocabulary, np.column_stack(
        [np.isin(vocabulary, hashes) for hashes in selected]
    )


def _fisher_p_values(
    counts: np.ndarray, doc_freqs: np.ndarray, domain_size: int, n_docs: int
) -> np.ndarray:
    """Run a one-sided Fisher's exact test of in-domain ``counts`` against overall ``doc_freqs``."""
    log_factorial = np.append(0, np.cumsum(np.log(np.arange(1, n_docs + 1))))

    def log_binomial(n: int, k: int | np.ndarray) -> np.ndarray:
        return log_factorial[n] - log_factorial[k] - log_factorial[n - k]

    p_values = np.ones(len(counts))
    for freq in np.unique(doc_freqs):
        outcomes = np.arange(
            min(freq, domain_size), max(freq - (n_docs - domain_size), 0) - 1, -1
        )
        log_combs = log_binomial(domain_size, outcomes) + log_binomial(
            n_docs - domain_size, freq - outcomes
        )
        tail_probs = np.cumsum(np.exp(log_combs - log_binomial(n_docs, freq)))
        mask = doc_freqs == freq
        p_values[mask] = tail_probs[outcomes[0] - counts[mask]]
    return p_values


def _fit_softmax(
    features: RaggedArray, feature_mask: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimise the regularised cross-entropy with full-batch Adam.

    Token weights are non-negative and limited to the domains set in ``feature_mask``. The L1
    penalty grows with a domain's feature count; otherwise many weak features (the words of a
    language) would outweigh a single strong one (an insult).
    """
    trainable = np.vstack([feature_mask, np.ones(labels.shape[1], bool)])
    token, domain = np.nonzero(trainable)
    is_bias = token == len(feature_mask)
    l1_penalty = np.where(
        is_bias, 0, _SPARSITY * np.sqrt(feature_mask.sum(axis=0))[domain]
    )
    lower_bound = np.where(is_bias, -np.inf, 0)
    # Each (feature entry, domain) pair adds one weight to one cell of the text-by-domain logits.
    entry_idx, domain_idx = np.nonzero(trainable[features.values])
    weight_idx = (np.cumsum(trainable) - 1).reshape(trainable.shape)[
        features.values[entry_idx], domain_idx
    ]
    logit_idx = features.row_numbers()[entry_idx] * labels.shape[1] + domain_idx

    weights, moment1, moment2 = np.zeros((3, len(token)))
    for step in range(1, _TRAINING_STEPS + 1):
        logits = np.bincount(logit_idx, weights[weight_idx]).reshape(labels.shape)
        errors = (_softmax(logits) - labels).ravel()
        gradient = (
            np.bincount(weight_idx, errors[logit_idx]) / len(labels)
            + _PENALTY * weights
            + l1_penalty
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        lr = (
            0.2
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights = np.maximum(
            weights - lr * moment1 / (np.sqrt(moment2) + 1e-8), lower_bound
        )
    weight_matrix = np.zeros(trainable.shape)
    weight_matrix[trainable] = weights
    return weight_matrix


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(
        np.maximum(logits - logits.max(axis=1, keepdims=True, initial=-np.inf), -40)
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
