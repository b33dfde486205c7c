"""Word shingling and exact Jaccard similarity, computed within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import (
    NOT_WHITESPACE,
    RaggedArray,
    differs_from_previous,
    hash_ngrams,
    hash_words,
)

# Shingles that occur in more sets than this are counted by matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 16
_COLUMNS_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles span ``shingle_words`` words
    and are compared by 64-bit hash. A shorter text yields a single shingle of all its words.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def sets(self, texts: pa.Array) -> RaggedArray:
        word_hashes = hash_words(pc.ascii_lower(texts), NOT_WHITESPACE)
        return hash_ngrams(word_hashes, self.shingle_words, keep_short=True).distinct()

    def links(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return all index pairs of ``sets`` that meet the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        scaled_sizes = numerator * sets.lengths()
        excess = np.multiply(
            _intersection_sizes(sets), numerator + denominator, dtype=np.int64
        )
        excess -= scaled_sizes
        return np.nonzero(np.triu(excess >= scaled_sizes[:, None], 1))


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a matrix with the pairwise intersection sizes in its strict upper triangle."""
    order = np.argsort(sets.values, kind="stable")
    rows = sets.row_numbers()[order]
    shingle_ids = np.cumsum(differs_from_previous(sets.values[order]))
    doc_freq = np.bincount(shingle_ids)[shingle_ids]
    n_sets = len(sets.lengths())
    intersections = np.zeros((n_sets, n_sets), np.int32)

    left = np.flatnonzero((doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_THRESHOLD))
    padded_ids = np.append(shingle_ids, 0)
    offset = 1
    while len(left := left[padded_ids[left] == padded_ids[left + offset]]):
        np.add.at(
            intersections.ravel(),
            rows[left] * n_sets + rows[left + offset],
            np.int32(1),
        )
        offset += 1

    rows = rows[doc_freq > _RARE_SHINGLE_THRESHOLD]
    columns = np.cumsum(
        differs_from_previous(shingle_ids[doc_freq > _RARE_SHINGLE_THRESHOLD])
    )
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros((n_sets, _COLUMNS_PER_BATCH), np.float32)
        incidence[rows[batch], columns[batch] - batch_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
