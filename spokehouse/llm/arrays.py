"""Batches of text as NumPy arrays, so that tasks never loop over words or bytes in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokehouse.llm.columns import WHITESPACE

# For each byte value, whether it can be part of a word.
NOT_WHITESPACE = bytes(chr(value) not in WHITESPACE for value in range(256))
ALPHANUMERIC = bytes(value > 127 or chr(value).isalnum() for value in range(256))
PUNCTUATION = bytes(
    NOT_WHITESPACE[value] and not ALPHANUMERIC[value] for value in range(256)
)

CHUNK_BYTES = 1 << 19
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> list[np.ndarray]:
        return [self.values[a:b] for a, b in zip(self.offsets[:-1], self.offsets[1:])]

    def where(self, keep: np.ndarray) -> RaggedArray:
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def distinct(self) -> RaggedArray:
        """Each row as a sorted set."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        first = differs_from_previous(ordered.values)
        first[self.offsets[:-1][self.lengths() > 0]] = True
        return ordered.where(first)

    def to_arrow(self) -> pa.ListArray:
        """The rows as ``array<bigint>``."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(offsets, self.values.astype(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Marks the first element of each run that is equal in all ``columns``."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold a single heavier element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of about ``limit`` bytes, which bound the working memory of a task."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to consecutive rows with about ``chunk_bytes`` of ``text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                function(batch[part])
                for part in text_slices(batch["text"], chunk_bytes)
            )

    return rows.mapInArrow(task, schema)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each text; a null has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(data, offsets - offsets[0])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Element ``i`` is ``data[i:i + 8]`` as a little-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_bounds(texts: RaggedArray, alphabet: bytes) -> tuple[RaggedArray, np.ndarray]:
    """Where the maximal runs of ``alphabet`` start, by text, and where they end."""
    inside = np.frombuffer(
        b"\0" + texts.values.tobytes().translate(alphabet) + b"\0", bool
    )
    before, after = inside[:-1], inside[1:]
    edge = before != after
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge & after)
    ends = np.flatnonzero(edge & before)
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_words(texts: pa.Array, alphabet: bytes) -> RaggedArray:
    """A 64-bit hash of every word of each text. Words are maximal runs of ``alphabet``."""
    data = to_utf8_bytes(texts)
    starts, ends = word_bounds(data, alphabet)
    pieces = (ends - starts.values + 7) // 8
    word, nth = expand_counts(pieces)
    at = starts.values[word] + 8 * nth
    remaining = ends[word] - at
    piece = sliding_uint64(data.values)[at] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    piece = mix64(mix64(piece) + remaining.astype(np.uint64))
    return RaggedArray(
        np.add.reduceat(piece, lengths_to_offsets(pieces)[:-1]), starts.offsets
    )


def hash_ngrams(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """A hash of every ``width`` consecutive words.

    With ``keep_short``, a row of fewer words has one hash, of all of them, unless it is empty.
    """
    lengths = words.lengths()
    spaced = np.zeros(len(words.values) + (len(lengths) + 1) * width, np.uint64)
    spaced[np.arange(len(words.values)) + words.row_numbers() * width] = words.values
    rolled = np.zeros(len(spaced) - width, np.uint64)
    for shift in range(width):
        rolled = rolled * ODD_MULTIPLIER + spaced[shift : shift + len(rolled)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, int(keep_short)))
    row, nth = expand_counts(counts)
    return RaggedArray(
        mix64(rolled[words.offsets[row] + row * width + nth]),
        lengths_to_offsets(counts),
    )


def label_connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the edges ``(a, b)`` connect it to."""
    lowest = np.arange(count)
    while len(a):
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := lowest[lowest], lowest):
            lowest = jumped
        apart = lowest[a] != lowest[b]
        a, b = lowest[a[apart]], lowest[b[apart]]
    return lowest
