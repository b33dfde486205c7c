"""Running Karp-Rabin greedy string tiling (Wise, 1993) of two sequences of word hashes."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import ODD_MULTIPLIER, expand_counts, lengths_to_offsets


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _Sequence:
    """A word sequence with a mask of tiled words and prefix sums for hashing any window."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.tiled = np.zeros(len(words), bool)
        inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
        self._unshift = np.cumprod(np.full(len(words), inverse))
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), ODD_MULTIPLIER)), out=self._sums[1:]
        )

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of windows with no tiled words."""
        tiled_counts = lengths_to_offsets(self.tiled)
        starts = np.flatnonzero(tiled_counts[length:] == tiled_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        # Earlier tiles are at least as long as the window, so any overlap must cover an endpoint.
        return not (self.tiled[start] or self.tiled[start + length - 1])


def greedy_tiles(
    patterns: Iterable[np.ndarray], text: np.ndarray, min_length: int
) -> list[list[Tile]]:
    """Tile each pattern against ``text`` by repeatedly marking the longest match of untiled words.

    Matches have at least ``min_length`` words. Ties go to the earliest position in the pattern,
    then in the text. The text is indexed once, so the cost per pattern depends only on the
    segments it can match.
    """
    _, hashes = _Sequence(text).free_windows(min_length)
    starts = np.argsort(hashes)
    hashes, tilings = hashes[starts], []
    for pattern in map(_Sequence, patterns):
        seeds = np.unique(pattern.free_windows(min_length)[1])
        low, high = (np.searchsorted(hashes, seeds, side) for side in ("left", "right"))
        seed_idx, offset = expand_counts(high - low)
        positions, excerpt = _extract_windows(
            text, starts[low[seed_idx] + offset], min_length
        )
        tiles = _tile_pattern(pattern, excerpt, min_length)
        tilings.append(
            [
                tile._replace(text_start=int(positions[tile.text_start]))
                for tile in tiles
            ]
        )
    return tilings


def _tile_pattern(pattern: _Sequence, text: _Sequence, min_length: int) -> list[Tile]:
    """Tile one pattern, using binary search on the match length.

    Matching pairs are never enumerated, so periodic text adds no extra cost.
    """
    sequences = (pattern, text)
    tiles = []
    max_length = min(len(pattern.words), len(text.words))
    while max_length >= min_length and _has_common_window(*sequences, min_length):
        length = min_length
        while length < max_length:
            middle = (length + max_length + 1) // 2
            if _has_common_window(*sequences, middle):
                length = middle
            else:
                max_length = middle - 1
        tiles += _mark_matches(*sequences, length)
        max_length -= 1
    return tiles


def _extract_windows(
    text: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, _Sequence]:
    """Return the text positions and words covered by the windows at ``starts``.

    The word after each segment is kept as a separator, so matches cannot span segments.
    """
    covered_positions = np.unique(starts[:, None] + np.arange(length))
    positions = np.union1d(covered_positions, covered_positions[:-1] + 1)
    excerpt = _Sequence(text[positions])
    excerpt.tiled = ~np.isin(positions, covered_positions)
    return positions, excerpt


def _has_common_window(pattern: _Sequence, text: _Sequence, length: int) -> bool:
    return bool(
        np.isin(text.free_windows(length)[1], pattern.free_windows(length)[1]).any()
    )


def _mark_matches(pattern: _Sequence, text: _Sequence, length: int) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = np.isin(text_hashes, pattern_hashes)
    starts_by_hash = defaultdict(deque)
    tiles = []
    for start, key in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        starts_by_hash[key].append(start)
    for start, key in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        candidates = starts_by_hash[key]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        if not pattern.is_free(start, length):
            continue
        pattern_words = pattern.words[start : start + length]
        for text_start in candidates:
            text_words = text.words[text_start : text_start + length]
            if text.is_free(text_start, length) and np.array_equal(
                pattern_words, text_words
            ):
                pattern.tiled[start : start + length] = text.tiled[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
