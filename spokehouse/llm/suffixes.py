"""NumPy suffix array routines used within each substring deduplication task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    differs_from_previous,
    sliding_uint64,
    expand_counts,
    mix64,
)

_MAX_ANCHOR_BYTES = 24
_WINDOWS_PER_BATCH = 1 << 15


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows sharing an ``anchor``, at ``start`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def max_run_length(window: int) -> int:
    """Return the number of possible anchor positions within a window."""
    return window - min(_MAX_ANCHOR_BYTES, (window + 1) // 2) + 1


def anchored_runs(texts: RaggedArray, window: int) -> Runs:
    """Group all windows of ``window`` bytes into runs by their anchor.

    A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et
    al., 2004). Identical windows always share an anchor, and adjacent windows usually do.
    """
    max_run = max_run_length(window)
    num_windows = max(len(texts.values) - window + 1, 0)
    is_text_start = np.zeros(len(texts.values) + 1, bool)
    is_text_start[texts.offsets] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    previous_hash = None
    for offset in range(0, num_windows, _WINDOWS_PER_BATCH):
        min_hashes = _sliding_min_hashes(
            texts.values[offset : offset + _WINDOWS_PER_BATCH + window - 1], window
        )
        anchor_changed = differs_from_previous(min_hashes)
        anchor_changed[0], previous_hash = (
            min_hashes[0] != previous_hash,
            min_hashes[-1],
        )
        run_starts = np.flatnonzero(
            anchor_changed | is_text_start[offset : offset + len(min_hashes)]
        )
        starts.append(run_starts + offset)
        anchors.append(min_hashes[run_starts])

    start = np.concatenate(starts)
    anchor = mix64(np.concatenate(anchors))
    row = np.searchsorted(texts.offsets, start, "right") - 1
    stop = np.minimum(
        np.append(start, num_windows)[1:], texts.offsets[row + 1] - window + 1
    )
    # Split long runs, since periodic text can keep the same anchor indefinitely.
    run, split_idx = expand_counts(np.maximum(-((start - stop) // max_run), 0))
    row = row[run]
    start = start[run] + split_idx * max_run
    return Runs(
        row,
        start - texts.offsets[row],
        np.minimum(stop[run] - start, max_run),
        anchor[run],
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes at ``starts`` by their first ``depth`` bytes; return the order and LCPs."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    position: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest match length at a smaller position; 0 if below ``min_length``.

    Both input arrays and the result are in suffix order. The best match is with the previous or
    the next suffix whose position is smaller (Crochemore and Ilie, 2008).
    """
    previous_match = _match_previous_smaller(position, lcp, min_length)
    next_match = _match_previous_smaller(
        position[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(previous_match, next_match)


def merge_ranges(
    group_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each group. All values must be below 2**31."""
    low = np.sort(group_id << 32 | start)
    high = np.sort(group_id << 32 | end)
    is_boundary = np.ones(len(low) + 1, bool)
    is_boundary[1:-1] = low[1:] > high[:-1]
    low = low[is_boundary[:-1]]
    high = high[is_boundary[1:]]
    return low >> 32, low & 0xFFFFFFFF, high & 0xFFFFFFFF


def _sliding_min_hashes(data: np.ndarray, window: int) -> np.ndarray:
    max_run = max_run_length(window)
    width = window - max_run + 1
    words = sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift, factor in zip(range(0, width, 8), mix64(np.arange(1, width + 1)) | 1):
        hashes += (
            words[shift : shift + len(hashes)] & LOW_BYTE_MASKS[min(width - shift, 8)]
        ) * factor
    covered = 1
    while step := min(covered, max_run - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _match_previous_smaller(
    position: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the minimum LCP back to the previous smaller position, using pointer jumping."""
    pointer = np.arange(len(position)) - 1
    match_length = lcp.copy()
    active = np.flatnonzero(match_length >= min_length)
    while len(active := active[position[pointer[active]] >= position[active]]):
        skipped = pointer[active]
        match_length[active] = np.minimum(match_length[active], match_length[skipped])
        pointer[active] = pointer[skipped]
        active = active[match_length[active] >= min_length]
    return np.where(match_length >= min_length, match_length, 0)
