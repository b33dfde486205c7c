"""Detect license statements by conditional compression.

A block of text that contains a template compresses far better with that template as the
compression dictionary. The templates with the largest savings are aligned with the block word by
word, and the differences determine whether the license is confirmed. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spokehouse.llm.columns import text_or_empty
from spokehouse.llm.license_texts import (
    CUE_PATTERN,
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
)

_WORD = re.compile(r"[^\W_]+")
# Padding: the head makes every block compressible, and Zstandard does not match in the tail.
_HEAD, _TAIL = b"\xff" * 128, bytes(range(1, 10))
_WINNERS = 3
# A candidate template must save more than this fraction of what it saves on an exact match.
_LEAST_SAVING = 0.25
# Maximum edit distance for a match, as a fraction of the template's word count.
_MOST_EDITS = 0.25
# Number of words before a statement to check for a negation.
_NEGATION_REACH = 2
_REMEMBERED_BLOCKS = 2048
_FINDINGS = """array<struct<
    license: string, start: bigint, end: bigint, confirmed: boolean, saved_bytes: int,
    missing: array<string>, added: array<string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Add ``license_findings`` and the sorted, confirmed ``licenses`` to ``docs``.

    ``templates`` are (license, template text) pairs. Candidate blocks are the words around each
    match of the regex ``cues``, which must match every template. Case, punctuation and line
    breaks are ignored.

    A finding has its range in code points, the bytes that its template saved, and the words that
    are ``missing`` from or ``added`` to the template. It is not ``confirmed`` if one of those is
    a number, a negation or another of the ``DECISIVE_WORDS``. A null text has no findings.
    """
    for _, template_text in templates:
        if not re.search(cues, template_text):
            raise ValueError(f"no cue matches the template {template_text!r}")
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS))

    @F.arrow_udf(_FINDINGS)
    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(templates, cues)
        cue_mask = pc.match_substring_regex(texts, cues).to_pylist()
        findings = [
            scanner.scan(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return pa.array(findings, findings_type)

    confirmed = F.filter("license_findings", lambda finding: finding["confirmed"])
    scanned = docs.withColumn("license_findings", scan_batch(text_or_empty()))
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["license"]))
    )


class Alignment(NamedTuple):
    start: int
    end: int
    edits: int
    missing: list[str]
    added: list[str]


def align(template: Sequence[str], block: Sequence[str]) -> Alignment:
    """Find the span of ``block`` with the smallest word-level edit distance to ``template``."""
    words = np.array(block, object)
    offsets = np.arange(len(block) + 1)
    cost = np.zeros((len(template) + 1, len(block) + 1), np.int64)
    for i, word in enumerate(template, 1):
        row = np.append(
            i, np.minimum(cost[i - 1, :-1] + (words != word), cost[i - 1, 1:] + 1)
        )
        cost[i] = np.minimum.accumulate(row - offsets) + offsets

    end = int(cost[-1].argmin())
    i, j, missing, added = len(template), end, [], []
    while i:
        if j and template[i - 1] == block[j - 1] and cost[i, j] == cost[i - 1, j - 1]:
            i, j = i - 1, j - 1
            continue
        is_deletion = cost[i, j] == cost[i - 1, j] + 1
        is_insertion = not is_deletion and cost[i, j] == cost[i, j - 1] + 1
        if not is_insertion:
            missing.append(template[i := i - 1])
        if not is_deletion:
            added.append(block[j := j - 1])
    return Alignment(j, end, int(cost[-1, end]), missing[::-1], added[::-1])


class _Match(NamedTuple):
    """A template match, ordered by ``confirmed`` and then ``evidence``. Higher is better."""

    confirmed: bool
    evidence: int
    license: str
    saved_bytes: int
    alignment: Alignment


class _Template:
    def __init__(self, name: str, text: str):
        self.license = name
        self.words = [word.lower() for word in _WORD.findall(text)]
        self.reach = int(len(self.words) * (1 + _MOST_EDITS))
        hashes = _encode(self.words)
        self.compressor = _build_compressor(hashes.tobytes())
        self.own_saving = _compressed_size(
            _build_compressor(), hashes
        ) - _compressed_size(self.compressor, hashes)

    def block_around(self, cue_idx: int) -> tuple[int, int]:
        """Return the word range that bounds any match containing the word at ``cue_idx``."""
        return max(cue_idx - self.reach, 0), cue_idx + self.reach + 1

    def match(
        self, words: Sequence[str], cue_idx: int, saved_bytes: int
    ) -> _Match | None:
        low, high = self.block_around(cue_idx)
        start, end, edits, missing, added = align(self.words, words[low:high])
        start, end = low + start, low + end
        if edits > _MOST_EDITS * len(self.words) or not start <= cue_idx < end:
            return None
        preceding = words[max(start - _NEGATION_REACH, 0) : start]
        added = [word for word in preceding if word in NEGATIONS] + added
        has_conflict = any(
            word in DECISIVE_WORDS or word.isdigit() for word in missing + added
        )
        alignment = Alignment(start, end, edits, missing, added)
        return _Match(
            not has_conflict,
            len(self.words) - 2 * edits,
            self.license,
            saved_bytes,
            alignment,
        )


class _Scanner:
    """Matches texts against templates. Results are cached per block, as licenses recur verbatim."""

    def __init__(self, templates: Sequence[tuple[str, str]], cues: str):
        self._cues = re.compile(cues)
        self._baseline = _build_compressor()
        self._templates = [_Template(*template) for template in templates]
        self._reach = (
            max((t.reach for t in self._templates), default=0) + _NEGATION_REACH
        )
        self._judge = lru_cache(_REMEMBERED_BLOCKS)(self._best_match)

    def scan(self, text: str) -> list[tuple]:
        """Return the findings in text order. Matched words are masked to prevent rematching."""
        spans = [word.span() for word in _WORD.finditer(text)]
        words = [text[start:end].lower() for start, end in spans]
        cue_offsets = [cue.start() for cue in self._cues.finditer(text)]
        findings, end = [], 0
        for cue_idx in np.searchsorted(
            [span[1] for span in spans], cue_offsets, "right"
        ).tolist():
            low = max(cue_idx - self._reach, 0)
            block = tuple(words[low : cue_idx + self._reach + 1])
            if cue_idx >= end and (best := self._judge(block, cue_idx - low)):
                start, end = low + best.alignment.start, low + best.alignment.end
                words[start:end] = ["_"] * (end - start)
                differences = best.alignment.missing, best.alignment.added
                details = best.confirmed, best.saved_bytes, *differences
                findings.append(
                    (best.license, spans[start][0], spans[end - 1][1], *details)
                )
        return findings

    def _best_match(self, words: Sequence[str], cue_idx: int) -> _Match | None:
        hashes = _encode(words)
        candidates = []
        baseline_sizes = {}
        for template in self._templates:
            low, high = bounds = template.block_around(cue_idx)
            if bounds not in baseline_sizes:
                baseline_sizes[bounds] = _compressed_size(
                    self._baseline, hashes[low:high]
                )
            saved = baseline_sizes[bounds] - _compressed_size(
                template.compressor, hashes[low:high]
            )
            saving_ratio = saved / max(template.own_saving, 1)
            if saving_ratio > _LEAST_SAVING:
                # Bytes alone would favour long templates; the ratio alone, the notices they quote.
                candidates.append((saved * saving_ratio, saved, template))
        candidates.sort(key=lambda entry: -entry[0])
        # A nearby statement can inflate a template's rank, so drop non-matches before the top N.
        matches = (
            template.match(words, cue_idx, saved) for _, saved, template in candidates
        )
        return max(islice(filter(None, matches), _WINNERS), default=None)


def _build_compressor(template: bytes = b"") -> zstandard.ZstdCompressor:
    """Build a compressor with ``template`` as its dictionary.

    Zstandard searches differently when given any dictionary, so the baseline uses a blank one.
    """
    dictionary = zstandard.ZstdCompressionDict(
        template + _TAIL, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=dictionary)


def _encode(words: Sequence[str]) -> np.ndarray:
    """Encode each word as a four-byte hash.

    On raw text, entropy coding varies the compressed size by as much as a short notice saves.
    Hashes gain nothing from entropy coding, so only shared word sequences affect the size.
    """
    return np.array([xxhash.xxh32_intdigest(word.encode()) for word in words], "<u4")


def _compressed_size(compressor: zstandard.ZstdCompressor, hashes: np.ndarray) -> int:
    return len(compressor.compress(_HEAD + hashes.tobytes() + _TAIL))
