"""Remove passages that occur in an earlier document, using longest-previous-factor arrays.

A suffix array of the whole corpus does not fit on one machine. Suffixes that share their first
``min_bytes`` bytes have the same anchor (minimizer), so it can be built in independent partitions:

1. Shuffle only the anchors, to find those that occur in multiple documents. A suffix with any
   other anchor cannot have an earlier match, which prunes most of the text.
2. Partition the text fragments around repeated anchors into buckets by anchor. Each bucket sorts
   its suffixes and finds earlier matches from its longest-previous-factor array.
3. Join the matched ranges back to their documents and remove them.

Hashes are used only for partitioning; matching compares bytes, so the result is exact. To limit
skew, a passage found in many documents is reduced to its first copy before each shuffle, and the
suffixes of hot anchors are spread across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    RaggedArray,
    differs_from_previous,
    expand_counts,
    mix64,
    slices_by_weight,
    text_slices,
    to_utf8_bytes,
)
from spokehouse.llm.columns import let, text_or_empty
from spokehouse.llm.exchange import ANY_BUCKET, BLOCK_SCHEMA, Exchange
from spokehouse.llm.suffixes import (
    Runs,
    anchored_runs,
    longest_previous_factors,
    max_run_length,
    merge_ranges,
    sort_suffixes,
)
from spokehouse.session import materialize

# Hot anchors beyond this limit stay in one bucket each, which is slower but gives the same result.
_MOST_SPREAD_ANCHORS = 1 << 20
_SUFFIXES_AT_ONCE = 1 << 15
_UTF8_OR_STRAY_BYTE = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
# An anchor occurrence. `documents` is a partial document count; `settled` means known to be shared.
_SIGHTING = np.dtype(
    [
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("documents", "<u4"),
        ("settled", "?"),
    ]
)
_PLACE = np.dtype([("doc_id", "<i8"), ("start", "<u4")])
_RANGE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<u4"), ("length", "<i4")]
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove all bytes covered by a ``min_bytes`` substring that occurs in an earlier document.

    Texts are compared as UTF-8 and ordered by ``doc_id``; matches are computed on the input and
    never span documents. Adds ``n_bytes`` (original size), ``removed`` (maximal byte ranges, end
    exclusive) and ``kept_bytes``. ``text`` becomes the kept bytes, minus any partial characters.

    Repeats within a document are kept, as are repeats between rows that share a ``doc_id``, since
    neither is earlier. Rows with a null ``doc_id`` are kept but excluded from matching. Null text
    becomes an empty string. ``bucket_bytes`` is the approximate input size per bucket and does not
    affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select("doc_id", "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // bucket_bytes + 1
    fragments_per_bucket = bucket_bytes // _fragment_type(min_bytes).itemsize + 1
    anchor_exchange = Exchange(_SIGHTING, num_buckets, _combine_anchor_occurrences)
    position_exchange, range_exchange = (
        Exchange(dtype, num_buckets, _deduplicate_records) for dtype in (_PLACE, _RANGE)
    )

    anchor_blocks = _emit_anchor_occurrences(
        texts, min_bytes, anchor_exchange, bucket_bytes // 2
    )
    repeats = _find_repeated_anchors(
        anchor_blocks,
        anchor_exchange,
        position_exchange,
        common=fragments_per_bucket // 4,
    )
    repeats = materialize(repeats, "anchors")
    ranked_anchors = repeats.select(F.inline("common")).orderBy(
        F.desc("documents"), "check"
    )
    hot_anchors = (
        ranked_anchors.limit(_MOST_SPREAD_ANCHORS)
        .select("check")
        .toArrow()["check"]
        .to_numpy()
    )
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        hot_anchors.astype(np.uint32)
    )

    num_repeated = repeats.agg(F.sum("repeated")).first()[0] or 0
    fragment_exchange = Exchange(
        _fragment_type(min_bytes),
        num_repeated // fragments_per_bucket + 1,
        _mark_duplicate_fragments,
    )
    starts = _starts_by_document(repeats.dropna(subset="block"), position_exchange)
    texts_with_starts = texts.join(starts, "doc_id", "left").withColumn(
        "version", _text_version()
    )
    fragment_blocks = _partition_fragments(
        texts_with_starts, min_bytes, fragment_exchange, hot_anchors, bucket_bytes // 4
    )
    removed_spans = _spans_by_document(
        _find_duplicate_ranges(
            fragment_blocks, min_bytes, fragment_exchange, range_exchange
        ),
        range_exchange,
    )
    return _remove_spans(docs.drop("removed").join(removed_spans, "doc_id", "left"))


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text")


def _fragment_type(window: int) -> np.dtype:
    """Return the dtype of a fragment: ``count`` suffixes from ``start``, with their bytes.

    ``settled`` marks a known duplicate.
    """
    width = -(-(window + max_run_length(window) - 1) // 8) * 8
    location_fields = [
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<u4"),
    ]
    return np.dtype(
        [*location_fields, ("count", "<i4"), ("settled", "?"), ("bytes", "u1", width)]
    )


def _pack_texts(
    texts: DataFrame, pack: Callable[[pa.RecordBatch], pa.RecordBatch], chunk_bytes: int
) -> DataFrame:
    """Deduplicate each partition on ``(doc_id, text)`` and ``pack`` it into blocks, chunk by chunk.

    Map-side combining depends on the rows in a chunk, so sorting keeps chunk boundaries
    deterministic across task retries.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = None
        for batch in batches:
            ids, text = batch["doc_id"], batch["text"]
            equals_previous = pc.and_(
                pc.equal(ids[1:], ids[:-1]), pc.equal(text[1:], text[:-1])
            )
            is_duplicate = np.append(
                (ids[0], text[0]) == previous_row, equals_previous.fill_null(False)
            )
            previous_row = ids[-1], text[-1]
            for rows in text_slices(text, chunk_bytes):
                if not is_duplicate[rows].all():
                    yield pack(batch[rows].filter(~is_duplicate[rows]))

    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, BLOCK_SCHEMA
    )


def _distinct_indices(records: np.ndarray) -> np.ndarray:
    """Return the indices of the distinct records, sorted by their fields."""
    columns = [records[name] for name in records.dtype.names]
    order = np.lexsort(columns[::-1])
    return order[differs_from_previous(*(column[order] for column in columns))]


def _deduplicate_records(
    records: np.ndarray, ways: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = _distinct_indices(records)
    return records[indices], ways[indices]


def _emit_anchor_occurrences(
    texts: DataFrame, window: int, exchange: Exchange, chunk_bytes: int
) -> DataFrame:
    def pack_occurrences(chunk: pa.RecordBatch) -> pa.RecordBatch:
        runs = anchored_runs(to_utf8_bytes(chunk["text"]), window)
        occurrences = np.zeros(len(runs.row), _SIGHTING)
        occurrences["check"] = runs.anchor
        occurrences["doc_id"] = chunk["doc_id"].to_numpy()[runs.row]
        occurrences["start"] = runs.start
        occurrences["documents"] = 1
        return exchange.pack(occurrences, runs.anchor)

    return _pack_texts(texts.dropna(), pack_occurrences, chunk_bytes)


def _combine_anchor_occurrences(
    sightings: np.ndarray, ways: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum document counts into one occurrence per anchor; mark those in other documents settled."""
    anchor = ways << 32 | sightings["check"]
    doc_counts = sightings["documents"]
    pending = np.flatnonzero(~sightings["settled"])
    pending = pending[np.argsort(anchor[pending], kind="stable")]
    anchor = anchor[pending]
    doc_id = sightings["doc_id"][pending]
    is_group_start = differs_from_previous(anchor)
    group = np.cumsum(is_group_start) - 1
    # Count a repeated document once, but keep the other documents aggregated into its occurrence.
    already_counted = ~differs_from_previous(anchor, doc_id) & (doc_counts[pending] > 0)
    totals = np.bincount(group, doc_counts[pending] - already_counted)
    doc_counts[:] = 0
    doc_counts[pending[is_group_start]] = np.minimum(
        totals, np.iinfo(doc_counts.dtype).max
    )
    sightings["settled"][pending] = doc_id != doc_id[is_group_start][group]
    return sightings, np.where(sightings["settled"], ANY_BUCKET, ways)


def _find_repeated_anchors(
    anchor_blocks: DataFrame, sightings: Exchange, places: Exchange, common: int
) -> DataFrame:
    """Return blocks of repeated anchor positions, plus a summary row per bucket with their count.

    The summary row also lists the anchors that occur in more than ``common`` documents.
    """

    def process_bucket(occurrences: np.ndarray) -> pa.Table:
        anchor_hashes, anchor_idx = np.unique(occurrences["check"], return_inverse=True)
        doc_counts = np.bincount(anchor_idx, occurrences["documents"]).astype(np.int64)
        repeated = occurrences[(doc_counts[anchor_idx] > 1) | occurrences["settled"]][
            list(_PLACE.names)
        ]
        blocks = pa.table(places.pack(repeated, mix64(repeated["doc_id"])))
        anchor_counts = pa.table(
            {"check": anchor_hashes.astype(np.int64), "documents": doc_counts}
        )
        anchor_counts = (
            anchor_counts.filter(doc_counts > common).to_struct_array().combine_chunks()
        )
        hot_anchors = pa.ListArray.from_arrays([0, len(anchor_counts)], anchor_counts)
        summary = pa.table({"repeated": [len(repeated)], "common": hot_anchors})
        return pa.concat_tables([blocks, summary], promote_options="default")

    schema = f"{BLOCK_SCHEMA}, repeated bigint, common array<struct<check: bigint, documents: bigint>>"
    return sightings.apply(anchor_blocks, process_bucket, schema)


def _starts_by_document(blocks: DataFrame, places: Exchange) -> DataFrame:
    def process_bucket(records: np.ndarray) -> pa.Table:
        records = records[_distinct_indices(records)]
        doc_offsets = np.flatnonzero(differs_from_previous(records["doc_id"]))
        starts = RaggedArray(
            records["start"], np.append(doc_offsets, len(records))
        ).to_arrow()
        return pa.table({"doc_id": records["doc_id"][doc_offsets], "starts": starts})

    return places.apply(blocks, process_bucket, "doc_id bigint, starts array<bigint>")


def _partition_fragments(
    texts_with_starts: DataFrame,
    window: int,
    exchange: Exchange,
    spread: Broadcast,
    chunk_bytes: int,
) -> DataFrame:
    def pack_fragments(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Drop nulls here: a filter in the plan would stop the two joins reusing one text shuffle.
        chunk = chunk.drop_null()
        texts = to_utf8_bytes(chunk["text"])
        runs, is_hot = _marked_runs(texts, chunk["starts"], window, spread.value)
        fragments = np.zeros(len(runs.row), exchange.dtype)
        for name in ("doc_id", "version"):
            fragments[name] = chunk[name].to_numpy()[runs.row]
        fragments["start"], fragments["count"] = runs.start, runs.count

        width = fragments["bytes"].shape[1]
        padded = np.concatenate([texts.values, np.zeros(width, np.uint8)])
        content = sliding_window_view(padded, width)[
            texts.offsets[runs.row] + runs.start
        ]
        content *= np.arange(width) < runs.count[:, None] + window - 1
        partition_keys = runs.anchor.copy()
        partition_keys[is_hot] = _digests(content[is_hot])
        fragments["bytes"], fragments["check"] = content, partition_keys
        return exchange.pack(fragments, partition_keys)

    return _pack_texts(texts_with_starts, pack_fragments, chunk_bytes)


def _marked_runs(
    texts: RaggedArray, starts: pa.ListArray, window: int, spread: np.ndarray
) -> tuple[Runs, np.ndarray]:
    """Return the runs at ``starts`` and a mask of those with a hot anchor (one in ``spread``).

    Runs with a hot anchor are split into individual suffixes.
    """
    runs = anchored_runs(texts, window)
    row, _ = expand_counts(pc.list_value_length(starts).to_numpy())
    is_selected = np.isin(
        runs.row << 32 | runs.start, row << 32 | starts.flatten().to_numpy()
    )
    runs = Runs(*(column[is_selected] for column in runs))
    is_hot = np.isin(runs.anchor.astype(np.uint32), spread)
    run, offset = expand_counts(np.where(is_hot, runs.count, 1))
    count = np.where(is_hot, 1, runs.count)
    return (
        Runs(runs.row[run], runs.start[run] + offset, count[run], runs.anchor[run]),
        is_hot[run],
    )


def _digests(content: np.ndarray) -> np.ndarray:
    words = content.view(np.uint64)
    return mix64(
        (mix64(words) * (mix64(np.arange(words.shape[1]) + 1) | 1)).sum(axis=1)
    )


def _mark_duplicate_fragments(
    fragments: np.ndarray, ways: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark fragments settled if the batch has a byte-identical one from an earlier document."""
    pending = np.flatnonzero(~fragments["settled"])
    doc_id, count, content = (
        fragments[name][pending] for name in ("doc_id", "count", "bytes")
    )
    digest = _digests(content)
    order = np.lexsort((doc_id, digest))
    is_group_start = differs_from_previous(digest[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    equals_first = (content == content[first_idx]).all(axis=1) & (
        count == count[first_idx]
    )
    duplicates = pending[equals_first & (doc_id > doc_id[first_idx])]
    (
        fragments["settled"][duplicates],
        fragments["check"][duplicates],
        fragments["bytes"][duplicates],
    ) = (True, 0, 0)
    return fragments, np.where(fragments["settled"], ANY_BUCKET, ways)


def _find_duplicate_ranges(
    fragment_blocks: DataFrame,
    window: int,
    fragments: Exchange,
    range_exchange: Exchange,
) -> DataFrame:
    """Return blocks of the byte ranges whose content occurs in an earlier document."""

    def process_bucket(records: np.ndarray) -> pa.Table:
        fragment_idx, start, end = map(
            np.concatenate, zip(*_iter_matches(records, window))
        )
        matches = np.empty(len(fragment_idx), _RANGE)
        for name in ("doc_id", "version"):
            matches[name] = records[name][fragment_idx]
        matches["start"], matches["length"] = (
            records["start"][fragment_idx] + start,
            end - start,
        )
        matches = matches[np.argsort(fragment_idx)]
        return pa.table(range_exchange.pack(matches, mix64(matches["doc_id"])))

    return fragments.apply(fragment_blocks, process_bucket, BLOCK_SCHEMA)


def _iter_matches(
    fragments: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(fragment, start, end)`` arrays, batching anchors so each sort fits in CPU cache."""
    count = fragments["count"].astype(np.int64)
    duplicates = np.flatnonzero(fragments["settled"])
    pending = np.flatnonzero(~fragments["settled"])
    yield duplicates, np.zeros_like(duplicates), count[duplicates] + window - 1

    fragment_groups = _group_identical_fragments(fragments, pending)
    pending = fragment_groups.values[fragment_groups.offsets[:-1]]
    group_sizes = fragment_groups.lengths()
    bounds = np.flatnonzero(
        np.append(differs_from_previous(fragments["check"][pending]), True)
    )
    suffix_counts = np.add.reduceat(count[pending], bounds[:-1])
    for anchor_slice in slices_by_weight(suffix_counts, _SUFFIXES_AT_ONCE):
        group_ids = np.arange(bounds[anchor_slice.start], bounds[anchor_slice.stop])
        indices = pending[group_ids]
        content = fragments["bytes"][indices]
        fragment_idx, offset = expand_counts(count[indices])
        order, lcp = sort_suffixes(
            content.ravel(), fragment_idx * content.shape[1] + offset, window
        )
        factors = longest_previous_factors(
            fragments["doc_id"][indices][fragment_idx[order]], lcp, window
        )
        matched_suffixes = order[factors >= window]
        starts = offset[matched_suffixes]
        group, start, end = merge_ranges(
            group_ids[fragment_idx[matched_suffixes]], starts, starts + window
        )
        match, member_idx = expand_counts(group_sizes[group])
        yield fragment_groups.values[
            fragment_groups.offsets[group[match]] + member_idx
        ], start[match], end[match]


def _group_identical_fragments(
    fragments: np.ndarray, indices: np.ndarray
) -> RaggedArray:
    """Sort ``indices`` by anchor and group a document's identical fragments into one row.

    These have the same matches, so periodic text of any length needs only a few fragments sorted.
    """
    names = "check", "doc_id", "count", "bytes"
    anchor_hash, doc_id, count, content = (fragments[name][indices] for name in names)
    order = np.lexsort((_digests(content), doc_id, anchor_hash))
    columns = (
        anchor_hash[order],
        doc_id[order],
        count[order],
        *content[order].view(np.uint64).T,
    )
    group_starts = np.flatnonzero(differs_from_previous(*columns))
    return RaggedArray(indices[order], np.append(group_starts, len(indices)))


def _spans_by_document(blocks: DataFrame, range_exchange: Exchange) -> DataFrame:
    def process_bucket(records: np.ndarray) -> pa.Table:
        records = records[np.lexsort((records["version"], records["doc_id"]))]
        is_group_start = differs_from_previous(records["doc_id"], records["version"])
        ends = records["start"] + records["length"]
        group, start, end = merge_ranges(
            np.cumsum(is_group_start) - 1, records["start"], ends
        )
        doc_id, version = (
            records[name][is_group_start][group] for name in ("doc_id", "version")
        )
        spans = pa.StructArray.from_arrays(
            [version, start, end], ["version", "start", "end"]
        )
        doc_offsets = np.flatnonzero(differs_from_previous(doc_id))
        removed_spans = pa.ListArray.from_arrays(
            np.append(doc_offsets, len(spans)), spans
        )
        return pa.table({"doc_id": doc_id[doc_offsets], "removed": removed_spans})

    schema = (
        "doc_id bigint, removed array<struct<version: int, start: bigint, end: bigint>>"
    )
    return range_exchange.apply(blocks, process_bucket, schema)


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    spans = let(
        _text_version(),
        lambda version: F.filter("removed", lambda span: span["version"] == version),
    )
    spans = F.coalesce(
        F.transform(spans, lambda span: span.dropFields("version")), F.array()
    )
    size = F.octet_length(text_or_empty()).cast("long")

    def concat_kept_bytes(data: Column) -> Column:
        starts = F.array_prepend("removed.end", 0)
        ends = F.array_append("removed.start", size)
        segments = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(segments, "").cast("binary")

    kept_bytes = F.col("kept_bytes")
    # Latin-1 decodes each byte to one character, so a regex can match complete UTF-8 sequences.
    complete_chars = F.regexp_replace(
        F.decode(kept_bytes, "ISO-8859-1"), _UTF8_OR_STRAY_BYTE, "$1"
    )
    repaired = F.make_valid_utf8(F.encode(complete_chars, "ISO-8859-1").cast("string"))
    return (
        docs_with_spans.withColumns({"n_bytes": size, "removed": spans})
        .withColumn(
            "kept_bytes", let(text_or_empty().cast("binary"), concat_kept_bytes)
        )
        .withColumn(
            "text", F.coalesce(F.try_validate_utf8(kept_bytes.cast("string")), repaired)
        )
    )
