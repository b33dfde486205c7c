"""Finding documents that hold a benchmark's test items, even with the passages reordered.

Documents and items are joined on seeds, which are runs of ``min_match`` words. Where enough seeds
agree, greedy string tiling measures how much of the item the document covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    ALPHANUMERIC,
    RaggedArray,
    hash_ngrams,
    hash_words,
    map_chunks,
    text_slices,
)
from spokehouse.llm.bloom import BloomFilter
from spokehouse.llm.columns import (
    join_on_row_key,
    count_covered_positions,
    row_key_columns,
)
from spokehouse.llm.tiling import greedy_tiles
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

_UNICODE_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
# Every word of the corpus probes the filter, so false positives have to be very rare.
_BITS_PER_SEED = 128
_COMMON_SEED = 8
_ITEMS_AT_ONCE = 256


@dataclass(frozen=True)
class ContaminationThreshold:
    """How much of an item must lie in matches of ``min_match`` words or more to reveal it.

    It takes the share ``min_coverage`` of its words, but at least ``min_words``, or all of a
    shorter item. Half of a short question is often a stock phrase that clean documents use too.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage lie in (0, 1]"
            )

    def words_required(self, n_words: Column) -> Column:
        share = F.ceil(F.round(self.min_coverage * n_words, 9))
        return F.least(F.greatest(share, F.lit(self.min_words)), n_words)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """A row for each document text and ``(item_id, text)`` of ``benchmark`` that it reveals.

    Words are runs of letters and digits, in either case. ``tiles`` are non-overlapping matches, in
    any order, with positions counted in words. ``coverage`` is the share of the item's words in
    them, and reaches the ``threshold``.

    An item that is null or shorter than ``min_match`` words matches nothing. Repeated items and
    repeated documents count once. Only a Bloom filter of bounded size is broadcast, so the
    benchmark may be of any size.
    """
    min_match = threshold.min_match
    items = benchmark.select(
        "item_id", "text", F.xxhash64("item_id", "text").alias("item")
    )
    items = materialize(_with_seeds(items.distinct(), min_match), "items")
    item_seeds = materialize(_build_seed_index(items, threshold), "item-seeds")
    bloom = BloomFilter.build(item_seeds, F.col("seed"), _BITS_PER_SEED)
    texts = docs.select(*row_key_columns(), "text").withColumn(
        "doc", F.xxhash64("doc_id", "text")
    )
    suspects = _with_seeds(texts.select("doc", "text"), min_match, bloom)
    doc_seeds = materialize(
        suspects.select("doc", F.explode("seeds").alias("seed")), "seeds"
    )

    shared = salted_join(doc_seeds, item_seeds, ["seed"], ["doc"])
    shared = shared.groupBy("doc", "item", "needed").count()
    pairs = materialize(shared.where(F.col("count") >= F.col("needed")), "pairs")
    wanted = BloomFilter.build(pairs, F.col("doc")).might_contain(F.col("doc"))
    # A page may hold a whole benchmark. It is read once for each bundle of items, not per item.
    nth = F.row_number().over(Window.partitionBy("doc").orderBy("item"))
    bundles = pairs.join(items, "item").withColumn(
        "bundle", F.floor(nth / _ITEMS_AT_ONCE)
    )
    listed = F.collect_list(F.struct("item_id", "n_words", "text")).alias("items")
    candidates = texts.where(wanted).distinct()
    bundles = candidates.join(bundles.groupBy("doc", "bundle").agg(listed), "doc")

    @F.arrow_udf("array<array<struct<item_start: int, doc_start: int, length: int>>>")
    def tile(item_texts: pa.Array, texts: pa.Array) -> pa.Array:
        tilings = []
        for rows in text_slices(texts):
            patterns = iter(_words(item_texts[rows].flatten()).rows())
            for bundle, text in zip(item_texts[rows], _words(texts[rows]).rows()):
                tilings.append(
                    greedy_tiles(islice(patterns, len(bundle)), text, min_match)
                )
        fields = dict.fromkeys(("item_start", "doc_start", "length"), pa.int32())
        return pa.array(tilings, pa.list_(pa.list_(pa.struct(fields))))

    def beside(item: Column, tiles: Column) -> Column:
        return item.withField("tiles", tiles).dropFields("text")

    tiled = bundles.withColumn("tilings", tile("items.text", "text"))
    # An inner generator would add a filter that tiles everything a second time.
    each_item = F.inline_outer(F.zip_with("items", "tilings", beside))
    tiled = materialize(tiled.select("doc_id", "text_hash", each_item), "tiles")
    covered = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    coverage = (covered / F.col("n_words")).alias("coverage")
    overlaps = tiled.where(covered >= threshold.words_required(F.col("n_words")))
    return overlaps.select(
        "doc_id", "text_hash", "item_id", coverage, "tiles"
    ).distinct()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """``docs`` with ``contaminated`` and the number of items that each reveals (``n_items``).

    ``item_id``, ``coverage`` and ``tiles`` describe the best covered item, the one with the
    smallest id among equals, and are null for a clean document. See ``find_overlaps``.
    """
    overlaps = find_overlaps(docs, benchmark, threshold)
    best = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    found = overlaps.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n_items"), best
    )
    found = found.select(
        *("doc_id", "text_hash", F.lit(True).alias("contaminated"), "n_items"),
        *("best.item_id", "best.coverage", "best.tiles"),
    )
    flagged = join_on_row_key(docs, materialize(found, "contaminated"))
    n_items = F.coalesce("n_items", F.lit(0))
    return flagged.withColumns({"contaminated": n_items > 0, "n_items": n_items})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """The rows of ``docs`` that reveal no item, with all their columns."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    flagged = flag_contaminated(wrapped, benchmark, threshold)
    return flagged.where(~F.col("contaminated")).select("row.*")


def _build_seed_index(items: DataFrame, threshold: ContaminationThreshold) -> DataFrame:
    """``(item, seed)`` for each place in an item, and how many are ``needed`` for the coverage.

    Every tiled word lies in a shared seed. The seeds of a phrase that many items have would pair
    each of those with every document that has it. So an item leaves them out and takes their words
    as covered, unless they alone would be enough.
    """
    min_match = threshold.min_match
    required = threshold.words_required(F.col("n_words"))
    seeds = items.select(
        "item", "n_words", F.posexplode("seeds").alias("start", "seed")
    )
    seeds = salted_join(seeds, seeds.groupBy("seed").count(), ["seed"], ["item"])
    is_common = F.col("count") > _COMMON_SEED
    starts = F.sort_array(F.collect_list(F.when(is_common, F.col("start"))))
    granted = seeds.groupBy("item").agg(
        count_covered_positions(starts, min_match).alias("granted")
    )
    can_skip = F.col("granted") < required
    missing = required - can_skip.cast("int") * F.col("granted")
    joined = seeds.join(granted, "item").where(~(is_common & can_skip))
    return joined.select("item", "seed", F.ceil(missing / min_match).alias("needed"))


def _words(texts: pa.Array) -> RaggedArray:
    separated = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR, " "
    )
    return hash_words(separated, ALPHANUMERIC)


def _with_seeds(
    rows: DataFrame, min_match: int, among: BloomFilter | None = None
) -> DataFrame:
    """The rows that have ``seeds``, with ``n_words``. With a filter: the distinct possible hits."""

    def seeded(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(chunk["text"])
        seeds = hash_ngrams(words, min_match)
        if among:
            seeds = seeds.where(among.test(seeds.values)).distinct()
        chunk = chunk.append_column("n_words", pa.array(words.lengths()))
        return chunk.append_column("seeds", seeds.to_arrow()).filter(
            seeds.lengths() > 0
        )

    added = {
        "n_words": F.lit(None).cast("bigint"),
        "seeds": F.lit(None).cast("array<bigint>"),
    }
    return map_chunks(rows, seeded, rows.withColumns(added).schema)
