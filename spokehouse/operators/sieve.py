"""Bloom filtering to exclude non-matching rows from a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sized for about two million keys. More keys increase the false positive rate.
MAX_BLOOM_WORDS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[Column | str],
    num_words: int = MAX_BLOOM_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup``.

    The Bloom filter has at most ``num_words`` 64-bit words, so it can be broadcast regardless of
    the number of keys, and ``rows`` is not shuffled. Possible matches still need an exact join.
    """
    word_index = F.pmod(F.xxhash64(*join_keys), F.lit(num_words)).alias("_word")
    bit_exprs = (
        f"shiftleft(1L, shiftright(_hash, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    hashes = (word_index, F.hash(*join_keys).alias("_hash"))
    bloom_filter = (
        lookup.select(*hashes).groupBy("_word").agg(F.bit_or(bitmask).alias("_set"))
    )
    probed = rows.select("*", *hashes).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.col("_set").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(might_match).select(rows.columns), probed.where(
        ~might_match
    ).select(rows.columns)
