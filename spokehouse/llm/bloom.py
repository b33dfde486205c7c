"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) over 64-bit hashes.

A key sets one bit in each of the eight 32-bit words of one block, so a lookup touches a single
cache line. It is only used as a pre-filter and is always followed by an exact join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 64 << 20
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 4 * _WORDS_PER_BLOCK
# The low hash bits select a bit in each word (five bits per word). The high bits select the block.
_BLOCK_SHIFT = 5 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    blocks: Broadcast

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_hash: Column,
        bits_per_key: int = 16,
        max_bytes: int = MAX_BYTES,
    ) -> BloomFilter:
        """Aggregate the blocks on the cluster and broadcast them. ``df`` is scanned twice.

        The filter is capped at ``max_bytes``. Additional keys only raise its false-positive rate.
        """
        target_bytes = df.count() * bits_per_key // 8
        n_blocks = max(1, min(target_bytes, max_bytes) // _BLOCK_BYTES)
        word_aggs = [
            F.expr(f"bit_or(shiftleft(1, int(shiftright(key, {5 * word_idx}) & 31)))")
            for word_idx in range(_WORDS_PER_BLOCK)
        ]
        block_idx = F.shiftrightunsigned("key", _BLOCK_SHIFT) % n_blocks
        block_table = (
            df.select(key_hash.alias("key"))
            .groupBy(block_idx)
            .agg(*word_aggs)
            .toArrow()
        )
        populated_idx, *word_columns = (
            column.to_numpy() for column in block_table.columns
        )
        blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.uint32)
        blocks[populated_idx] = np.column_stack(word_columns).view(np.uint32)
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False for each hash that is definitely not in the filter."""
        blocks = self.blocks.value
        hashes = hashes.astype(np.uint64, copy=False)
        block_idx = ((hashes >> _BLOCK_SHIFT) % len(blocks)).astype(np.intp)
        candidates = np.arange(len(hashes))
        for word_idx in range(_WORDS_PER_BLOCK):
            bit_idx = (hashes[candidates] >> 5 * word_idx) & 31
            candidates = candidates[
                (blocks[block_idx[candidates], word_idx] >> bit_idx) & 1 == 1
            ]
        maybe_present = np.zeros(len(hashes), bool)
        maybe_present[candidates] = True
        return maybe_present

    def might_contain(self, key_hash: Column) -> Column:
        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(self.test(hashes.to_numpy()))

        return probe(key_hash)
