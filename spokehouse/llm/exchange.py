"""Shuffle billions of small fixed-size records as compressed blocks instead of as rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import differs_from_previous

BLOCK_SCHEMA = "bucket bigint, block binary"
FAN_OUT = 512
ANY_BUCKET = -1
# Adjacent ANY_BUCKET records stay together in runs of this length so that they compress well.
_RUN = 64

Combine = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions NumPy records of one ``dtype`` into ``buckets``, each sized to fit a task.

    Writing directly to millions of buckets would produce one block per record. Instead, a task
    writes to at most ``fan_out`` buckets, and each further shuffle splits those by the same factor.

    Before every shuffle, ``combine(records, routes)`` may pre-aggregate records with the same
    route, so that a hot key does not skew a bucket. Records that it routes to ``ANY_BUCKET`` no
    longer need to be co-located and are distributed round-robin.
    """

    dtype: np.dtype
    buckets: int
    combine: Combine | None = None
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows, bucketed by the top half of each 64-bit hash."""
        return self._pack(records, (hashes >> 32) % self.buckets, 0, 1)

    def apply(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle ``blocks`` and call ``func`` once per bucket with all of its records."""
        stride = self.fan_out
        while stride < self.buckets:
            blocks = self._split(blocks, stride)
            stride = stride * self.fan_out

        def process_bucket(group: pa.Table) -> pa.Table:
            return func(self._unpack(group)[0])

        return (
            blocks.select("bucket", "block")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    def _split(self, blocks: DataFrame, stride: int) -> DataFrame:
        def rebucket(group: pa.Table) -> pa.Table:
            return pa.table(
                self._pack(*self._unpack(group), group["bucket"][0].as_py(), stride)
            )

        salt = F.pmod(F.xxhash64("block"), F.lit(-(-self.buckets // stride)))
        return blocks.groupBy("bucket", salt).applyInArrow(rebucket, BLOCK_SCHEMA)

    def _pack(
        self, records: np.ndarray, routes: np.ndarray, bucket: int, stride: int
    ) -> pa.RecordBatch:
        """Pack records by next bucket, consuming the last base-``fan_out`` digit of each route."""
        if self.combine:
            records, routes = self.combine(records, routes.astype(np.int64))
            round_robin = (routes.sum() + np.arange(len(routes)) // _RUN) % -(
                -self.buckets // stride
            )
            routes = np.where(routes == ANY_BUCKET, round_robin, routes)
        routes, digits = np.divmod(routes.astype(np.uint32), self.fan_out)
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(differs_from_previous(digits[order]))
        columns = [*(records[name][order] for name in self.dtype.names), routes[order]]
        compress = zstandard.ZstdCompressor(level=1).compress
        # Compress each column as a separate frame so that it gets its own entropy tables.
        blocks = [
            b"".join(compress(column[start:stop].tobytes()) for column in columns)
            for start, stop in zip(starts, [*starts[1:], len(order)])
        ]
        buckets = bucket + stride * digits[order[starts]].astype(np.int64)
        return pa.record_batch(
            {"bucket": buckets, "block": pa.array(blocks, pa.binary())}
        )

    def _unpack(self, group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decompress records and routes. Blocks are sorted to make task retries deterministic."""
        decompressor = zstandard.ZstdDecompressor()
        chunks = []
        routes = []
        for block in sorted(group["block"].to_pylist()):
            data = decompressor.stream_reader(block, read_across_frames=True).read()
            records = np.empty(len(data) // (self.dtype.itemsize + 4), self.dtype)
            for name, (dtype, offset) in self.dtype.fields.items():
                records[name] = np.frombuffer(
                    data, dtype, len(records), offset * len(records)
                )
            chunks.append(records)
            routes.append(np.frombuffer(data[records.nbytes :], np.uint32))
        return np.concatenate(chunks), np.concatenate(routes)
