"""Pack the rows of each series into arrays to reduce shuffle size.

A station's ids, name and position are far larger than its counts, and a shuffle would repeat them
for every reading. ``collect_list`` is unsuitable because it sorts a task's entire input first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 32 << 20


def bundle(
    rows: DataFrame, key_cols: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Group rows by ``key_cols`` within each chunk, collecting every other column into an array.

    No shuffle is needed, and each task buffers about ``chunk_bytes`` at a time. Rows that share
    a key but fall in different chunks end up in separate bundles.
    """
    key_cols = list(key_cols)
    value_cols = [name for name in rows.columns if name not in key_cols]

    def bundle_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.concat_batches(batches)
        indexed = pa.table(chunk).append_column("_row", pa.array(np.arange(len(chunk))))
        groups = indexed.group_by(key_cols, use_threads=False).aggregate(
            [("_row", "list")]
        )
        group_indices = groups["_row_list"].combine_chunks()
        indices = group_indices.values
        offsets = group_indices.offsets
        keys = chunk.select(key_cols).take(indices.take(offsets[:-1]))
        arrays = [
            pa.ListArray.from_arrays(offsets, chunk[name].take(indices))
            for name in value_cols
        ]
        return pa.record_batch([*keys.columns, *arrays], names=key_cols + value_cols)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield bundle_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield bundle_chunk(buffer)

    schema = rows.select(
        *key_cols, *(F.array(name).alias(name) for name in value_cols)
    ).schema
    return rows.mapInArrow(bundle_partition, schema)


def explode_bundles(bundles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode bundles back into their original rows, with ``key_cols`` first."""
    value_cols = [name for name in bundles.columns if name not in key_cols]
    return bundles.select(*key_cols, F.inline(F.arrays_zip(*value_cols)))
