"""A uniform shuffle into shards of exact sizes (Gustedt, "Randomized permutations in a coarse
grained parallel environment", 2003).

Rows are hashed into about sqrt(n) source partitions, and the shards are split into about as many
segments, so no task sorts a whole shard. The number of rows each partition sends to each segment
is sampled from the hypergeometric distribution implied by a uniform permutation. Each partition is
permuted and distributed by these counts, and each segment then permutes the rows it receives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import expand_counts, lengths_to_offsets
from spokehouse.llm.columns import row_hash
from spokehouse.session import materialize


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on
    storage layout or partitioning, so task retries are deterministic. All columns are treated as
    opaque: nulls are ordinary values, and every duplicate row gets its own slot, regardless of
    the number of duplicates.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Rename input columns by position to avoid collisions with temporary columns.
    column_names = {f"_{position}": name for position, name in enumerate(docs.columns)}
    keyed_df, supply = _assign_source_partitions(docs.toDF(*column_names), seed)
    n_rows = int(supply.sum())
    segment_size = len(supply)

    shard_sizes = n_rows // shards + (np.arange(shards) < n_rows % shards)
    shard_ids, index_in_shard = expand_counts(-(-shard_sizes // segment_size))
    first_slots = index_in_shard * segment_size
    demand = np.minimum(segment_size, shard_sizes[shard_ids] - first_slots)

    @F.arrow_udf("shard int, first_slot bigint")
    def lookup_segment(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        numpy_batches = (
            (partitions.to_numpy(), ranks.to_numpy()) for partitions, ranks in batches
        )
        for segment_ids in assign_to_segments(numpy_batches, supply, demand, seed):
            columns = [
                shard_ids[segment_ids].astype(np.int32),
                first_slots[segment_ids],
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    # Number duplicate rows so they do not stay adjacent. Both windows share one shuffle.
    copy_number = F.row_number().over(
        Window.partitionBy("partition", "key").orderBy("key")
    )
    partition_window = Window.partitionBy("partition").orderBy(
        F.xxhash64("copy", "key"), "key", "copy"
    )
    numbered_df = keyed_df.withColumn("copy", copy_number)
    ranked_df = numbered_df.withColumn("rank", F.row_number().over(partition_window))
    assigned_df = ranked_df.withColumn("segment", lookup_segment("partition", "rank"))
    segment_window = Window.partitionBy("segment").orderBy(
        F.xxhash64("key", "rank"), "key", "rank"
    )
    slot = F.col("segment.first_slot") + F.row_number().over(segment_window) - 1
    output_columns = {
        name.lower(): F.col(temp_name).alias(name)
        for temp_name, name in column_names.items()
    }
    output_columns |= {"shard": F.col("segment.shard"), "slot": F.col("slot")}
    return assigned_df.withColumn("slot", slot).select(*output_columns.values())


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_to_segments(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    supply: np.ndarray,
    demand: np.ndarray,
    seed: int,
) -> Iterator[np.ndarray]:
    """Yield the target segment IDs for each batch of source partitions and 1-based ranks.

    A communication matrix row is as long as a partition, so it is cached until the partition changes.
    """
    cached_partition, cumulative_counts = None, None
    for partitions, ranks in batches:
        segment_ids = np.zeros(len(ranks), np.int64)
        for partition in np.unique(partitions).tolist():
            if partition != cached_partition:
                segment_counts = communication_row(supply, demand, partition, seed)
                cached_partition = partition
                cumulative_counts = np.cumsum(segment_counts)
            mask = partitions == partition
            segment_ids[mask] = np.searchsorted(cumulative_counts, ranks[mask])
        yield segment_ids


def communication_row(
    supply: np.ndarray, demand: np.ndarray, row: int, seed: int
) -> np.ndarray:
    """Return one row of a random matrix with row sums ``supply`` and column sums ``demand``.

    Repeatedly bisects the rows and splits the demand between the halves. Each split has its
    own seed, so all tasks sample the same matrix without materializing it.
    """
    offsets = lengths_to_offsets(supply)
    low, high = 0, len(supply)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_demand = draw_hypergeometric(demand, offsets[middle] - offsets[low], rng)
        if row < middle:
            demand, high = left_demand, middle
        else:
            demand, low = demand - left_demand, middle
    return demand


def draw_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for ``sample_size`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This adds or removes items by Bernoulli trials
    until the sample size is reached. Items are exchangeable, so the distribution is exact.
    """
    sampled = np.zeros_like(population)
    while deficit := sample_size - sampled.sum():
        pool = population - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _assign_source_partitions(
    rows: DataFrame, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return ``rows`` in about sqrt(n) balanced ``partition`` groups, along with the group sizes.

    The partitioning ``key`` is a row hash, so duplicates are colocated. To avoid skew, a row with
    more duplicates than the target partition size is collapsed to one row, split into chunks with
    salted keys, and expanded after the shuffle. There are fewer than sqrt(n) such hot keys.
    """
    keyed_df = rows.withColumn("key", row_hash(rows, seed))
    counts_df = materialize(keyed_df.groupBy("key").count(), "row-counts")
    sqrt_n = math.isqrt(counts_df.agg(F.sum("count")).first()[0] or 0) + 1
    is_hot_key = F.col("key").isin(
        [row.key for row in counts_df.where(F.col("count") > sqrt_n).collect()]
    )

    row_struct = F.struct(*keyed_df.columns)
    hot_rows_df = keyed_df.where(is_hot_key).groupBy(F.to_json(row_struct))
    hot_rows_df = hot_rows_df.agg(
        F.first(row_struct).alias("row"), F.count("*").alias("count")
    )
    chunk_starts = F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(sqrt_n)))
    salted_df = hot_rows_df.withColumn("start", chunk_starts).select(
        *(f"row.{name}" for name in rows.columns),
        F.xxhash64("row.key", "start").alias("key"),
        F.least(F.col("count") - F.col("start"), F.lit(sqrt_n)).alias("count"),
    )

    partition = F.pmod(F.xxhash64("key"), F.lit(sqrt_n))
    key_sizes_df = counts_df.where(~is_hot_key).union(salted_df.select("key", "count"))
    supply = np.zeros(sqrt_n, np.int64)
    for partition_id, size in key_sizes_df.groupBy(partition).sum("count").collect():
        supply[partition_id] = size

    combined_df = (
        keyed_df.where(~is_hot_key).withColumn("count", F.lit(1)).union(salted_df)
    )
    partitioned_df = combined_df.withColumn("partition", partition).repartition(
        "partition"
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(1), F.col("count").cast("int")))
    return partitioned_df.withColumn("count", exploded_copies).drop("count"), supply
