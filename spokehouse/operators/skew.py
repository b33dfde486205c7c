"""A salted join for skewed keys, such as a network that holds a large share of all rows.

Adaptive query execution splits skewed joins automatically, unless one side is aggregated on the
join key or the next step relies on the join's partitioning. Use this join in those cases.
Spark still broadcasts the other side if its runtime size is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 256


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Inner join on ``join_keys``, salting ``left`` with a hash of its ``spread`` columns.

    ``right`` is replicated only for the salts present for each key, so small keys add little
    overhead. ``left`` is read twice and should be cheap to read.
    """
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), F.lit(NUM_SALTS)).cast("int")
    )
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(right, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")
