"""Type-2 slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc, instant


def apply_scd2_changes(
    history: DataFrame | None,
    current: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Merge ``current``, which must have one row per key, into the SCD2 history.

    A new key opens a version. A change in ``tracked_cols``, including to or from null, closes the
    open version at ``run_time`` and opens another. Changes in other columns are not recorded,
    and versions whose key is missing from ``current`` stay open.
    """
    now = instant(run_time)
    version_key = F.to_json(F.struct(*key, F.unix_micros(now).alias("valid_from")))
    candidates = current.select(
        *key,
        now.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        *(name for name in current.columns if name not in key),
        F.sha2(version_key, 256).alias("version_id"),
    )
    if history is None:
        return candidates

    fields = F.struct(*(name for name in candidates.columns if name not in key))
    is_open = F.col("valid_to").isNull()
    joined = (
        history.where(is_open)
        .select(*key, fields.alias("old"))
        .join(candidates.select(*key, fields.alias("new")), list(key), "full")
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = F.struct(*(old[c] for c in tracked_cols)) == F.struct(
        *(new[c] for c in tracked_cols)
    )
    versions = (
        F.when(old.isNull(), F.array(new))
        .when(new.isNull() | is_unchanged, F.array(old))
        .otherwise(F.array(old.withField("valid_to", now), new))
    )
    return joined.select(*key, F.inline(versions)).unionByName(history.where(~is_open))


def get_versions_as_of(history: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Return each version once for every ``audit_time`` in ``[valid_from, valid_to)``.

    The times are embedded in the query plan as an array literal, avoiding a join or shuffle.
    """
    audit_times = F.array(*map(instant, sorted({as_utc(time) for time in times})))
    valid_times = F.filter(
        audit_times.cast("array<timestamp>"),
        lambda ts: (F.col("valid_from") <= ts)
        & F.coalesce(ts < F.col("valid_to"), F.lit(True)),
    )
    return history.select(F.explode(valid_times).alias("audit_time"), "*")
