"""Declarative data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import longer_than
from spokehouse.operators.slots import with_date_and_hour


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in ``copies``."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    )


def require_one_row_per_hour(rows: DataFrame, series: Sequence[str], time: str) -> None:
    """Raise ``DuplicateKeyError`` with an example date if a series has multiple rows in an hour.

    Each day's hours are aggregated into a bitmask, so only one row per day is shuffled.
    """
    duplicate_count = F.expr("count(*) - bit_count(bit_or(shiftleft(1, hour)))").alias(
        "surplus"
    )
    days = with_date_and_hour(rows, time).groupBy(*series, "date").agg(duplicate_count)
    first_violation = (
        days.where(F.col("surplus") > 0).agg(F.min(F.struct("*"))).first()[0]
    )
    if first_violation is not None:
        raise DuplicateKeyError(f"Repeated hours: {first_violation.asDict()}")


@dataclass(frozen=True)
class Check:
    """A check that fails for each row matching the SQL ``fails_when``, or each duplicate ``key``."""

    test: str
    column: str
    fails_when: str | None = None
    key: tuple[str, ...] = ()
    model: str | None = None

    def among(self, condition: str) -> Check:
        """Return a copy of this row-level check restricted to rows matching the SQL ``condition``."""
        return replace(self, fails_when=f"({condition}) AND ({self.fails_when})")

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return the failing rows or duplicate keys. The result is empty if the check passes."""
        return (
            find_duplicate_keys(rows, self.key)
            if self.key
            else rows.where(self.fails_when)
        )


def not_null(column: str) -> Check:
    return Check("not_null", column, f"`{column}` IS NULL")


def accepted_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> Check:
    """Build a check that values lie within the given bounds. Nulls pass."""
    low_op, high_op = ("<", ">") if inclusive else ("<=", ">=")
    failure_conditions = [
        f"`{column}` {op} {bound}"
        for op, bound in ((low_op, low), (high_op, high))
        if bound is not None
    ]
    if not failure_conditions:
        raise ValueError("A range needs at least one bound")
    return Check("accepted_range", column, " OR ".join(failure_conditions))


def unique_combination(columns: Sequence[str]) -> Check:
    return Check("unique_combination", "grain", key=tuple(columns))


def station_capacity_valid(capacity: str, bikes: str, docks: str) -> Check:
    """Build a check that capacity equals bikes plus free docks when all three are non-null."""
    mismatch = f"`{capacity}` <> bigint(`{bikes}`) + `{docks}`"
    return Check("station_capacity_valid", capacity, mismatch)


def count_failures(
    rows: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and ``by`` group with the number of ``failures``.

    All checks run in a single pass over ``rows``. A table has one grain, so at most one
    uniqueness check is allowed.
    """
    unique_keys = [check.key for check in checks if check.key]
    if len(unique_keys) > 1:
        raise ValueError("Only one uniqueness check can run in a pass")
    aliases = [f"_check{index}" for index in range(len(checks))]
    counts = [
        (
            (F.count("*") > 1).cast("long")
            if check.key
            else F.count_if(F.expr(check.fails_when))
        )
        for check in checks
    ]
    grain = dict.fromkeys([*by, *(unique_keys[0] if unique_keys else ())])
    totals = rows.groupBy(*grain).agg(
        *(count.alias(name) for count, name in zip(counts, aliases))
    )
    if unique_keys:
        totals = totals.groupBy(*by).agg(*(F.sum(name).alias(name) for name in aliases))
    results = [
        F.struct(
            F.lit(check.model).cast("string").alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.test).alias("test"),
            F.coalesce(name, F.lit(0)).alias("failures"),
        )
        for check, name in zip(checks, aliases)
    ]
    return totals.select(*by, F.inline(F.array(*results)))


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age limits for a source's latest load. An age equal to a threshold does not trigger it."""

    warn_after: timedelta
    error_after: timedelta

    def status(self, loaded_at: Column, now: Column) -> Column:
        """Return ``pass``, ``warn`` or ``error``. A source that was never loaded gets ``error``."""
        return (
            F.when(
                loaded_at.isNull() | longer_than(loaded_at, now, self.error_after),
                "error",
            )
            .when(longer_than(loaded_at, now, self.warn_after), "warn")
            .otherwise("pass")
        )
