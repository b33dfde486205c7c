"""UTC date and timestamp utilities.

Spark's built-in ``hour``, ``to_date`` and timestamp subtraction depend on the session time zone.
These helpers use Unix epoch offsets, so their results are the same in every session.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 calendar date, with optional time, fraction and zone, in basic or extended form.
_ISO_8601 = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Fast path for the format used by nearly all weather timestamps.
_PLAIN_MINUTE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def as_utc(moment: datetime | date) -> datetime:
    """Convert ``moment`` to UTC, treating naive datetimes as UTC and dates as midnight."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def ceil_time(moment: datetime, interval: timedelta) -> datetime:
    """Return the first ``interval`` boundary at or after ``moment``."""
    moment = as_utc(moment)
    return moment + (EPOCH - moment) % interval


def first_hour_in_window(as_of: datetime, days: int) -> datetime:
    """Return the first hour boundary in the lookback window of ``days`` before ``as_of``."""
    return ceil_time(as_utc(as_of) - days * DAY, HOUR)


def first_midnight_in_window(as_of: datetime, days: int) -> datetime:
    """Return the first UTC midnight in the lookback window of ``days`` before ``as_of``."""
    return ceil_time(as_utc(as_of) - days * DAY, DAY)


def instant(moment: datetime | date) -> Column:
    """Return ``moment`` as a UTC timestamp literal."""
    return F.lit(as_utc(moment))


def filter_since(df: DataFrame, column: str, moment: datetime | None) -> DataFrame:
    """Return rows at or after ``moment`` (no upper bound), or all rows if it is ``None``."""
    return df if moment is None else df.where(F.col(column) >= instant(moment))


def collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Evaluate one timestamp aggregate, such as a maximum, over ``df``."""
    micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return None if micros is None else EPOCH + micros * MICROSECOND


def period_number(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / (interval // SECOND))


def truncate(ts: Column | str, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its ``interval``."""
    return F.timestamp_seconds(period_number(ts, interval) * (interval // SECOND))


def truncate_to_hour(ts: Column | str) -> Column:
    return truncate(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * (DAY // SECOND))


def hour_start(day: Column | str, hour_col: str) -> Column:
    """Build a timestamp from a UTC date and an hour-of-day column."""
    epoch_hours = F.unix_date(day).cast("long") * 24 + F.col(hour_col)
    return F.timestamp_seconds(epoch_hours * (HOUR // SECOND))


def hour_of_day(ts: Column | str) -> Column:
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: Column | str) -> Column:
    """Return the English weekday name of ``day``."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def shift(ts: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + offset // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the fractional duration from ``start`` to ``end``, measured in ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)


def longer_than(start: Column | str, end: Column | str, threshold: timedelta) -> Column:
    """Check whether ``end - start`` exceeds ``threshold``, with microsecond precision."""
    return F.unix_micros(end) - F.unix_micros(start) > threshold // MICROSECOND


def parse_iso_timestamp(text: Column, ignore_zone: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC and returning null if it is malformed.

    A direct cast would accept strings such as ``2026`` or ``12:30`` and use the session time zone
    when no offset is given, so the input is first validated and normalised.
    """
    zone = "" if ignore_zone else "$8"
    normalised = F.regexp_replace(text, _ISO_8601, f"$1-$2-$3T$4:$5:$6.$7 {zone}")
    zero_filled = F.regexp_replace(normalised, r"(?<=[T:.])(?=[:. ])", "00")
    with_zone = F.regexp_replace(zero_filled, " $", "Z")
    fast_path = F.when(text.rlike(_PLAIN_MINUTE), F.concat(text, F.lit(":00Z")))
    return fast_path.when(text.rlike(_ISO_8601), with_zone).try_cast("timestamp")
