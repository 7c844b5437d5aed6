"""UTC time arithmetic that is independent of the session time zone.

Observation times are instants (`timestamp`); load and arrival times are UTC wall-clock times
(`timestamp_ntz`). Spark's casts and calendar functions use the session time zone, so these
helpers work with epoch offsets instead.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
_PLAIN_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def literal(dt: datetime | None) -> Column:
    """Return a timestamp literal, or a null timestamp for None."""
    epoch_micros = None if dt is None else to_micros(as_utc(dt) - EPOCH)
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def to_timestamp_ntz(instant: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _ntz_epoch())


def to_instant(timestamp_ntz: Column) -> Column:
    return F.timestamp_seconds((timestamp_ntz - _ntz_epoch()).cast("decimal(18,6)"))


def slot(instant: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index: the number of whole intervals from the epoch to `instant`."""
    return F.floor(F.unix_seconds(instant) / interval.total_seconds())


def slot_start(slot_index: Column, interval: timedelta) -> Column:
    return F.timestamp_micros(slot_index * to_micros(interval))


def floor_to(instant: Column | str, interval: timedelta) -> Column:
    return slot_start(slot(instant, interval), interval)


def micros_past_hour(instant: Column | str) -> Column:
    """Return the microseconds since the start of the hour."""
    return F.pmod(F.unix_micros(instant), F.lit(to_micros(HOUR)))


def on_the_hour(instant: Column | str) -> Column:
    return micros_past_hour(instant) == 0


def hour_of_day(instant: Column | str) -> Column:
    return F.pmod(slot(instant, HOUR), F.lit(24)).cast("int")


def date_of(instant: Column | str) -> Column:
    return F.date_from_unix_date(slot(instant, DAY).cast("int"))


def is_on_dates(instant: str, dates: Collection[date]) -> Column:
    """Check if `instant` falls on one of `dates`, with a range for Parquet predicate pushdown."""
    if not dates:
        return F.lit(False)
    start = datetime.combine(min(dates), time.min)
    end = datetime.combine(max(dates), time.max)
    return F.col(instant).between(literal(start), literal(end)) & date_of(instant).isin(
        *dates
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def day_name(day: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(day))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional multiple of `unit`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def parse_iso(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` followed by `Z` or an offset; return null for other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_plain_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC; return null for other input."""
    return F.when(
        text.rlike(_PLAIN_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def _ntz_epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")
