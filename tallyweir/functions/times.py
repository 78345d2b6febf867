"""Timestamp and date expressions. The session time zone is UTC, and naive datetimes are treated as UTC."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    floor,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    right,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

Clock = Callable[[], datetime]

MICROS_PER_SECOND = 1_000_000

# Epoch values above this threshold are interpreted as milliseconds.
MAX_EPOCH_SECONDS = 20_000_000_000

EPOCH_TYPE = "decimal(30,15)"

# Bounds of the years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5]\d"
ISO_PATTERN = (
    rf"\A{DATE_PATTERN}T{TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]{HOUR_MINUTE_PATTERN})?\z"
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive value as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_now() -> datetime:
    """Return the current wall-clock time in UTC."""
    return datetime.now(UTC)


def make_clock(start: datetime) -> Clock:
    """Return a clock that begins at `start` and advances in real time."""
    offset = as_utc(start) - utc_now()
    return lambda: utc_now() + offset


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that doesn't depend on the system time zone."""
    return expr(f"TIMESTAMP '{as_utc(timestamp).isoformat()}'")


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp, aliased as `day`."""
    return to_date(timestamp).alias("day")


def in_date_range(
    start_date: date | None, end_date: date | None, timestamp_col: str = "timestamp"
) -> Column:
    """Build an inclusive date range predicate on a timestamp that allows data skipping with Parquet statistics."""
    predicate = lit(True)
    if start_date:
        predicate &= col(timestamp_col) >= timestamp_literal(start_of_day(start_date))
    if end_date:
        predicate &= col(timestamp_col) <= timestamp_literal(
            datetime.combine(end_date, time.max, UTC)
        )
    return predicate


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY"))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval. Also handles timestamps before 1970."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]`, truncated to microseconds. Returns null if invalid.

    A plain cast would also accept `2024` or `12:00:00`, and it rejects offsets beyond 18 hours.
    """
    local_time = left(text, length(text) - 6).try_cast("timestamp")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    parsed = coalesce(text.try_cast("timestamp"), local_time - offset)
    # An offset can push the timestamp out of the supported range only in the years 1 and 9999.
    in_range = text.between("0002", "9999") | unix_micros(parsed).between(
        MIN_EPOCH_MICROS, MAX_EPOCH_MICROS
    )
    return when(text.rlike(ISO_PATTERN) & in_range, parsed)


def truncate_epoch(rounded: Column, text: Column) -> Column:
    """Correct an epoch value `rounded` to `EPOCH_TYPE` so it falls in the same microsecond as the original `text`."""
    # Replace digits beyond the type's scale with a single 1, so rounding can't carry into other digits.
    truncated = regexp_replace(text, r"(\.\d{14})\d*[1-9]0*\z", "$11").try_cast(
        EPOCH_TYPE
    )
    return when(rounded.isNotNull(), coalesce(truncated, rounded))


def from_epoch(epoch: Column) -> Column:
    """Convert decimal epoch seconds or milliseconds to a timestamp, or null outside the years 1 to 9999."""
    micros_per_unit = when(epoch > MAX_EPOCH_SECONDS, 1_000).otherwise(
        MICROS_PER_SECOND
    )
    epoch_micros = floor(epoch * micros_per_unit.cast("decimal(7,0)"))
    return when(
        epoch_micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS),
        timestamp_micros(epoch_micros.cast("long")),
    )


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits unless they are all zero."""
    text = date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return replace(text, lit(".000000"), lit(""))
