"""Optional filters shared by reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.functions.times import as_utc, timestamp_literal, in_date_range


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return the rows whose columns exactly match the given values. None and empty-string filters are ignored."""
    for column, value in filters.items():
        if value:
            df = df.where(col(column) == value)
    return df


def filter_rollup(
    rollup: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    event_type: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Filter rollup rows by inclusive date range, event type and source. Each filter is optional."""
    if start_date:
        rollup = rollup.where(col("day") >= start_date)
    if end_date:
        rollup = rollup.where(col("day") <= end_date)
    return filter_by_values(rollup, event_type=event_type, source=source)


def filter_time_range(
    events: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return the events with `since <= timestamp < until`.

    Spark can't prune day partitions from a timestamp predicate, so the `day` column is also filtered if present.
    """
    if since:
        events = events.where(col("timestamp") >= timestamp_literal(since))
    if until:
        events = events.where(col("timestamp") < timestamp_literal(until))
    if "day" in events.columns:
        events = filter_rollup(events, *get_day_bounds(since, until))
    return events


def filter_day_range(
    events: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return the events in an inclusive range of UTC days."""
    if "day" in events.columns:
        return filter_rollup(events, first_day, last_day)
    return events.where(in_date_range(first_day, last_day))


def get_day_bounds(
    since: datetime | None, until: datetime | None
) -> tuple[date | None, date | None]:
    """Return the first and last UTC days that overlap `[since, until)`."""
    return (
        since and as_utc(since).date(),
        until and (as_utc(until) - timedelta.resolution).date(),
    )
