"""Queries on raw events. Time filters are pushed down to the scan, and limits never require a full table sort."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    desc,
    expr,
    row_number,
    shiftright,
    zeroifnull,
)

from tallyweir.functions.times import as_utc, utc_day
from tallyweir.operators.filters import filter_time_range, filter_by_values
from tallyweir.operators.ranking import check_limit, get_top_n_rows
from tallyweir.schemas import EVENT_COLUMNS

# Maximum time window and row count for a raw event lookup.
MAX_RAW_WINDOW = timedelta(hours=1)
MAX_RAW_ROWS = 5_000


def filter_raw(
    events: DataFrame,
    as_of: datetime,
    since: datetime | None = None,
    until: datetime | None = None,
    event_type: str | None = None,
    actor_id: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Return the matching events in `[since, until)`, which may span at most one hour.

    The bounds default independently: `since` to an hour before `as_of`, and `until` to `as_of`.
    A reversed window returns no rows.
    """
    since = as_utc(since or as_of - MAX_RAW_WINDOW)
    until = as_utc(until or as_of)
    if until - since > MAX_RAW_WINDOW:
        raise ValueError(
            f"A raw window may span {MAX_RAW_WINDOW} at most; the daily counts cover longer ranges."
        )
    return filter_by_values(
        filter_time_range(events, since, until),
        event_type=event_type,
        actor_id=actor_id,
        source=source,
    )


def get_latest_raw_events(
    events: DataFrame,
    as_of: datetime,
    limit: int = 100,
    **filters: datetime | str | None,
) -> DataFrame:
    """Return the latest events in a time window, numbered by `row_no`. `filters` are passed to `filter_raw`."""
    check_limit("limit", limit, MAX_RAW_ROWS)
    return get_top_n_rows(
        filter_raw(events, as_of, **filters).select(*EVENT_COLUMNS),
        _newest_first(),
        limit,
    ).drop("id")


def actor_history(
    events: DataFrame, actor_id: str, since: datetime, limit: int = 100
) -> DataFrame:
    """Return one actor's latest events at or after `since`."""
    check_limit("limit", limit, MAX_RAW_ROWS)
    actor_events = filter_time_range(events, since).where(col("actor_id") == actor_id)
    return get_top_n_rows(
        actor_events.select("id", "event_type", "timestamp"), _newest_first(), limit
    ).drop("id")


def recent_events_per_actor(
    events: DataFrame, since: datetime, limit: int = 100
) -> DataFrame:
    """Return each actor's latest events at or after `since`.

    Spark applies a window group limit of up to 1,000 in each task before the shuffle, so a
    high-volume actor does not produce a skewed partition.
    """
    check_limit("limit", limit, 1_000)
    row_no = row_number().over(Window.partitionBy("actor_id").orderBy(*_newest_first()))
    ranked = filter_time_range(events, since).select(
        "actor_id", row_no.alias("row_no"), "event_type", "timestamp"
    )
    return ranked.where(col("row_no") <= limit)


def events_of_type(
    events: DataFrame, event_type: str, since: datetime, limit: int = 500
) -> DataFrame:
    """Return the earliest events of one type at or after `since`."""
    check_limit("limit", limit, MAX_RAW_ROWS)
    matching_events = filter_time_range(events, since).where(
        col("event_type") == event_type
    )
    return get_top_n_rows(
        matching_events.select("id", "actor_id", "source", "timestamp"),
        ["timestamp", "id"],
        limit,
    ).drop("id")


def summarize_last_24h(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the event count and earliest and latest timestamps per type and source for the last 24 hours.

    Events dated after `as_of` are also included.
    """
    return (
        filter_time_range(events, as_of - timedelta(hours=24))
        .groupBy("event_type", "source")
        .agg(
            count("*").alias("event_count"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )


def count_by_day_and_type(
    events: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count events per UTC day and type in `[since, until)`."""
    return (
        filter_time_range(events, since, until).groupBy(utc_day(), "event_type").count()
    )


def event_count(events: DataFrame) -> DataFrame:
    """Count total rows and distinct IDs. A difference indicates duplicate writes.

    IDs are sequential, so packing 64 consecutive IDs into one bitmap shuffles far fewer rows than there are IDs.
    """
    id_bitmaps = events.groupBy(shiftright("id", 6)).agg(
        count("*").alias("rows"),
        expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))").alias("mask"),
    )
    return id_bitmaps.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum(bit_count("mask"))).alias("distinct_ids"),
    )


def _newest_first() -> list[Column]:
    return [desc("timestamp"), asc("id")]
