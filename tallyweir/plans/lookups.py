"""Plans for querying raw events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import attributes, lookups
from tallyweir.plans.defaults import NOW
from tallyweir.sources.inputs import read_input

DAY_AGO = NOW - timedelta(days=1)
WEEK_AGO = NOW - timedelta(days=7)


def raw_events_window(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = NOW,
    since: datetime | None = None,
    until: datetime | None = None,
    event_type: str = "",
    actor_id: str = "",
    source: str = "",
    limit: int = 100,
) -> DataFrame:
    """Return the latest matching events in a window of at most one hour (default: the last hour)."""
    events_df = read_input(spark, sf_dir, "events_raw")
    return lookups.get_latest_raw_events(
        events_df,
        as_of,
        limit,
        since=since,
        until=until,
        event_type=event_type,
        actor_id=actor_id,
        source=source,
    )


def filter_raw(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = NOW,
    since: datetime | None = None,
    until: datetime | None = None,
    event_type: str = "",
    actor_id: str = "",
    source: str = "",
) -> DataFrame:
    """Return all matching events in the same window as `raw_events_window`, without sorting or a limit."""
    events_df = read_input(spark, sf_dir, "events_raw")
    return lookups.filter_raw(
        events_df, as_of, since, until, event_type, actor_id, source
    )


def events_last_24h(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = NOW,
    view: str = "v_events_last_24h",
) -> DataFrame:
    """Return the last 24 hours' counts and min/max timestamps per type and source, also as the temp view `view`."""
    summary_df = lookups.summarize_last_24h(
        read_input(spark, sf_dir, "events_raw"), as_of
    )
    summary_df.createOrReplaceTempView(view)
    return summary_df


def daily_counts_by_type(
    spark: SparkSession,
    sf_dir: str,
    since: datetime = NOW - timedelta(days=3),
    until: datetime = NOW,
) -> DataFrame:
    """Count events per day and type in a time range, without using the rollup."""
    return lookups.count_by_day_and_type(
        read_input(spark, sf_dir, "events_raw"), since, until
    )


def actor_history(
    spark: SparkSession,
    sf_dir: str,
    actor_id: str = "svc_uptime_probe",
    since: datetime = WEEK_AGO,
    limit: int = 100,
) -> DataFrame:
    """Return the most recent events for one actor."""
    return lookups.actor_history(
        read_input(spark, sf_dir, "events_raw"), actor_id, since, limit
    )


def recent_events_per_actor(
    spark: SparkSession, sf_dir: str, since: datetime = WEEK_AGO, limit: int = 100
) -> DataFrame:
    """Return the most recent events for each actor, as a lookup table for support."""
    return lookups.recent_events_per_actor(
        read_input(spark, sf_dir, "events_raw"), since, limit
    )


def events_of_type(
    spark: SparkSession,
    sf_dir: str,
    event_type: str = "screen_opened",
    since: datetime = DAY_AGO,
    limit: int = 500,
) -> DataFrame:
    """Return the earliest events of the given type at or after `since`."""
    return lookups.events_of_type(
        read_input(spark, sf_dir, "events_raw"), event_type, since, limit
    )


def filter_by_attribute(
    spark: SparkSession, sf_dir: str, key: str = "region", value: str = "coast-2"
) -> DataFrame:
    """Return all events whose attribute `key` equals the string `value`."""
    return attributes.filter_by_attribute(
        read_input(spark, sf_dir, "events_raw"), key, value
    )


def event_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and distinct ids in the event table."""
    return lookups.event_count(read_input(spark, sf_dir, "events_raw"))
