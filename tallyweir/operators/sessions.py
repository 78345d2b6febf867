"""Sessionization: group each actor's events into sessions separated by an inactivity gap.

Events are pre-aggregated into time buckets as wide as the gap, since such a bucket cannot span two
sessions. Only the buckets are then sorted. With the default gap, an actor has at most 48 buckets
per day, so window partitions stay small even for the most active actors.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, struct

from tallyweir.functions.times import floor_time, to_micros, micros_between

# Maximum inactivity gap within a session (inclusive).
SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Build partial sessions: the first and last timestamp and the event count per actor and time bucket."""
    return (
        events.groupBy(floor_time("timestamp", gap).alias("slot"), "actor_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("events"),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Merge each actor's spans into numbered sessions where they overlap or are at most `gap` apart."""
    actor_window = Window.partitionBy("actor_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        micros_between(previous_max_end, "started_at") > to_micros(gap), lit(True)
    )
    return (
        spans.withColumn("opens_session", is_new_session)
        .withColumn("session_no", count_if("opens_session").over(actor_window))
        .groupBy("actor_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            *extra_aggs,
        )
    )


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its entry and exit event types. Duplicate events are counted once."""
    deduplicated = events.select("id", "actor_id", "timestamp", "event_type").distinct()
    event_struct = struct("timestamp", "id", "event_type")
    spans = build_activity_spans(
        deduplicated,
        gap,
        F.min(event_struct).alias("first"),
        F.max(event_struct).alias("last"),
    )
    return merge_spans(
        spans,
        gap,
        F.min("first")["event_type"].alias("entry_type"),
        F.max("last")["event_type"].alias("exit_type"),
    )
