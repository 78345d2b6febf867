"""Streaming aggregate tables.

Each micro-batch is aggregated independently. The partial aggregates can be merged in any order, so the result
doesn't depend on batch boundaries or late data. Except for the rollup, tables are append-only and merged on read:
each has a reader function that is safe to call while the stream is running.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, window

from tallyweir.functions.times import Clock, floor_time, utc_now
from tallyweir.jobs.coverage import Coverage
from tallyweir.operators.attributes import with_string_attributes
from tallyweir.operators.logs import alert_lines
from tallyweir.operators.rollup import daily_counts, merge_add
from tallyweir.session import cached
from tallyweir.sources.commits import BatchId
from tallyweir.sources.merging import append_partial_aggregates, filter_new_rows, upsert
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import Warehouse, make_weekly_layout
from tallyweir.streaming.runner import AVAILABLE_NOW, TriggerConfig, Source, run_stream

TRAILING_24H_LAYOUT = make_weekly_layout(
    "trailing_24h",
    "window_start TIMESTAMP, event_type STRING, source STRING, event_count BIGINT, "
    "earliest TIMESTAMP, latest TIMESTAMP",
    "window_start",
)
LOG_ALERTS_LAYOUT = make_weekly_layout(
    "log_alerts",
    "window_start TIMESTAMP, host STRING, phrase STRING, line_count BIGINT, first_at TIMESTAMP, last_at TIMESTAMP",
    "window_start",
)
ALERT_LINES_LAYOUT = make_weekly_layout(
    "alert_lines",
    "line_id BIGINT, host STRING, logged_at TIMESTAMP, phrase STRING",
    "logged_at",
)

PROFILE_SCHEMA = (
    "actor_id STRING, events BIGINT, first_seen TIMESTAMP, "
    "latest STRUCT<timestamp: TIMESTAMP, id: BIGINT, event_type: STRING, source: STRING>, "
    "latest_plan STRUCT<timestamp: TIMESTAMP, id: BIGINT, plan: STRING>"
)
ACTOR_PROFILES = TableLayout("actor_profiles", PROFILE_SCHEMA, sort_by=("actor_id",))


def maintain_rollup(
    events: Source,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: Clock = utc_now,
) -> DataFrame:
    """Upsert each batch's daily counts into the rollup and return it. No other job may maintain the rollup."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        snapshot = warehouse.rollup.snapshot()
        if Coverage.is_stored_in(snapshot):
            raise ValueError(
                "Other jobs keep this rollup, so a stream could add events that it already counts."
            )
        upsert(
            warehouse.rollup,
            daily_counts(batch_df, clock()),
            merge_add,
            base=snapshot,
            batch=batch_id,
        )

    run_stream(events, warehouse, "rollup", process_batch, pace)
    return warehouse.rollup.read()


def keep_trailing_24h(
    events: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain counts and min/max timestamps per event type and source in 24-hour windows sliding every six hours."""
    table = warehouse.table(TRAILING_24H_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Pre-aggregate into six-hour buckets so that aggregates, not raw events, fan out to their four windows.
        bucket = floor_time("timestamp", timedelta(hours=6)).alias("quarter")
        bucket_counts = batch_df.groupBy(bucket, "event_type", "source").agg(
            count("*").alias("event_count"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
        window_counts = bucket_counts.withColumn(
            "window_start", window("quarter", "24 hours", "6 hours")["start"]
        )
        append_partial_aggregates(
            table, _merge_window_counts(window_counts), _merge_window_counts, batch_id
        )

    run_stream(events, warehouse, table.layout.name, process_batch, pace)
    return trailing_24h(warehouse)


def trailing_24h(warehouse: Warehouse) -> DataFrame:
    """Return the current 24-hour sliding window aggregates."""
    return _merge_window_counts(warehouse.table(TRAILING_24H_LAYOUT).read())


def maintain_log_alerts(
    logs: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count log lines containing an alert phrase per host and five-minute window, deduplicated by `line_id`."""
    alerts_table = warehouse.table(LOG_ALERTS_LAYOUT)
    counted_lines_table = warehouse.table(ALERT_LINES_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with (
            cached(alert_lines(batch_df)) as lines,
            cached(
                filter_new_rows(counted_lines_table, lines, ["line_id"], "logged_at")
            ) as new_lines,
        ):
            window_counts = new_lines.select(
                floor_time("logged_at", timedelta(minutes=5)).alias("window_start"),
                "host",
                "phrase",
                lit(1).alias("line_count"),
                col("logged_at").alias("first_at"),
                col("logged_at").alias("last_at"),
            )
            append_partial_aggregates(
                alerts_table, _merge_alerts(window_counts), _merge_alerts, batch_id
            )
            # Record lines only after their counts are committed, or a failure between the writes would lose counts.
            counted_lines_table.append(new_lines, batch_id)

    run_stream(logs, warehouse, alerts_table.layout.name, process_batch, pace)
    return log_alerts(warehouse)


def log_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the current alert phrase counts."""
    return _merge_alerts(warehouse.table(LOG_ALERTS_LAYOUT).read())


def keep_actor_profiles(
    events: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each actor's event count, first and last seen times, and latest event type, source and plan.

    The latest values are stored with their timestamp and id, so a late event never overwrites newer ones.
    Each batch writes one row per actor in that batch.
    """
    table = warehouse.table(ACTOR_PROFILES)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        profiles = with_string_attributes(batch_df, "plan").select(
            "actor_id",
            lit(1).alias("events"),
            col("timestamp").alias("first_seen"),
            struct("timestamp", "id", "event_type", "source").alias("latest"),
            when(col("plan") != "", struct("timestamp", "id", "plan")).alias(
                "latest_plan"
            ),
        )
        append_partial_aggregates(
            table, _merge_profiles(profiles), _merge_profiles, batch_id
        )

    run_stream(events, warehouse, table.layout.name, process_batch, pace)
    return actor_profiles(warehouse)


def actor_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the current actor profiles with struct columns flattened."""
    return _merge_profiles(warehouse.table(ACTOR_PROFILES).read()).selectExpr(
        "actor_id",
        "events",
        "first_seen",
        "latest.timestamp AS last_seen",
        "latest.event_type AS last_event_type",
        "latest.source AS last_source",
        "latest_plan.plan",
    )


def _merge_window_counts(spans: DataFrame) -> DataFrame:
    return spans.groupBy("window_start", "event_type", "source").agg(
        F.sum("event_count").alias("event_count"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def _merge_alerts(spans: DataFrame) -> DataFrame:
    return spans.groupBy("window_start", "host", "phrase").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("actor_id").agg(
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest").alias("latest"),
        F.max("latest_plan").alias("latest_plan"),
    )
