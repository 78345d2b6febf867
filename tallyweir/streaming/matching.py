"""Streaming deduplication, sessionization and checkout-to-payment matching.

Each micro-batch only appends partial results. Read them with `sessions` and `checkout_outcomes`,
which merge on read and are safe to call while a stream is running.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    isnull,
    when,
)

from tallyweir import schemas
from tallyweir.functions.times import floor_time, to_micros, micros_between
from tallyweir.operators.duplicates import NATURAL_KEY, deduplicate_events
from tallyweir.operators.journeys import CHECKOUT_EVENT_TYPE, PAYMENT_EVENT_TYPE
from tallyweir.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from tallyweir.operators.skew import order_within_groups
from tallyweir.session import cached
from tallyweir.sources.commits import BatchId
from tallyweir.sources.merging import (
    append_partial_aggregates,
    filter_new_rows,
    read_overlapping_time_ranges,
)
from tallyweir.sources.warehouse import Warehouse, make_daily_layout, make_weekly_layout
from tallyweir.streaming.runner import AVAILABLE_NOW, TriggerConfig, Source, run_stream

PAYMENT_DEADLINE = timedelta(minutes=30)

UNIQUE_EVENTS = make_daily_layout("unique_events", schemas.EVENTS_SCHEMA, "timestamp")
SESSIONS = make_weekly_layout(
    "sessions",
    "actor_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT",
    "started_at",
)

# Checkout and payment events seen so far; `checkout_id` is null for payments.
PURCHASE_STEPS = make_weekly_layout(
    "purchase_steps",
    "actor_id STRING, timestamp TIMESTAMP, checkout_id BIGINT",
    "timestamp",
)
CHECKOUT_OUTCOMES = make_weekly_layout(
    "checkout_outcomes",
    "checkout_id BIGINT, actor_id STRING, started_at TIMESTAMP, paid_at TIMESTAMP",
    "started_at",
)


def deduplicate_event_stream(
    events: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Store the first row per actor, event type and timestamp, no matter how late its duplicates arrive.

    Duplicates share a timestamp, so each batch is only checked against the time range it covers within each day.
    """
    table = warehouse.table(UNIQUE_EVENTS)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            deduplicate_events(batch_df.select(*schemas.EVENT_COLUMNS))
        ) as deduplicated_df:
            table.append(
                filter_new_rows(table, deduplicated_df, NATURAL_KEY, "timestamp"),
                batch_id,
            )

    run_stream(events, warehouse, table.layout.name, process_batch, pace)
    return table.read().drop("day")


def keep_sessions(
    events: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally sessionize events per actor. A late event can extend a session or merge two sessions."""
    table = warehouse.table(SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_partial_aggregates(
            table,
            _merge_sessions(build_activity_spans(batch_df, SESSION_GAP)),
            _merge_sessions,
            batch_id,
        )

    run_stream(events, warehouse, table.layout.name, process_batch, pace)
    return sessions(warehouse)


def sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions."""
    return _merge_sessions(warehouse.table(SESSIONS).read())


def keep_checkout_outcomes(
    events: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Match each checkout to its actor's first payment in the next 30 minutes, regardless of arrival order.

    Each batch is only matched against the same actors' purchase steps in the same or adjacent 30-minute buckets.
    A payment that matches an earlier checkout updates that checkout's outcome.
    """
    steps_table = warehouse.table(PURCHASE_STEPS)
    outcomes_table = warehouse.table(CHECKOUT_OUTCOMES)
    bucket = floor_time("timestamp", PAYMENT_DEADLINE)
    candidate_buckets = explode(
        array(bucket - PAYMENT_DEADLINE, bucket, bucket + PAYMENT_DEADLINE)
    ).alias("slot")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        checkout_id = when(col("event_type") == CHECKOUT_EVENT_TYPE, col("id")).alias(
            "checkout_id"
        )
        purchase_steps = batch_df.where(
            col("event_type").isin(CHECKOUT_EVENT_TYPE, PAYMENT_EVENT_TYPE)
        ).select("actor_id", "timestamp", checkout_id)
        with cached(purchase_steps.distinct()) as new_steps:
            steps_table.append(new_steps, batch_id)
            candidates = read_overlapping_time_ranges(
                steps_table, new_steps, "timestamp", PAYMENT_DEADLINE
            ).withColumn("slot", bucket)
            candidates = candidates.join(
                new_steps.select("actor_id", candidate_buckets),
                ["actor_id", "slot"],
                "left_semi",
            )
            append_partial_aggregates(
                outcomes_table, _match_payments(candidates), _merge_outcomes, batch_id
            )

    run_stream(events, warehouse, outcomes_table.layout.name, process_batch, pace)
    return checkout_outcomes(warehouse)


def checkout_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the current outcome of every checkout."""
    return _merge_outcomes(warehouse.table(CHECKOUT_OUTCOMES).read()).withColumn(
        "abandoned", isnull("paid_at")
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, SESSION_GAP).drop("session_no")


def _merge_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("checkout_id", "actor_id", "started_at").agg(
        F.min("paid_at").alias("paid_at")
    )


def _match_payments(steps: DataFrame) -> DataFrame:
    """Match checkouts to payments using a per-actor running minimum in reverse time order, avoiding a self-join."""
    is_payment = col("checkout_id").isNull()
    sort_order = [desc("timestamp"), asc_nulls_first("checkout_id")]
    steps_desc = order_within_groups(steps, ["actor_id"], sort_order, distinct=True)
    is_within_deadline = micros_between("timestamp", "next_payment") <= to_micros(
        PAYMENT_DEADLINE
    )
    return (
        steps_desc.with_running_min("next_payment", when(is_payment, col("timestamp")))
        .rows.where(~is_payment)
        .withColumns(
            {
                "started_at": col("timestamp"),
                "paid_at": when(is_within_deadline, col("next_payment")),
            }
        )
    )
