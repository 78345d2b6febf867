"""Event serialization for the message log, and recovery of pending and dead-lettered messages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.functions.json import parse_object
from tallyweir.functions.text import has_valid_length, strip
from tallyweir.functions.times import format_iso, timestamp_literal, parse_iso
from tallyweir.operators.requests import MAX_NAME_LENGTHS
from tallyweir.schemas import EVENT_FIELDS


@dataclass(frozen=True)
class RecoveryRules:
    """Recovery settings for unacknowledged messages: group, claiming consumer, idle timeout and delivery limit."""

    group: str = "batch_workers"
    consumer: str = "worker-1"
    min_idle: timedelta = timedelta(minutes=5)
    max_attempts: int = 3


def encode_messages(events: DataFrame) -> DataFrame:
    """Encode events as messages by formatting `timestamp` as an ISO-8601 string. Other columns are unchanged."""
    return events.withColumn("timestamp", format_iso("timestamp"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add `event_time` and `flaw`, which holds the decoding error or null for a valid message.

    Name fields are not checked here because they were validated before the message was queued.
    """
    with_event_time = with_expensive_column(
        messages, "event_time", parse_iso(col("timestamp"))
    )
    parsed, attributes = parse_object(with_event_time, "attributes")
    validation_error = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in EVENT_FIELDS)),
            "missing_field",
        )
        .when(col("event_time").isNull(), "bad_timestamp")
        .when(~attributes.is_object(), "bad_attributes")
    )
    return parsed.select(*with_event_time.columns, validation_error.alias("flaw"))


def build_event_struct(ingested_at: datetime) -> Column:
    """Build an event struct from a validated message, adding the ingestion timestamp."""
    timestamp = col("event_time").alias("timestamp")
    return struct(
        "message_id",
        *MAX_NAME_LENGTHS,
        timestamp,
        "attributes",
        timestamp_literal(ingested_at).alias("ingested_at"),
    )


def build_dead_letter_struct(reason_col: str, dead_at: datetime) -> Column:
    """Build a dead letter struct from a message's unchanged fields and the reason in `reason_col`."""
    original_id = col("message_id").alias("_original_id")
    return struct(
        timestamp_literal(dead_at).alias("dead_at"),
        *EVENT_FIELDS,
        original_id,
        col(reason_col).alias("_reason"),
    )


def decode_valid_messages(validated: DataFrame, ingested_at: datetime) -> DataFrame:
    """Decode the messages that passed validation into events."""
    return (
        validated.where(isnull("flaw"))
        .select(build_event_struct(ingested_at).alias("event"))
        .select("event.*")
    )


def to_dead_letters(
    messages: DataFrame, reason_col: str, dead_at: datetime
) -> DataFrame:
    """Convert messages with a non-null `reason_col` to dead letters."""
    return (
        messages.where(isnotnull(reason_col))
        .select(build_dead_letter_struct(reason_col, dead_at).alias("letter"))
        .select("letter.*")
    )


def triage_pending(
    pending: DataFrame, messages: DataFrame, as_of: datetime, rules: RecoveryRules
) -> DataFrame:
    """Assign a recovery action to each of a consumer group's unacknowledged messages.

    `action` is 'gone' if the message is no longer in the log, 'wait' if its consumer may still be
    processing it, 'dead' if it has reached the delivery limit, and 'claim' otherwise.
    """
    group_pending = pending.where(col("group_name") == rules.group)
    # Filter the log with a semi join first so a small pending list can be joined without shuffling the log.
    retained_messages = messages.join(group_pending, "message_id", "left_semi").select(
        "message_id", *EVENT_FIELDS, lit(True).alias("held")
    )
    action = col("action")
    action_expr = (
        when(col("held").isNull(), "gone")
        .when(
            col("last_delivered_at") > timestamp_literal(as_of - rules.min_idle), "wait"
        )
        .when(col("times_delivered") >= rules.max_attempts, "dead")
        .otherwise("claim")
    )
    return (
        group_pending.join(retained_messages, "message_id", "left")
        .withColumn("action", action_expr)
        .withColumn(
            "owner",
            when(action == "wait", col("consumer")).when(
                action == "claim", rules.consumer
            ),
        )
        .withColumn(
            "reason",
            when(action == "dead", f"exceeded {rules.max_attempts} delivery attempts"),
        )
        .drop("held")
    )


def apply_pending_triage(
    pending: DataFrame, triaged: DataFrame, as_of: datetime, rules: RecoveryRules
) -> DataFrame:
    """Return the pending list after applying the triage actions. A claim counts as a new delivery."""
    is_claimed = col("action") == "claim"
    still_pending = triaged.where(col("action").isin("wait", "claim")).select(
        "message_id",
        "group_name",
        col("owner").alias("consumer"),
        when(is_claimed, timestamp_literal(as_of))
        .otherwise(col("last_delivered_at"))
        .alias("last_delivered_at"),
        (col("times_delivered") + is_claimed.cast("long")).alias("times_delivered"),
    )
    return pending.where(col("group_name") != rules.group).unionByName(still_pending)


def classify_dead_letters(dead_letters: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the latest dead letter for each message, with its fields unchanged and a replay outcome.

    `outcome` is 'skipped' if it was already replayed, 'replayed' if it now passes the same
    validation as client events, and 'still_dead' otherwise.
    """
    latest = (
        dead_letters.groupBy(col("_original_id").alias("original_id"))
        .agg(max_by(struct("dead_id", *EVENT_FIELDS), "dead_id").alias("letter"))
        .select("original_id", "letter.*")
    )
    replayed_ids = replayed.select("original_id", lit(True).alias("done")).distinct()
    outcome = (
        when(col("done"), "skipped")
        .when(col("flaw").isNull(), "replayed")
        .otherwise("still_dead")
    )
    return (
        validate_messages(latest)
        .withColumn("flaw", coalesce("flaw", *_build_name_checks()))
        .join(replayed_ids, "original_id", "left")
        .withColumn("outcome", outcome)
        .drop("done")
    )


def normalize_replayed_events(validated: DataFrame) -> DataFrame:
    """Prepare valid dead letters for replay by stripping name fields and setting `timestamp` to the parsed event time."""
    return validated.withColumns(
        {
            "timestamp": col("event_time"),
            **{name: strip(name) for name in MAX_NAME_LENGTHS},
        }
    )


def _build_name_checks() -> list[Column]:
    return [
        when(~has_valid_length(strip(name), max_length), f"bad_{name}")
        for name, max_length in MAX_NAME_LENGTHS.items()
    ]
