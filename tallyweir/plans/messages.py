"""Plans for the message log and its dead-letter queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import ingest, recovery
from tallyweir.jobs.exports import export_messages
from tallyweir.operators.messages import (
    RecoveryRules,
    decode_valid_messages,
    validate_messages,
)
from tallyweir.plans.defaults import NOW, get_input_batch_id
from tallyweir.schemas import EVENT_COLUMNS, EVENT_FIELDS
from tallyweir.sources.inputs import read_input, read_messages
from tallyweir.sources.warehouse import Warehouse


def encode_messages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored events as string-valued messages in JSON Lines format and read them back."""
    return export_messages(
        read_input(spark, sf_dir, "events_raw"), Warehouse(spark, output)
    )


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the log's valid messages into typed events."""
    return decode_valid_messages(
        validate_messages(read_messages(spark, sf_dir)), NOW
    ).drop("ingested_at")


def append_events(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Append the log's valid messages to the event table with serial ids and return the table's contents."""
    warehouse = Warehouse(spark, output)
    events_df = decode_valid_messages(
        validate_messages(read_messages(spark, sf_dir)), as_of
    )
    ingest.append_events(
        events_df, warehouse, as_of, get_input_batch_id(sf_dir, "stream_messages")
    )
    return warehouse.events.read().select("message_id", *EVENT_COLUMNS, "day")


def quarantine_bad_messages(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Split the message log into typed events and dead letters, and return the dead letters."""
    warehouse = Warehouse(spark, output)
    ingest.store_messages(
        read_messages(spark, sf_dir),
        warehouse,
        as_of,
        get_input_batch_id(sf_dir, "stream_messages"),
    )
    return warehouse.dead_letters.read().select(
        "_original_id", "_reason", *EVENT_FIELDS
    )


def recover_pending_messages(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    as_of: datetime = NOW,
    group: str = RecoveryRules.group,
) -> DataFrame:
    """Claim or dead-letter a consumer group's unacknowledged messages and return the action for each."""
    warehouse = Warehouse(spark, output)
    pending_df = read_input(spark, sf_dir, "pending_entries")
    warehouse.table(recovery.PENDING_ENTRIES).append(
        pending_df, get_input_batch_id(sf_dir, "pending_entries")
    )
    messages_df = read_input(spark, sf_dir, "stream_messages")
    return recovery.recover_pending(messages_df, warehouse, as_of, RecoveryRules(group))


def replay_dead_letters(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Replay each valid dead letter to the log once and return the outcome for every dead-lettered message."""
    warehouse = Warehouse(spark, output)
    replayed_df = read_input(spark, sf_dir, "replayed_letters")
    warehouse.table(recovery.REPLAYED_DEAD_LETTERS).append(
        replayed_df, get_input_batch_id(sf_dir, "replayed_letters")
    )
    return recovery.replay_dead_letters(
        read_input(spark, sf_dir, "dead_letters"), warehouse, as_of
    )
