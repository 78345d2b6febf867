"""Streaming ingestion: requests into the message log, and messages into the event table."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct

from tallyweir.functions.times import Clock, as_utc, utc_now
from tallyweir.jobs.ingest import StoredMessageCounts, accept_requests, store_messages
from tallyweir.operators.messages import validate_messages
from tallyweir.operators.requests import MAX_EVENTS_PER_REQUEST
from tallyweir.operators.skew import order_within_groups
from tallyweir.session import new_checkpoint_path
from tallyweir.sources.commits import BatchId
from tallyweir.sources.files import FileSystem
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming.runner import AVAILABLE_NOW, TriggerConfig, Source, run_stream

# Typical number of messages per flush.
BATCH_SIZE = 500

# The last four columns are only populated for chunked flushes.
FLUSH_METRICS_SCHEMA = (
    "batch_no BIGINT, flushed_at TIMESTAMP, inserted BIGINT, quarantined BIGINT, seconds DOUBLE, rate DOUBLE, "
    "first_id BIGINT, last_id BIGINT, messages BIGINT, lag BIGINT"
)

# A chunk's batch number holds the chunk index in this many low bits and the micro-batch number in the high bits.
_CHUNK_INDEX_BITS = 32


def ingest_request_stream(
    requests: Source,
    warehouse: Warehouse,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Validate incoming requests and append all events of each accepted request to the message log."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        accept_requests(
            batch_df, warehouse, utc_now(), max_events, batch_id, allow_bypass=False
        )

    run_stream(requests, warehouse, "accept_requests", process_batch, pace)


def ingest_message_stream(
    messages: Source,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: Clock = utc_now,
    batch_size: int | None = None,
) -> None:
    """Store incoming messages. Undecodable messages are dead-lettered without blocking the stream."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        flush_in_chunks(batch_df, warehouse, batch_id, batch_size, clock)

    run_stream(messages, warehouse, "ingest_messages", process_batch, pace)


def flush_in_chunks(
    messages: DataFrame,
    warehouse: Warehouse,
    batch_id: BatchId,
    batch_size: int | None,
    clock: Clock,
) -> None:
    """Store a micro-batch in `message_id` order, in chunks of `batch_size` messages, regardless of input file size.

    If `batch_size` is None, the batch is flushed at once. An interrupted batch resumes with its original chunk size.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError("batch_size must be at least 1.")
    spark = warehouse.spark
    batch_size_path = (
        f"{warehouse.checkpoint('batch_sizes')}/{batch_id.writer}-{batch_id.number}"
    )
    if not warehouse.files.publish_text(batch_size_path, json.dumps(batch_size)):
        batch_size = json.loads(warehouse.files.read_text(batch_size_path))
    if batch_size is None:
        return flush(messages, warehouse, batch_id, clock)

    # Stage a sorted copy so that each flush reads only its own row range.
    staging_path = new_checkpoint_path(spark)
    numbered = order_within_groups(messages, [], ["message_id"]).numbered("place").rows
    numbered.write.parquet(staging_path)
    staged_df = spark.read.schema(numbered.schema).parquet(staging_path)
    chunks = staged_df.groupBy(
        expr(f"(place - 1) DIV {batch_size}").alias("piece")
    ).agg(
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
        count("*").alias("messages"),
        (staged_df.count() - F.max("place")).alias("lag"),
    )
    for chunk_index, chunk_stats in (
        chunks.orderBy("piece")
        .select("piece", struct(*chunks.columns[1:]))
        .toLocalIterator()
    ):
        chunk_df = staged_df.where(
            col("place").between(
                chunk_index * batch_size + 1, (chunk_index + 1) * batch_size
            )
        )
        chunk_batch_id = BatchId(
            f"{batch_id.writer}-pieces",
            batch_id.number << _CHUNK_INDEX_BITS | chunk_index,
        )
        flush(chunk_df, warehouse, chunk_batch_id, clock, chunk_stats.asDict())
    FileSystem(spark, staging_path).delete_folder(staging_path)


def flush(
    messages: DataFrame,
    warehouse: Warehouse,
    batch_id: BatchId,
    clock: Clock,
    chunk_stats: dict | None = None,
) -> None:
    """Store messages in a single flush, then record row counts, duration and throughput."""
    metrics_path = (
        f"{_get_flush_metrics_path(warehouse)}/{batch_id.writer}-{batch_id.number}.json"
    )
    if warehouse.files.exists(metrics_path):
        return
    start_time, as_of = time.monotonic(), clock()
    is_resumed = any(
        table.snapshot().has_batch(batch_id)
        for table in (warehouse.dead_letters, warehouse.events)
    )
    counts = store_messages(messages, warehouse, as_of, batch_id)
    if is_resumed:
        counts = StoredMessageCounts(
            *validate_messages(messages)
            .agg(count_if(isnull("flaw")), count("flaw"))
            .first()
        )
    elapsed_seconds = time.monotonic() - start_time
    metrics = {
        "batch_no": batch_id.number,
        "flushed_at": as_utc(as_of).isoformat(),
        **counts._asdict(),
        "seconds": elapsed_seconds,
        "rate": counts.inserted / elapsed_seconds if elapsed_seconds else 0.0,
        **(chunk_stats or {}),
    }
    # Write the file directly to avoid launching a Spark job for one JSON line.
    warehouse.files.publish_text(metrics_path, json.dumps(metrics))


def read_flush_history(warehouse: Warehouse) -> DataFrame:
    """Return the row counts, duration and throughput of every flush into the warehouse."""
    warehouse.files.make_folder(_get_flush_metrics_path(warehouse))
    return warehouse.spark.read.schema(FLUSH_METRICS_SCHEMA).json(
        _get_flush_metrics_path(warehouse)
    )


def read_flush_ledger(warehouse: Warehouse) -> DataFrame:
    """Return chunked flushes numbered in log order, with their message id range, counts and remaining `lag`."""
    numbered = order_within_groups(
        read_flush_history(warehouse).where("messages IS NOT NULL"), [], ["first_id"]
    ).numbered("flush_no")
    return numbered.rows.selectExpr(
        "int(flush_no) AS flush_no",
        "first_id",
        "last_id",
        "messages",
        "inserted AS stored",
        "quarantined",
        "lag",
    )


def _get_flush_metrics_path(warehouse: Warehouse) -> str:
    return f"{warehouse.path}/flushes"
