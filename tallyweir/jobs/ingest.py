"""The write path: from bulk requests to the message log, and from messages to the event table.

Passing a `batch` makes a job idempotent and safe to retry: each table commits that batch only once.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.times import timestamp_literal
from tallyweir.operators.messages import (
    build_dead_letter_struct,
    build_event_struct,
    encode_messages,
    validate_messages,
)
from tallyweir.operators.requests import (
    HTTP_ACCEPTED,
    ARRIVAL_ORDER,
    BYPASS_QUEUE_MODE,
    MAX_EVENTS_PER_REQUEST,
    QUEUE_MODE,
    REJECTED_REQUEST_COLUMNS,
    accepted_events,
    validate_submitted_events,
    map_retries_to_first_request,
    classify_requests,
    receipts,
    refused_requests,
)
from tallyweir.session import broadcast_if_small, materialize, run_concurrently
from tallyweir.sources.commits import BatchId
from tallyweir.sources.table import REJECTED, TableLayout
from tallyweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECEIPTS = TableLayout(
    "receipts",
    "request_no BIGINT, status INT, queued BIGINT, client_request_id STRING, request_id STRING, mode STRING, "
    "stream_len BIGINT",
)
LOAD_RECEIPTS = TableLayout(
    "load_receipts",
    "load_no INT, request_no BIGINT, request_id STRING, queued BIGINT, stream_len BIGINT",
)
DELIVERED_IDS = TableLayout(
    "delivered_ids", "request_id STRING, load_no INT", sort_by=("request_id",)
)
REJECTED_REQUESTS = TableLayout(
    "refused_requests",
    "request_no BIGINT, received_at TIMESTAMP, status INT, reason STRING, body STRING",
)
INVALID_EVENTS = TableLayout(
    "invalid_events", "request_no BIGINT, event_index INT, errors STRING, text STRING"
)
MALFORMED_BODIES = TableLayout("unreadable_bodies", "request_no BIGINT, body STRING")

MESSAGES_CHECKPOINT_KEY = "messages_version"


class StoredMessageCounts(NamedTuple):
    """Counts of messages inserted as events and quarantined as dead letters."""

    inserted: int
    quarantined: int


def accept_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    batch: BatchId | None = None,
    allow_bypass: bool = True,
) -> int:
    """Enqueue events from valid requests, store rejected requests, and write a receipt for every request.

    Events from requests that ask to bypass the queue are written directly to the event table, unless
    `allow_bypass` is False. Returns the number of messages enqueued.
    """
    judged = _validate_and_materialize(requests, max_events)
    if not allow_bypass:
        judged = judged.replace(BYPASS_QUEUE_MODE, QUEUE_MODE, "mode")
    rejected_count = warehouse.table(REJECTED_REQUESTS).append(
        refused_requests(judged), batch
    )
    writes = [
        partial(_enqueue, judged.where(col("mode") == QUEUE_MODE), warehouse, batch)
    ]
    if allow_bypass:
        bypass_events = accepted_events(judged.where(col("mode") == BYPASS_QUEUE_MODE))
        writes.append(partial(append_events, bypass_events, warehouse, as_of, batch))
    (queued_count, length_before), *_ = run_concurrently(warehouse.spark, *writes)
    # Write receipts last, because they acknowledge that the events are durably stored.
    receipt_count = warehouse.table(RECEIPTS).append(
        receipts(judged, length_before), batch
    )
    log.info(
        "%d requests judged, %d refused, %d messages queued",
        receipt_count,
        rejected_count,
        queued_count,
    )
    return queued_count


def ingest_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    batch: BatchId | None = None,
) -> int:
    """Store events from valid requests directly, bypassing the message log. Returns the number of events written."""
    rejection = when(
        col("status") != HTTP_ACCEPTED, struct(*REJECTED_REQUEST_COLUMNS)
    ).alias(REJECTED)
    routed_df = (
        classify_requests(requests, max_events)
        .select(
            "request_no",
            rejection,
            posexplode_outer("events").alias("event_index", "event"),
        )
        .select(
            "request_no",
            REJECTED,
            "event_index",
            "event.*",
            timestamp_literal(as_of).alias("ingested_at"),
        )
    )
    written_count, rejected_count = warehouse.events.append_or_reject(
        routed_df, warehouse.table(REJECTED_REQUESTS), batch
    )
    log.info(
        "%d events written to %s, %d requests refused",
        written_count,
        warehouse.events.path,
        rejected_count,
    )
    return written_count


def ingest_load(
    requests: DataFrame,
    warehouse: Warehouse,
    load_no: int,
    max_events: int = MAX_EVENTS_PER_REQUEST,
) -> None:
    """Enqueue one incremental load, deduplicating by request id within the load and against earlier loads.

    Load numbers must increase. Every accepted request gets a receipt in `LOAD_RECEIPTS`.
    """
    batch = BatchId("load", load_no)
    delivered_ids_table = warehouse.table(DELIVERED_IDS)
    judged = _validate_and_materialize(requests, max_events)
    warehouse.table(REJECTED_REQUESTS).append(refused_requests(judged), batch)

    # Exclude this load's own ids: they are present only if a previous attempt was interrupted.
    seen_ids = delivered_ids_table.read().where(col("load_no") < load_no)
    new_requests = materialize(
        map_retries_to_first_request(judged)
        .where("queued > 0")
        .join(seen_ids, "request_id", "left_anti")
    )
    queued_counts = broadcast_if_small(new_requests.select("request_no", "queued"))
    accepted_df = (
        judged.where(col("status") == HTTP_ACCEPTED)
        .drop("queued")
        .join(queued_counts, "request_no", "left")
    )
    accepted_df = accepted_df.withColumns(
        {"queued": zeroifnull("queued"), "mode": lit(QUEUE_MODE)}
    )

    _, length_before = _enqueue(accepted_df.where("queued > 0"), warehouse, batch)
    delivered_ids_table.append(
        new_requests.where("request_id IS NOT NULL").withColumn(
            "load_no", lit(load_no)
        ),
        batch,
    )
    load_columns = {"load_no": lit(load_no), "request_id": col("client_request_id")}
    warehouse.table(LOAD_RECEIPTS).append(
        receipts(accepted_df, length_before).withColumns(load_columns), batch
    )


def ingest_deduplicated_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    batch: BatchId | None = None,
) -> DataFrame:
    """Store events from only the first accepted request per id. Returns the `map_retries_to_first_request` result."""
    judged = _validate_and_materialize(requests, max_events)
    retry_mapping = map_retries_to_first_request(judged)
    retries = broadcast_if_small(
        retry_mapping.where(col("request_no") != col("kept_request_no")).select(
            "request_no"
        )
    )
    append_events(
        accepted_events(judged.join(retries, "request_no", "left_anti")),
        warehouse,
        as_of,
        batch,
    )
    return retry_mapping


def append_events(
    events: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    batch: BatchId | None = None,
) -> int:
    """Append events to the event table, adding a sequential `id` and `ingested_at` if they are missing."""
    if "ingested_at" not in events.columns:
        events = events.withColumn("ingested_at", timestamp_literal(as_of))
    written_count = warehouse.events.append(events, batch)
    log.info("%d events written to %s", written_count, warehouse.events.path)
    return written_count


def audit_events(
    requests: DataFrame, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    """Return each submitted event's validation errors, and store invalid events and malformed bodies for inspection."""
    validated_df = materialize(validate_submitted_events(requests))
    is_event = col("event_index").isNotNull()
    malformed_df = validated_df.where(~is_event).withColumnRenamed("text", "body")
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table(INVALID_EVENTS).append,
            validated_df.where(col("errors") != ""),
            batch,
        ),
        partial(warehouse.table(MALFORMED_BODIES).append, malformed_df, batch),
    )
    return validated_df.where(is_event).drop("text")


def store_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    batch: BatchId | None = None,
) -> StoredMessageCounts:
    """Append decodable messages to the event table and the rest to the dead-letter table."""
    routed_df = validate_messages(messages).select(
        when(isnull("flaw"), build_event_struct(as_of)).alias("event"),
        when(isnotnull("flaw"), build_dead_letter_struct("flaw", as_of)).alias(
            REJECTED
        ),
    )
    routed_df = routed_df.select("event.*", REJECTED)
    inserted_count, quarantined_count = warehouse.events.append_or_reject(
        routed_df, warehouse.dead_letters, batch
    )
    log.info("%d messages stored, %d quarantined", inserted_count, quarantined_count)
    return StoredMessageCounts(inserted_count, quarantined_count)


def store_queued_messages(warehouse: Warehouse, as_of: datetime) -> None:
    """Store messages appended to the warehouse's message log since the last checkpoint, one version at a time."""
    checkpoint_version = warehouse.events.snapshot().progress.get(
        MESSAGES_CHECKPOINT_KEY, 0
    )
    for version in range(
        checkpoint_version + 1, warehouse.messages.snapshot().version + 1
    ):
        store_messages(
            warehouse.messages.read_appended([version]),
            warehouse,
            as_of,
            BatchId(MESSAGES_CHECKPOINT_KEY, version),
        )


def _validate_and_materialize(requests: DataFrame, max_events: int) -> DataFrame:
    """Validate requests and materialize them in shared storage for reuse across writes.

    The `body` of an accepted request is set to null because its content is already in `events`.
    """
    judged = classify_requests(requests, max_events)
    return materialize(
        judged.withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def _enqueue(
    judged: DataFrame, warehouse: Warehouse, batch: BatchId | None
) -> tuple[int, int]:
    """Append events to the message log in arrival order. Returns the number appended and the log's previous length."""
    snapshot = warehouse.messages.snapshot()
    log_length = warehouse.messages.count(snapshot)
    if snapshot.has_batch(batch):
        return 0, log_length - warehouse.messages.commits.of_batch(batch).rows
    events = accepted_events(judged.orderBy(*ARRIVAL_ORDER)).withColumnRenamed(
        "received_at", "enqueued_at"
    )
    return warehouse.messages.append(encode_messages(events), batch), log_length
