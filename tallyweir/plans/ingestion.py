"""Plans for ingesting bulk requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import ingest
from tallyweir.jobs.rollup import catch_up_rollup
from tallyweir.operators import requests
from tallyweir.operators.reports import build_daily_report
from tallyweir.operators.requests import MAX_EVENTS_PER_REQUEST
from tallyweir.plans.defaults import NOW, get_input_batch_id
from tallyweir.schemas import EVENT_COLUMNS
from tallyweir.sources.inputs import read_requests
from tallyweir.sources.warehouse import Warehouse


def accept_bulk_requests(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    as_of: datetime = NOW,
) -> DataFrame:
    """Accept or reject each request as a whole, enqueue the accepted events and return one receipt per request."""
    warehouse = Warehouse(spark, output)
    ingest.accept_requests(
        read_requests(spark, sf_dir),
        warehouse,
        as_of,
        max_events,
        get_input_batch_id(sf_dir, "bulk_requests"),
    )
    return warehouse.table(ingest.RECEIPTS).read().drop("stream_len")


def ingest_requests_to_table(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    as_of: datetime = NOW,
) -> DataFrame:
    """Write the events of all valid requests to the day-partitioned event table and return its contents."""
    warehouse = Warehouse(spark, output)
    ingest.ingest_requests(
        read_requests(spark, sf_dir),
        warehouse,
        as_of,
        max_events,
        get_input_batch_id(sf_dir, "bulk_requests"),
    )
    return warehouse.events.read().select(
        "request_no", "event_index", *EVENT_COLUMNS, "day"
    )


def requests_to_daily_report(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Process requests through the message log, event table and rollup, and return the daily report."""
    warehouse = Warehouse(spark, output)
    batch_id = get_input_batch_id(sf_dir, "bulk_requests")
    ingest.accept_requests(
        read_requests(spark, sf_dir),
        warehouse,
        as_of,
        batch=batch_id,
        allow_bypass=False,
    )
    ingest.store_queued_messages(warehouse, as_of)
    catch_up_rollup(warehouse, as_of)
    return build_daily_report(warehouse.rollup.read())


def deduplicate_requests(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Ingest requests deduplicated by request id, and map each accepted request to the one retained."""
    batch_id = get_input_batch_id(sf_dir, "bulk_requests")
    return ingest.ingest_deduplicated_requests(
        read_requests(spark, sf_dir), Warehouse(spark, output), as_of, batch=batch_id
    )


def validate_events(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation errors for each submitted event, and quarantine invalid events for inspection."""
    return ingest.audit_events(
        read_requests(spark, sf_dir),
        Warehouse(spark, output),
        get_input_batch_id(sf_dir, "bulk_requests"),
    )


def validate_requests(
    spark: SparkSession, sf_dir: str, max_events: int = MAX_EVENTS_PER_REQUEST
) -> DataFrame:
    """Dry-run ingestion and return each request's status and first rejection reason, if any."""
    return requests.classify_requests(read_requests(spark, sf_dir), max_events).select(
        "request_no", "status", "reason"
    )


def normalize_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the events of valid requests for storage: trim whitespace, convert to UTC and populate attributes."""
    return requests.accepted_events(
        requests.classify_requests(read_requests(spark, sf_dir))
    ).drop("received_at")


def ingest_receipts(spark: SparkSession, sf_dir: str, log_length: int = 0) -> DataFrame:
    """Return the receipt for each accepted request, with the cumulative message log length."""
    return requests.build_receipts_with_log_length(
        requests.classify_requests(read_requests(spark, sf_dir)), log_length
    )
