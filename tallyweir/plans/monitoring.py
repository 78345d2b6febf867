"""Plans for monitoring pipeline health."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.logs import store_logs
from tallyweir.operators import arrival, health, logs
from tallyweir.operators.requests import classify_requests
from tallyweir.plans.defaults import (
    FIRST_DAY,
    NOW,
    ROLLUP_CURSOR,
    TODAY,
    get_input_batch_id,
)
from tallyweir.sources.inputs import read_input, read_requests
from tallyweir.sources.warehouse import Warehouse


def health_alerts(
    spark: SparkSession, sf_dir: str, first_day: date = FIRST_DAY, as_of: datetime = NOW
) -> DataFrame:
    """Check the queue, dead-letter, partition and rollup metrics against their alert thresholds."""
    table_names = (
        "stream_messages",
        "consumer_groups",
        "dead_letters",
        "events_raw",
        "daily_rollup",
    )
    return health.health_alerts(
        *(read_input(spark, sf_dir, name) for name in table_names), first_day, as_of
    )


def stream_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the message log length and each consumer group's pending message count and lag."""
    table_names = ("stream_messages", "consumer_groups", "pending_entries")
    return health.stream_backlog(
        *(read_input(spark, sf_dir, name) for name in table_names)
    )


def rollup_freshness(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = ROLLUP_CURSOR + timedelta(minutes=4),
) -> DataFrame:
    """Flag the rollup as stale, overall and per source, if it was last updated more than five minutes ago."""
    return health.check_rollup_freshness(
        read_input(spark, sf_dir, "daily_rollup"), as_of
    )


def out_of_range_events(
    spark: SparkSession, sf_dir: str, first_day: date = FIRST_DAY, today: date = TODAY
) -> DataFrame:
    """Count each source's events that fall outside the range of daily partitions."""
    return health.count_out_of_range_events(
        read_input(spark, sf_dir, "events_raw"), first_day, today
    )


def source_silences(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = NOW,
    longer_than: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find gaps in each source's event arrivals that exceed `longer_than`."""
    return arrival.find_arrival_gaps(
        read_input(spark, sf_dir, "events_raw"), as_of, longer_than
    )


def dead_letter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize dead letters by source and reason, including how many still await replay."""
    dead_letters_df = read_input(spark, sf_dir, "dead_letters")
    replayed_df = read_input(spark, sf_dir, "replayed_letters")
    return health.build_dead_letter_report(dead_letters_df, replayed_df)


def request_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly request rejection rate, with an alert above 1%."""
    return health.compute_request_error_rate(
        classify_requests(read_requests(spark, sf_dir))
    )


def parse_service_logs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write parsed log lines by day, store unparsed lines separately and return one row per line."""
    log_lines_df = read_input(spark, sf_dir, "service_logs")
    return store_logs(
        log_lines_df,
        Warehouse(spark, output),
        get_input_batch_id(sf_dir, "service_logs"),
    )


def ingest_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, duration and throughput of every flush in the service logs."""
    return logs.flushes(read_input(spark, sf_dir, "service_logs"))


def flush_rate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each worker's hourly write rate, with an alert below half of its trailing 24-hour baseline."""
    return logs.compute_flush_rate_alerts(
        logs.flushes(read_input(spark, sf_dir, "service_logs"))
    )


def api_latency_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly latency percentiles for the ingestion endpoint, with an alert when p99 exceeds 50 ms."""
    return logs.api_latency_alerts(read_input(spark, sf_dir, "service_logs"))


def compare_write_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the logged performance of bulk vs. single-row flushes and queued vs. direct requests."""
    return logs.compare_write_modes(read_input(spark, sf_dir, "service_logs"))


def trace_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join requests and log lines on request id to find retries and requests with no log entries."""
    return logs.trace_requests(
        read_requests(spark, sf_dir), read_input(spark, sf_dir, "service_logs")
    )
