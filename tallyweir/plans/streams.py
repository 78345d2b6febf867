"""Plans that run a streaming job over an input table from the beginning until all input is processed.

Rerunning a plan with the same `output` resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.functions.times import make_clock, parse_iso
from tallyweir.jobs.rollup import RECOUNT_INTERVAL
from tallyweir.operators.messages import RecoveryRules
from tallyweir.plans.defaults import NOW
from tallyweir.schemas import EVENT_FIELDS
from tallyweir.sources.inputs import read_input
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming import aggregates, ingest, matching, worker
from tallyweir.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tallyweir.streaming.sources import replay_input

BATCHES = 3


def stream_accept_requests(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Validate incoming requests, enqueue their events, and return the message log."""
    warehouse = Warehouse(spark, output)
    ingest.ingest_request_stream(
        replay_input(warehouse, sf_dir, "bulk_requests", batches), warehouse
    )
    event_time = parse_iso(col("timestamp")).alias("event_time")
    return warehouse.messages.read().select(
        "request_no", "event_index", *EVENT_FIELDS, event_time
    )


def stream_ingest_messages(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the message log into the events table, quarantining undecodable messages, and return the table."""
    warehouse = Warehouse(spark, output)
    ingest.ingest_message_stream(
        replay_input(warehouse, sf_dir, "stream_messages", batches), warehouse, pace
    )
    return warehouse.events.read().select(
        "message_id", *EVENT_FIELDS, "day", "ingested_at"
    )


def run_worker(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    group: str = RecoveryRules.group,
    started_at: datetime = NOW,
    recount_interval: timedelta = RECOUNT_INTERVAL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Restart a consumer group: recover its pending messages, consume the rest, and return the daily counts."""
    warehouse = Warehouse(spark, output)
    tables = ("stream_messages", "pending_entries", "consumer_groups")
    queue_snapshot = worker.QueueSnapshot(
        *(read_input(spark, sf_dir, table) for table in tables), at=started_at
    )
    settings = worker.WorkerSettings(
        RecoveryRules(group), pace, recount_interval, make_clock(started_at)
    )
    worker.run_worker(
        replay_input(warehouse, sf_dir, "stream_messages", batches),
        warehouse,
        settings,
        queue_snapshot,
    )
    return warehouse.rollup.read().drop("updated_at")


def stream_rollup(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally aggregate an event stream into daily counts and return them."""
    warehouse = Warehouse(spark, output)
    return aggregates.maintain_rollup(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )


def stream_trailing_24h(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Aggregate events over 24-hour windows that slide every six hours, and return all windows."""
    warehouse = Warehouse(spark, output)
    return aggregates.keep_trailing_24h(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )


def stream_log_alerts(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Count alert phrases in the log stream per host and five-minute window, and return the counts."""
    warehouse = Warehouse(spark, output)
    return aggregates.maintain_log_alerts(
        replay_input(warehouse, sf_dir, "service_logs", batches), warehouse
    )


def stream_actor_profiles(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update each actor's profile and return the profiles."""
    warehouse = Warehouse(spark, output)
    return aggregates.keep_actor_profiles(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )


def stream_deduplicate_events(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate the event stream and return the unique events."""
    warehouse = Warehouse(spark, output)
    return matching.deduplicate_event_stream(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )


def stream_actor_sessions(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Sessionize events by actor, handling late-arriving data, and return the sessions."""
    warehouse = Warehouse(spark, output)
    return matching.keep_sessions(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )


def stream_checkout_outcomes(
    spark: SparkSession, sf_dir: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Match checkouts with payments as they arrive, and return each checkout's outcome."""
    warehouse = Warehouse(spark, output)
    return matching.keep_checkout_outcomes(
        replay_input(warehouse, sf_dir, "events_raw", batches), warehouse
    )
