"""Commands for operating a warehouse. A full deployment runs these three:

accept   request files -> message log
worker   message log -> event table and rollup
upkeep   compaction and retention, once a day
"""

from __future__ import annotations

import signal
from datetime import date, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.times import start_of_day, utc_now
from tallyweir.jobs.recovery import replay_dead_letters
from tallyweir.jobs.rollup import RECOUNT_INTERVAL, catch_up_rollup
from tallyweir.jobs.upkeep import (
    get_daily_sizes,
    maintain_warehouse,
    trim_message_log,
    trim_to_length,
)
from tallyweir.operators.lookups import summarize_last_24h
from tallyweir.operators.messages import RecoveryRules
from tallyweir.operators.requests import MAX_EVENTS_PER_REQUEST
from tallyweir.sources.inputs import read_input
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming.ingest import ingest_request_stream
from tallyweir.streaming.runner import TriggerConfig
from tallyweir.streaming.sources import read_parquet_stream
from tallyweir.streaming.worker import QueueSnapshot, WorkerSettings, run_worker


def accept(
    spark: SparkSession,
    requests: str,
    warehouse: str,
    max_events: int = MAX_EVENTS_PER_REQUEST,
    files_per_batch: int | None = None,
    flush_interval: timedelta = TriggerConfig.flush_interval,
    follow: bool = False,
) -> None:
    """Validate the request files in a folder and enqueue accepted events. `follow` runs until SIGINT or SIGTERM."""
    stream = read_parquet_stream(spark, requests, "bulk_requests", files_per_batch)
    ingest_request_stream(
        stream,
        Warehouse(spark, warehouse),
        max_events,
        _build_flush_policy(flush_interval, follow),
    )


def worker(
    spark: SparkSession,
    warehouse: str,
    messages: str | None = None,
    handover: str | None = None,
    group: str = RecoveryRules.group,
    batch_size: int | None = None,
    appends_per_batch: int = TriggerConfig.commits_per_batch,
    flush_interval: timedelta = TriggerConfig.flush_interval,
    recount_interval: timedelta = RECOUNT_INTERVAL,
    follow: bool = False,
) -> None:
    """Ingest queued messages and keep the rollup up to date. `follow` runs until SIGINT or SIGTERM.

    Messages are read from the warehouse's message log, or from the `messages` folder if given. Each micro-batch
    reads up to `appends_per_batch` appends or files and flushes at most `batch_size` messages at a time.
    `handover` is a folder of input tables containing a queue snapshot to resume from.
    """
    store = Warehouse(spark, warehouse)
    source = (
        read_parquet_stream(spark, messages, "stream_messages", appends_per_batch)
        if messages
        else store.messages
    )
    tables = ("stream_messages", "pending_entries", "consumer_groups")
    queue = (
        QueueSnapshot(
            *(read_input(spark, handover, table) for table in tables), at=utc_now()
        )
        if handover
        else None
    )
    trigger_config = _build_flush_policy(flush_interval, follow, appends_per_batch)
    settings = WorkerSettings(
        RecoveryRules(group), trigger_config, recount_interval, batch_size=batch_size
    )
    run_worker(source, store, settings, queue)


def backfill(
    spark: SparkSession, warehouse: str, start_date: date, end_date: date
) -> None:
    """Recompute the rollup for a date range from the event table."""
    catch_up_rollup(
        Warehouse(spark, warehouse), utc_now(), recount=(start_date, end_date)
    )


def replay(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requeue valid dead letters on the message log and return counts by outcome."""
    store = Warehouse(spark, warehouse)
    return (
        replay_dead_letters(store.dead_letters.read(), store, utc_now())
        .groupBy("outcome")
        .count()
    )


def upkeep(
    spark: SparkSession,
    warehouse: str,
    keep_days: int | None = None,
    keep_message_days: int | None = None,
    max_messages: int | None = None,
    today: date | None = None,
) -> DataFrame:
    """Compact all tables and report event table sizes by day. Events and messages expire only if a limit is set."""
    store = Warehouse(spark, warehouse)
    today = today or utc_now().date()
    if keep_message_days is not None:
        trim_message_log(
            store.messages, start_of_day(today - timedelta(days=keep_message_days))
        )
    if max_messages is not None:
        trim_to_length(store.messages, max_messages)
    maintain_warehouse(
        store, {} if keep_days is None else {store.events.layout.name: keep_days}, today
    )
    return get_daily_sizes(store.events).orderBy("day")


def unused(spark: SparkSession, warehouse: str) -> DataFrame:
    """List orphaned folders that no warehouse table references, so their storage can be reclaimed.

    Stop or drain the other commands first: folders of in-progress writes are listed too.
    """
    folders = [
        folder
        for table in Warehouse(spark, warehouse).tables()
        for folder in table.unused_folders()
    ]
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL over the views events, daily_rollup, messages, dead_letters and v_events_last_24h."""
    store = Warehouse(spark, warehouse)
    for table in (store.events, store.rollup, store.messages, store.dead_letters):
        table.read().createOrReplaceTempView(table.layout.name)
    summarize_last_24h(spark.table("events"), utc_now()).createOrReplaceTempView(
        "v_events_last_24h"
    )
    return spark.sql(statement)


def _build_flush_policy(
    flush_interval: timedelta,
    follow: bool,
    commits_per_batch: int = TriggerConfig.commits_per_batch,
) -> TriggerConfig:
    if not follow:
        return TriggerConfig(flush_interval, None, commits_per_batch)
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return TriggerConfig(flush_interval, stop_event, commits_per_batch)
