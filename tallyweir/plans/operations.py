"""Plans that run multi-step operational workflows against a single warehouse.

Every job reads its progress from the stored tables, so each step could also run as a separate process.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyweir import schemas
from tallyweir.functions.times import in_date_range
from tallyweir.jobs import ingest, partitions, rollup, upkeep
from tallyweir.operators.health import LOOKAHEAD, stream_backlog
from tallyweir.operators.rollup import KEY_COLUMNS, ingested_between
from tallyweir.plans.defaults import (
    FIRST_DAY,
    NOW,
    ROLLUP_CURSOR,
    TODAY,
    get_input_batch_id,
)
from tallyweir.session import materialize, run_concurrently
from tallyweir.sources.commits import BatchId
from tallyweir.sources.inputs import read_input, read_messages, read_requests
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import ROLLUP_LAYOUT, Warehouse, make_daily_layout
from tallyweir.streaming.ingest import (
    BATCH_SIZE,
    read_flush_ledger,
    ingest_message_stream,
)

# Inclusive date range of each load. Consecutive loads overlap by one day.
OVERLAPPING_LOADS = (
    (None, date(2025, 3, 29)),
    (date(2025, 3, 29), date(2025, 3, 30)),
    (date(2025, 3, 30), None),
)

# Tables subject to retention, mapped to the timestamp column that determines a row's daily partition.
EXPIRING_TABLES = {
    "events_raw": "timestamp",
    "stream_messages": "enqueued_at",
    "dead_letters": "dead_at",
    "bulk_requests": "received_at",
}


def ingest_overlapping_loads(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue three overlapping loads of requests, deduplicating retries, and return the stored receipts."""
    warehouse_path = Warehouse(spark, output).path
    for load_no, date_range in enumerate(OVERLAPPING_LOADS, start=1):
        requests_df = read_requests(spark, sf_dir).where(
            in_date_range(*date_range, "received_at")
        )
        ingest.ingest_load(requests_df, Warehouse(spark, warehouse_path), load_no)
    return Warehouse(spark, warehouse_path).table(ingest.LOAD_RECEIPTS).read()


def bootstrap_warehouse(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    cutover: datetime = ROLLUP_CURSOR,
) -> DataFrame:
    """Backfill a new warehouse, cut over to live ingestion and return the count per rollup key after each stage."""
    open_warehouse = partial(Warehouse, spark, Warehouse(spark, output).path)
    events_df = read_input(spark, sf_dir, "events_raw")
    is_historical = ingested_between(None, cutover)
    writer_id = get_input_batch_id(sf_dir, "events_raw").writer

    open_warehouse().events.append(
        events_df.where(is_historical), BatchId(writer_id, 0)
    )
    rollup.build_rollup(open_warehouse().events, open_warehouse().rollup, cutover)
    rollup.add_new_events(
        open_warehouse().events, open_warehouse().rollup, cutover + timedelta(minutes=1)
    )
    stage_dfs = {"after_build": open_warehouse().rollup.read()}

    open_warehouse().events.append(
        events_df.where(~is_historical), BatchId(writer_id, 1)
    )
    rollup.recount_recent(open_warehouse().events, open_warehouse().rollup, NOW)
    (max_ingested_at,) = events_df.agg(F.max("ingested_at").cast("string")).first()
    rollup.add_new_events(
        open_warehouse().events,
        open_warehouse().rollup,
        datetime.fromisoformat(max_ingested_at) if max_ingested_at else NOW,
    )
    stage_dfs["after_repair"] = open_warehouse().rollup.read()

    rollup.load_and_recount(
        read_messages(spark, sf_dir),
        open_warehouse(),
        NOW,
        get_input_batch_id(sf_dir, "stream_messages"),
    )
    rollup.catch_up_rollup(open_warehouse(), NOW)
    stage_dfs["after_load"] = open_warehouse().rollup.read()

    combined_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(stage)) for stage, df in stage_dfs.items()),
    )
    return (
        combined_df.groupBy(*KEY_COLUMNS)
        .pivot("stage", list(stage_dfs))
        .sum("count")
        .fillna(0)
    )


def drain_message_backlog(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
    max_flushes: int = 7,
) -> DataFrame:
    """Load the message log in a single append, drain it in equal-sized flushes and return the flush ledger.

    Each flush processes `batch_size` messages, increased if necessary to finish within `max_flushes`.
    """
    warehouse = Warehouse(spark, output)
    warehouse.messages.append(
        read_input(spark, sf_dir, "stream_messages"),
        get_input_batch_id(sf_dir, "stream_messages"),
    )
    batch_size = max(batch_size, math.ceil(warehouse.messages.count() / max_flushes))
    ingest_message_stream(warehouse.messages, warehouse, batch_size=batch_size)
    return read_flush_ledger(warehouse)


def migrate_default_partition(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    last_partition: date = date(2025, 3, 17),
    today: date = TODAY,
) -> DataFrame:
    """Load events as if partition maintenance had stalled, then create the missing daily partitions.

    Return the destination of each event that was in the default partition.
    """
    warehouse = Warehouse(spark, output)
    stale_table = warehouse.table(partitions.PARTITIONED_EVENTS)
    partitions.open_partitions(stale_table, FIRST_DAY, last_partition - LOOKAHEAD)
    partitions.append_to_partitions(
        read_input(spark, sf_dir, "events_raw"),
        stale_table,
        get_input_batch_id(sf_dir, "events_raw"),
    )

    table = Warehouse(spark, warehouse.path).table(partitions.PARTITIONED_EVENTS)
    snapshot_before = table.snapshot()
    partitions.open_partitions(table, FIRST_DAY, today)
    return partitions.migration_report(table, snapshot_before)


def trim_message_log(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    max_len: int = upkeep.MAX_LOG_LENGTH,
) -> DataFrame:
    """Trim the log to `max_len`, then to 10% of the remainder, and report lost messages per trim and consumer group."""
    message_log = Warehouse(spark, output).messages
    message_log.append(
        read_input(spark, sf_dir, "stream_messages"),
        get_input_batch_id(sf_dir, "stream_messages"),
    )
    groups_df = read_input(spark, sf_dir, "consumer_groups")
    pending_df = read_input(spark, sf_dir, "pending_entries")

    def get_backlog() -> DataFrame:
        return stream_backlog(
            message_log.read(),
            groups_df,
            pending_df.join(message_log.read(), "message_id", "left_semi"),
        )

    def trim_and_report(trim_no: int, target_length: int) -> DataFrame:
        before_df = get_backlog().selectExpr(
            "group_name", "lag AS lag_before", "pending AS pending_before"
        )
        trimmed_count = upkeep.trim_to_length(message_log, target_length)
        return (
            get_backlog()
            .join(before_df, "group_name")
            .selectExpr(
                f"{trim_no} AS trim_no",
                "group_name",
                f"{target_length}L AS max_len",
                f"{trimmed_count}L AS trimmed",
                "stream_len",
                "first_id",
                "lag_before - lag AS lost_unread",
                "pending_before - pending AS lost_pending",
                "lag",
            )
        )

    first_trim_df = trim_and_report(1, max_len)
    return first_trim_df.unionByName(
        trim_and_report(2, math.ceil(message_log.count() / 10))
    )


def run_warehouse_upkeep(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_days: int = 90,
    appends: int = 3,
    today: date = TODAY,
) -> DataFrame:
    """Load five tables in several appends, run nightly maintenance and return each table's size before and after."""
    warehouse = Warehouse(spark, output)
    layouts = [
        make_daily_layout(name, schemas.INPUT_TABLE_SCHEMAS[name], time_col)
        for name, time_col in EXPIRING_TABLES.items()
    ]
    tables = [warehouse.table(layout) for layout in (*layouts, ROLLUP_LAYOUT)]

    def load_table(table: Table) -> DataFrame:
        input_df = read_input(spark, sf_dir, table.layout.name)
        writer_id = get_input_batch_id(sf_dir, table.layout.name).writer
        for batch_no in range(appends):
            table.append(
                input_df.where(pmod(xxhash64("*"), lit(appends)) == batch_no),
                BatchId(writer_id, batch_no),
            )
        return materialize(upkeep.get_storage_usage(table))

    usage_before = run_concurrently(
        spark, *(partial(load_table, table) for table in tables)
    )
    maintenance_reports = upkeep.maintain_warehouse(
        warehouse, dict.fromkeys(EXPIRING_TABLES, keep_days), today
    )
    days_removed = {
        report.table: lit(len(report.dropped)).cast("long")
        for report in maintenance_reports
    }
    usage_after = (
        upkeep.get_storage_usage(table).withColumn(
            "days_removed", days_removed[table.layout.name]
        )
        for table in tables
    )
    usage_before, usage_after = (
        reduce(DataFrame.unionByName, usage_dfs)
        for usage_dfs in (usage_before, usage_after)
    )
    return (
        usage_before.alias("before")
        .join(usage_after.alias("after"), "table_name")
        .selectExpr(
            "table_name",
            "before.rows AS rows_before",
            "after.rows AS rows_after",
            "days_removed",
            "after.rows_on_disk",
            *(
                f"{stage}.{metric} AS {metric}_{stage}"
                for metric in ("files", "bytes")
                for stage in ("before", "after")
            ),
        )
    )
