"""Plans that partition and maintain the event table."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    isnull,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyweir.jobs import partitions, upkeep
from tallyweir.plans.defaults import FIRST_DAY, NOW, TODAY, get_input_batch_id
from tallyweir.schemas import EVENT_COLUMNS
from tallyweir.session import materialize, run_concurrently
from tallyweir.sources.commits import BatchId
from tallyweir.sources.inputs import read_input
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import Warehouse, scan_events


def partition_events_by_day(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    today: date = TODAY,
) -> DataFrame:
    """Write events to daily partitions (up to a week ahead) and a default partition. Return partition statistics."""
    table = Warehouse(spark, output).table(partitions.PARTITIONED_EVENTS)
    partitions.open_partitions(table, first_day, today)
    partitions.append_to_partitions(
        read_input(spark, sf_dir, "events_raw"),
        table,
        get_input_batch_id(sf_dir, "events_raw"),
    )
    return partitions.partition_report(table)


def scan_events_range(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    since: datetime | None = NOW - timedelta(days=7),
    until: datetime | None = NOW - timedelta(days=3),
) -> DataFrame:
    """Write events partitioned by day, then read those in `[since, until)` using partition pruning."""
    return scan_events(_load_events_table(spark, sf_dir, output), since, until).select(
        *EVENT_COLUMNS
    )


def drop_expired_days(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_days: int | None = 90,
    today: date = TODAY,
) -> DataFrame:
    """Write events partitioned by day and apply retention. Return daily row counts before and after."""
    table = _load_events_table(spark, sf_dir, output)
    counts_before = materialize(
        table.read().groupBy("day").agg(count("*").alias("rows_before"))
    )
    upkeep.drop_expired_days(table, keep_days, today)
    return counts_before.join(
        table.read().groupBy("day").count(), "day", "left"
    ).select(
        "day",
        "rows_before",
        zeroifnull("count").alias("rows_after"),
        isnull("count").alias("dropped"),
    )


def compact_event_table(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    appends: int = 4,
    today: date = TODAY,
) -> DataFrame:
    """Append events concurrently to simulate parallel workers, then compact the closed daily partitions.

    Return daily statistics read back after compaction, with file counts before and after.
    """
    table = Warehouse(spark, output).events
    events = read_input(spark, sf_dir, "events_raw")
    writer = get_input_batch_id(sf_dir, "events_raw").writer
    shard = pmod(xxhash64("id"), lit(appends))
    run_concurrently(
        spark,
        *(
            partial(table.append, events.where(shard == n), BatchId(f"{writer}:{n}"))
            for n in range(appends)
        ),
    )
    files_before = upkeep.get_daily_sizes(table).selectExpr(
        "day", "files AS files_before"
    )
    upkeep.compact_closed_days(table, today)
    daily_stats = (
        table.read()
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("actor_id").alias("actors"),
            F.sum(length("attributes")).alias("attribute_chars"),
        )
    )
    files_after = upkeep.get_daily_sizes(table).selectExpr(
        "day", "files AS files_after"
    )
    return daily_stats.join(files_before, "day").join(files_after, "day")


def copy_to_flat_table(
    spark: SparkSession, sf_dir: str, output: str | None = None, rows: int = 50_000
) -> DataFrame:
    """Copy the events with the lowest IDs to an unpartitioned table, assigning new IDs. Return that table."""
    flat_table = Warehouse(spark, output).table(upkeep.FLAT_EVENTS)
    upkeep.copy_to_flat_table(read_input(spark, sf_dir, "events_raw"), flat_table, rows)
    return flat_table.read()


def _load_events_table(spark: SparkSession, sf_dir: str, output: str | None) -> Table:
    table = Warehouse(spark, output).events
    table.append(
        read_input(spark, sf_dir, "events_raw"),
        get_input_batch_id(sf_dir, "events_raw"),
    )
    return table
