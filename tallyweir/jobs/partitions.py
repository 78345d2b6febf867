"""An event table with a fixed range of daily partitions and a default partition for all other days.

The warehouse's own event table creates a partition for every day in the data. This layout is for
deployments where frequent clock errors would otherwise create many spurious partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    date_format,
    explode,
    to_date,
    transform,
    when,
)

from tallyweir import schemas
from tallyweir.functions.times import date_sequence
from tallyweir.operators.health import LOOKAHEAD
from tallyweir.sources.commits import BatchId, Snapshot
from tallyweir.sources.table import TableLayout, Table

PARTITIONED_EVENTS = TableLayout(
    "ranged_events",
    f"{schemas.EVENTS_SCHEMA}, partition_name STRING",
    partition_by="partition_name",
    sort_by=("event_type", "timestamp"),
)

# Partition names: a date format for daily partitions, and a fixed name for the default partition.
DAY_PARTITION_FORMAT = "'events_raw_'yyyy_MM_dd"
DEFAULT_PARTITION = "events_raw_default"

DAY_RANGE_KEY = "day_range"


def open_partitions(table: Table, first_day: date, today: date) -> bool:
    """Extend the partition range to cover `first_day` through a week after today. Return whether it changed.

    Rows in the default partition that belong to a newly added day are moved to that day's partition.
    """
    snapshot = table.snapshot()
    current_range = (
        _get_day_range(snapshot) if DAY_RANGE_KEY in snapshot.progress else ()
    )
    bounds = (first_day, today + LOOKAHEAD, *current_range)
    target_range = (min(bounds), max(bounds))
    if target_range == current_range:
        return False
    progress = {DAY_RANGE_KEY: [day.isoformat() for day in target_range]}
    if DEFAULT_PARTITION in snapshot.partitions:
        reassigned_df = _assign_partitions(
            table.read([DEFAULT_PARTITION], snapshot), *target_range
        )
        table.replace(
            reassigned_df, [DEFAULT_PARTITION], base=snapshot, progress=progress
        )
    else:
        table.record(progress, snapshot)
    return True


def append_to_partitions(
    events: DataFrame, table: Table, batch: BatchId | None = None
) -> int:
    """Append each event to its daily partition, or to the default partition if out of range. No event is rejected."""
    return table.append(
        _assign_partitions(events, *_get_day_range(table.snapshot())), batch
    )


def partition_report(table: Table) -> DataFrame:
    """Return the row count and the earliest and latest timestamp of every partition, including empty ones."""
    snapshot = table.snapshot()
    partition_names = transform(
        date_sequence(*_get_day_range(snapshot)),
        lambda day: date_format(day, DAY_PARTITION_FORMAT),
    )
    partitions_df = table.spark.range(1, numPartitions=1).select(
        explode(array_append(partition_names, DEFAULT_PARTITION)).alias(
            "partition_name"
        )
    )
    return (
        table.read(base=snapshot)
        .select("partition_name", "timestamp")
        .unionByName(partitions_df, allowMissingColumns=True)
        .groupBy("partition_name")
        .agg(
            count("timestamp").alias("row_count"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )


def migration_report(table: Table, before: Snapshot) -> DataFrame:
    """Report the rows moved and remaining for each day that was in the default partition in the `before` snapshot.

    Daily partitions that already existed in that snapshot are not read.
    """
    partition_name = col("partition_name")
    day = to_date("timestamp").alias("day")
    before_df = (
        table.read([DEFAULT_PARTITION], before)
        .groupBy(day)
        .agg(count("*").alias("rows_before"))
    )
    new_partitions = table.snapshot().partitions.keys() - before.partitions.keys()
    after_df = (
        table.read({DEFAULT_PARTITION, *new_partitions})
        .groupBy(day)
        .agg(
            F.min(partition_name).alias("partition_name"),
            count_if(partition_name != DEFAULT_PARTITION).alias("rows_moved"),
            count_if(partition_name == DEFAULT_PARTITION).alias("rows_left"),
        )
    )
    return before_df.join(after_df, "day").select(
        "day", "partition_name", "rows_before", "rows_moved", "rows_left"
    )


def _get_day_range(snapshot: Snapshot) -> tuple[date, ...]:
    if DAY_RANGE_KEY not in snapshot.progress:
        raise ValueError("The table has no partitions yet; call open_partitions first.")
    return tuple(map(date.fromisoformat, snapshot.progress[DAY_RANGE_KEY]))


def _assign_partitions(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    day = to_date("timestamp")
    day_partition = when(
        day.between(first_day, last_day), date_format(day, DAY_PARTITION_FORMAT)
    )
    return events.withColumn(
        "partition_name", day_partition.otherwise(DEFAULT_PARTITION)
    )
