"""Key-based table updates whose cost scales with the size of the change rather than the size of the table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import timedelta
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_micros

from tallyweir.functions.times import to_micros
from tallyweir.session import cached
from tallyweir.sources.commits import (
    BatchId,
    ConcurrentChangeError,
    Snapshot,
    batch_progress,
)
from tallyweir.sources.table import Table

# Takes the existing rows of the affected partitions and the changes, and returns those partitions' new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Once a generation has this many writes, they are compacted into a single write of the next generation.
WRITES_PER_GENERATION = 8


def count_rows_per_partition(table: Table, df: DataFrame) -> dict[str, int]:
    """Count rows per table partition. Partitions are days or weeks, so the result is small enough to collect."""
    counts_df = (
        table.layout.with_partition(df).groupBy(table.layout.partition_by).count()
    )
    return dict(
        counts_df.select(
            col(table.layout.partition_by).cast("string"), "count"
        ).collect()
    )


def upsert(
    table: Table,
    changes_df: DataFrame,
    merge_fn: MergeFunction,
    *,
    base: Snapshot | None = None,
    batch: BatchId | None = None,
    progress: Mapping[str, Any] | None = None,
) -> int:
    """Merge changes, one per key, into the affected partitions in a single commit and return the change count.

    `progress` is committed with the data. The call is a no-op if `batch` is already committed.
    """
    base = base or table.snapshot()
    if base.has_batch(batch):
        return 0
    progress = {**(progress or {}), **batch_progress(batch)}
    if not base.partitions:
        return table.replace(changes_df, base=base, progress=progress)
    with cached(changes_df):
        affected = count_rows_per_partition(table, changes_df)
        if affected:
            table.replace(
                merge_fn(table.read(affected, base), changes_df),
                affected,
                base=base,
                progress=progress,
            )
        elif progress:
            table.record(progress, base)
    return sum(affected.values())


def append_partial_aggregates(
    table: Table,
    aggregates_df: DataFrame,
    combine_fn: Callable[[DataFrame], DataFrame],
    batch: BatchId,
) -> None:
    """Upsert by appending partial aggregates that are merged on read with `combine_fn`, leaving existing rows as is.

    Writes of the same generation are periodically compacted, so both the table's directory count and the number
    of times a row is rewritten grow logarithmically with the number of batches.
    """
    table.append(aggregates_df, batch)
    for generation in count():
        active_writes = {
            write for writes in table.snapshot().partitions.values() for write in writes
        }
        generation_writes = {
            write
            for write in active_writes
            if (write.partition("-")[2] or "0") == str(generation)
        }
        if len(generation_writes) < WRITES_PER_GENERATION:
            return
        # If table maintenance has compacted the same files concurrently, there is nothing left to do.
        with suppress(ConcurrentChangeError):
            table.merge_writes(generation_writes, combine_fn, f"-{generation + 1}")


def read_overlapping_time_ranges(
    table: Table, df: DataFrame, time_column: str, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Read the table rows within the min/max `time_column` range of `df` in each partition, widened by `margin`.

    The table must be partitioned on that time. The bounds are pushed down, so the scan skips the rest of the
    sorted files.
    """
    padded_times = explode(array(col(time_column) - margin, col(time_column) + margin))
    padded_df = table.layout.with_partition(
        df.select(unix_micros(time_column).alias("at"), padded_times.alias(time_column))
    )
    ranges = (
        padded_df.groupBy(col(table.layout.partition_by).cast("string"))
        .agg(F.min("at"), F.max("at"))
        .collect()
    )
    predicates = (
        f"{time_column} BETWEEN timestamp_micros({start - to_micros(margin)}) AND timestamp_micros({end + to_micros(margin)})"
        for _, start, end in ranges
    )
    return table.read([partition for partition, _, _ in ranges]).where(
        " OR ".join(predicates) or "false"
    )


def filter_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], time_column: str | None = None
) -> DataFrame:
    """Return the rows of `df` whose key is not already in the table.

    Pass `time_column` if rows with the same key share its value and the table is partitioned on it.
    Existing keys are first semi-joined with `df`, so a small batch never shuffles the table.
    """
    existing_df = (
        read_overlapping_time_ranges(table, df, time_column)
        if time_column
        else table.read()
    )
    return df.join(
        existing_df.select(*keys).join(df.select(*keys), list(keys), "left_semi"),
        list(keys),
        "left_anti",
    )
