"""Table maintenance jobs: retention, compaction, and an unpartitioned copy of the events."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    zeroifnull,
)

from tallyweir import schemas
from tallyweir.functions.times import timestamp_literal
from tallyweir.operators.skew import order_within_groups
from tallyweir.sources.commits import WHOLE_TABLE, Snapshot
from tallyweir.sources.table import TableLayout, Table
from tallyweir.sources.warehouse import Warehouse, list_day_partitions

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Default maximum number of messages in the log.
MAX_LOG_LENGTH = 1_000_000

# Compaction commits after about this many new files, which limits shuffle size and the work lost on failure.
FILES_PER_COMMIT = 10_000

FLAT_EVENTS = TableLayout(
    "flat_events",
    "flat_id BIGINT, event_type STRING, actor_id STRING, source STRING, timestamp TIMESTAMP, "
    "attributes STRING, ingested_at TIMESTAMP",
)

# Relative error of the approximate quantile used to estimate the highest id to copy.
CUTOFF_TOLERANCE = 0.001


class TableMaintenanceResult(NamedTuple):
    """A table's dropped and compacted partitions, and the unreferenced folders that remain on disk."""

    table: str
    dropped: list[str]
    merged: list[str]
    unused_folders: list[str]


def maintain_warehouse(
    warehouse: Warehouse,
    retention_days: Mapping[str, int],
    today: date,
    keep_versions: int = 0,
    dry_run: bool = False,
) -> list[TableMaintenanceResult]:
    """Apply retention to the tables named in `retention_days`, and compact small files across the warehouse.

    Replaced files written by this run are deleted, unless a reader of the last `keep_versions` versions may need
    them. Files from other runs are reported but never deleted. A `dry_run` returns the report without making changes.
    """
    results = []
    for table in (
        table for table in warehouse.tables() if not table.layout.fixed_files
    ):
        snapshot = table.snapshot()
        expired_days = _find_expired_days(
            table, snapshot, retention_days.get(table.layout.name), today
        )
        compaction_plan = _plan_compaction(
            table,
            snapshot,
            set(_find_closed_partitions(table, snapshot, today)) - set(expired_days),
            TARGET_FILE_BYTES,
        )
        if dry_run:
            unused_folders = table.unused_folders() + table.folders(
                [*expired_days, *compaction_plan], snapshot
            )
        else:
            if expired_days:
                table.drop(expired_days, snapshot)
            _compact_partitions(table, compaction_plan, snapshot)
            table.reclaim(keep_versions)
            unused_folders = table.unused_folders()
        results.append(
            TableMaintenanceResult(
                table.layout.name,
                expired_days,
                list(compaction_plan),
                sorted(unused_folders),
            )
        )
    return results


def drop_expired_days(
    table: Table, retention_days: int | None, today: date
) -> list[str]:
    """Drop the day partitions more than `retention_days` before today, and return them. None retains everything.

    Retained partitions are not read or written. Files are deleted only if this run wrote them; `Table.unused_folders`
    lists the rest.
    """
    snapshot = table.snapshot()
    expired_days = _find_expired_days(table, snapshot, retention_days, today)
    if expired_days:
        table.drop(expired_days, snapshot)
        table.reclaim()
    log.info("%d expired days dropped from %s", len(expired_days), table.path)
    return expired_days


def trim_message_log(messages: Table, cutoff: datetime) -> int:
    """Remove the messages enqueued before `cutoff` and compact the rest. Return the number remaining.

    The worker consumes the log's append history rather than its current contents, so it misses no unread messages.
    """
    snapshot = messages.snapshot()
    retained_df = messages.read(base=snapshot).where(
        col("enqueued_at") >= timestamp_literal(cutoff)
    )
    return messages.replace(retained_df.hint("rebalance", "message_id"), base=snapshot)


def trim_to_length(messages: Table, max_len: int = MAX_LOG_LENGTH) -> int:
    """Keep exactly the `max_len` messages with the highest ids, consumed or not. Return the number removed."""
    if max_len < 0:
        raise ValueError("max_len must not be negative.")
    snapshot = messages.snapshot()
    excess_count = messages.count(snapshot) - max_len
    messages_df = messages.read(base=snapshot)
    if excess_count <= 0:
        return 0
    ranked_df = (
        order_within_groups(
            messages_df.select("message_id"), [], ["message_id"], sized_by=messages_df
        )
        .numbered("place")
        .rows
    )
    cutoff_id = ranked_df.where(col("place") == excess_count).first().message_id
    messages.replace(messages_df.where(col("message_id") > cutoff_id), base=snapshot)
    return excess_count


def get_partition_sizes(table: Table, folders: list[str]) -> DataFrame:
    """Return the number of data `files` and total `bytes` per `partition` in `folders`, without opening any file."""
    if not folders:
        return table.read([]).selectExpr(
            "'' AS partition", "0L AS files", "0L AS bytes"
        )
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    partition = regexp_extract("path", r"/write=[^/]+/[^/=]+=([^/]+)/[^/]+$", 1).alias(
        "partition"
    )
    return files_df.groupBy(partition).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def get_daily_sizes(table: Table) -> DataFrame:
    """Return the number of data `files` and total `bytes` per `day`."""
    return get_partition_sizes(table, table.folders()).selectExpr(
        "date(partition) AS day", "files", "bytes"
    )


def get_storage_usage(table: Table) -> DataFrame:
    """Return one row with a table's live `rows`, and the `rows_on_disk`, `files` and `bytes` of its data files.

    The on-disk metrics include unreferenced files.
    """
    folders = table.folders() + table.unused_folders()
    reader = table.spark.read.schema(table.layout.schema).option(
        "recursiveFileLookup", True
    )
    metric_dfs = (
        table.read().selectExpr("count(*) AS rows"),
        (reader.parquet(*folders) if folders else table.read()).selectExpr(
            "count(*) AS rows_on_disk"
        ),
        get_partition_sizes(table, folders).drop("partition"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns)
    return combined_df.agg(lit(table.layout.name).alias("table_name"), *totals)


def compact_closed_days(
    table: Table, today: date, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files into files of about `target_bytes`, and return the rewritten partitions.

    In a table partitioned by day, only days before today are compacted. A partition is rewritten only if that
    at least halves its file count, so a second run is a no-op. Partitions are rewritten in batches, one commit
    per batch, and late rows may be appended concurrently.
    """
    snapshot = table.snapshot()
    compaction_plan = _plan_compaction(
        table,
        snapshot,
        set(_find_closed_partitions(table, snapshot, today)),
        target_bytes,
    )
    _compact_partitions(table, compaction_plan, snapshot)
    return list(compaction_plan)


def copy_to_flat_table(events: DataFrame, flat_table: Table, num_rows: int) -> int:
    """Overwrite the table with the `num_rows` events that have the lowest ids, numbered from 1 in `flat_id`.

    Do nothing if the table already has at least that many rows. Return the number of rows written.
    """
    if flat_table.read().count() >= num_rows:
        return 0
    candidates_df = _prefilter_lowest_ids(events, num_rows)
    distinct_df = candidates_df.groupBy(*schemas.EVENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    ranked_df = (
        order_within_groups(distinct_df, [], ["id"])
        .with_running_sum("last_place", col("copies"))
        .rows
    )
    first_row_number = col("last_place") - col("copies") + 1
    row_numbers = sequence(first_row_number, least("last_place", lit(num_rows)))
    return flat_table.replace(
        ranked_df.where(first_row_number <= num_rows).withColumn(
            "flat_id", explode(row_numbers)
        )
    )


def _find_expired_days(
    table: Table, snapshot: Snapshot, keep_days: int | None, today: date
) -> list[str]:
    if keep_days is None:
        return []
    if keep_days < 0:
        raise ValueError("keep_days must not be negative.")
    if table.layout.partition_by != "day":
        raise ValueError(
            f"{table.layout.name} is not stored by day, so it has no days to drop."
        )
    return list_day_partitions(snapshot, None, today - timedelta(days=keep_days + 1))


def _find_closed_partitions(table: Table, snapshot: Snapshot, today: date) -> list[str]:
    is_partitioned_by_day = table.layout.partition_by == "day"
    return (
        list_day_partitions(snapshot, None, today - timedelta(days=1))
        if is_partitioned_by_day
        else list(snapshot.partitions)
    )


def _plan_compaction(
    table: Table, snapshot: Snapshot, partitions: set[str], target_bytes: int
) -> dict[str, int]:
    """Return the target file count of each partition that needs compaction. One row per partition is collected."""
    sizes_df = get_partition_sizes(table, table.folders(partitions, snapshot))
    sizes_df = sizes_df.withColumn("wanted", ceil(col("bytes") / target_bytes))
    return dict(
        sorted(
            sizes_df.where("files >= 2 * wanted")
            .select("partition", "wanted")
            .collect()
        )
    )


def _compact_partitions(
    table: Table, target_file_counts: dict[str, int], snapshot: Snapshot
) -> None:
    batches: dict[int, dict[str, int]] = defaultdict(dict)
    total_files = 0
    for partition, file_count in target_file_counts.items():
        batches[total_files // FILES_PER_COMMIT][partition] = file_count
        total_files += file_count
    for batch in batches.values():
        _rewrite_partitions(table, batch, snapshot)
    log.info("%d partitions compacted in %s", len(target_file_counts), table.path)


def _rewrite_partitions(
    table: Table, target_file_counts: dict[str, int], snapshot: Snapshot
) -> None:
    """Rewrite each partition into its target number of files, with one task per file."""
    task_ranges = zip(
        target_file_counts.items(), accumulate(target_file_counts.values()), strict=True
    )
    task_range_map = expr(
        "map("
        + ", ".join(
            f"'{name}', array({file_count}, {end})"
            for (name, file_count), end in task_ranges
        )
        + ")"
    )
    partition_column = table.layout.partition_by
    task_range = task_range_map[
        col(partition_column).cast("string") if partition_column else lit(WHOLE_TABLE)
    ]
    # Hash the source file name and row index to pick the output file: this is deterministic and spreads out duplicates.
    bucket = pmod(F.hash("_metadata.file_name", "_metadata.row_index"), task_range[0])
    repartitioned_df = table.read(target_file_counts, snapshot).repartitionById(
        sum(target_file_counts.values()), task_range[1] - 1 - bucket
    )
    table.replace(repartitioned_df, target_file_counts, base=snapshot, arranged=True)


def _prefilter_lowest_ids(events: DataFrame, num_rows: int) -> DataFrame:
    """Return a small subset guaranteed to contain the `num_rows` events with the lowest ids.

    A sort with a limit would send `num_rows` rows from every task to a single task. Instead, filter repeatedly
    on approximate quantiles that can only overestimate the cutoff, for as long as that shrinks the data.
    """
    row_count = events.count()
    previous_count = math.inf
    while 4 * num_rows < row_count < previous_count / 2:
        (cutoff_id,) = events.approxQuantile(
            "id", [num_rows / row_count + 2 * CUTOFF_TOLERANCE], CUTOFF_TOLERANCE
        )
        events = events.where(f"id <= {math.ceil(math.nextafter(cutoff_id, math.inf))}")
        row_count, previous_count = events.count(), row_count
    return events
