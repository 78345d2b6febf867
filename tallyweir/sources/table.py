"""Parquet tables with atomic commits.

Spark writes and reads all data. Each write goes to its own directory, which is then recorded in a commit:

    <table>/write=<random>/day=2025-03-31/part-....parquet
    <table>/commits/0000000007.json
    <table>/layout.json

Files are never overwritten, and a write that fails before committing is never visible to readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, expr
from pyspark.sql.types import StructType

from tallyweir.sources.commits import (
    WHOLE_TABLE,
    BatchId,
    Commit,
    CommitLog,
    ConcurrentChangeError,
    Snapshot,
    batch_progress,
)
from tallyweir.sources.files import FileSystem

LAYOUT_FILE = "layout.json"

# The struct column that holds a row routed to the rejects table in `Table.append_or_reject`.
REJECTED = "rejected"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each write task reserves this many serial numbers, which allows for about two trillion tasks.
SERIALS_PER_TASK = 1 << 22
# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_ROW_ID_BITS = 33

# Maximum retries for an append whose serial numbers were claimed by a concurrent writer.
APPEND_RETRIES = 5

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Parquet pages have their own checksums, so `file:` paths don't need a checksum file per data file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema and physical layout.

    `partition_by` is the partition column, derived from the SQL expression `partition_value` if one is given.
    `serial` names an identity column that is generated on write unless the input provides it.
    `optional` columns may be omitted from a write and are then read as null.
    Maintenance skips tables with `fixed_files`, because a stream has recorded their file names.
    """

    name: str
    schema: str
    partition_by: str | None = None
    partition_value: str | None = None
    sort_by: tuple[str, ...] = ()
    serial: str | None = None
    optional: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    fixed_files: bool = False

    @classmethod
    def from_json(cls, text: str) -> TableLayout:
        """Deserialize a layout from the JSON stored alongside a table's data."""
        fields = json.loads(text).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields
            }
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if the layout defines one."""
        return (
            df.withColumn(self.partition_by, expr(self.partition_value))
            if self.partition_value
            else df
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so each partition goes to few tasks. Large ones are split across many."""
        return (
            self.with_partition(df).hint("rebalance", self.partition_by)
            if self.partition_by
            else df
        )


class Table:
    """A Parquet table backed by a commit log. Methods use the latest snapshot unless one is passed as `base`."""

    def __init__(
        self, spark: SparkSession, fs: FileSystem, path: str, layout: TableLayout
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.files = fs
        self.commits = CommitLog(fs, path)
        self._schema = StructType.fromDDL(layout.schema)
        self._is_described = False
        self._own_folders: set[str] = set()
        self._retired_in: dict[str, int] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        return self.commits.latest()

    def folders(
        self, partitions: Iterable[str] | None = None, base: Snapshot | None = None
    ) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        writes_by_partition = (base or self.snapshot()).partitions
        selected = writes_by_partition if partitions is None else partitions
        return [
            self._folder(write, name)
            for name in selected
            for write in writes_by_partition.get(name, ())
        ]

    def read(
        self, partitions: Iterable[str] | None = None, base: Snapshot | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default). Other partitions are pruned before file listing."""
        return self._read_folders(self.folders(partitions, base))

    def read_appended(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows appended in the given versions, ignoring rewrites and partitions dropped since."""
        dropped_in, paths = self.snapshot().dropped_in, []
        for version in versions:
            if (commit := self.commits.read(version)).appends:
                retained = [
                    name
                    for name in commit.partitions
                    if dropped_in.get(name, 0) < version
                ]
                all_retained = retained == commit.partitions
                paths += [
                    self._folder(commit.write, name)
                    for name in ([WHOLE_TABLE] if all_retained else retained)
                ]
        return self._read_folders(paths)

    def count(self, base: Snapshot | None = None) -> int:
        """Return the row count. For an unpartitioned table it comes from commit metadata."""
        base = base or self.snapshot()
        active_writes = [
            write for writes in base.partitions.values() for write in writes
        ]
        return (
            sum(base.rows.values())
            if base.rows.keys() >= set(active_writes)
            else self.read(base=base).count()
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows and return the number written. The call is a no-op if `batch` is already committed."""
        return self._append(
            lambda base: self._write(self.layout.arrange(df), base), batch
        )

    def append_or_reject(
        self, df: DataFrame, rejects_table: Table, batch: BatchId | None = None
    ) -> tuple[int, int]:
        """Route rows to this partitioned table or to `rejects_table`, computing them once without caching.

        Rejected rows are held in the `REJECTED` struct column and have a null partition value. One job writes all
        rows; the rejects are then copied to `rejects_table` and committed first. Returns both tables' appended counts.
        """
        rejected_count = None

        def write_and_route_rejects(base: Snapshot) -> Commit:
            nonlocal rejected_count
            commit = self._write(self.layout.arrange(df), base)
            if _NULL_PARTITION in commit.partitions:
                rejected_path = self._folder(commit.write, _NULL_PARTITION)
                if rejected_count is None:
                    rejected_df = self.spark.read.schema(
                        StructType([df.schema[REJECTED]])
                    ).parquet(rejected_path)
                    rejected_count = rejects_table.append(
                        rejected_df.select(f"{REJECTED}.*"), batch
                    )
                self.files.delete_folder(rejected_path)
            return replace(
                commit,
                partitions=[
                    name for name in commit.partitions if name != _NULL_PARTITION
                ],
            )

        return self._append(write_and_route_rejects, batch), rejected_count or 0

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        base: Snapshot | None = None,
        progress: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> int:
        """Overwrite the given partitions (all by default) and return the number of rows written.

        Rows appended after `base` are preserved. `progress` is stored in the same commit.
        Set `arranged` to skip rebalancing when `df` is already partitioned for the write.
        """
        base = base or self.snapshot()
        commit = self._write(
            df if arranged else self.layout.arrange(df), base, "-replacing"
        )
        replaced = base.partitions if partitions is None else partitions
        removed = {name: [] for name in commit.partitions} | {
            name: base.partitions.get(name, []) for name in replaced
        }
        self._commit(replace(commit, removed=removed, progress=progress or {}), base)
        return commit.rows

    def merge_writes(
        self,
        writes: Collection[str],
        combine_fn: Callable[[DataFrame], DataFrame],
        suffix: str,
    ) -> None:
        """Compact the given writes with `combine_fn` into a single write whose name ends in `suffix`."""
        base = self.snapshot()
        selected = {
            name: [write for write in active if write in writes]
            for name, active in base.partitions.items()
        }
        source_snapshot = Snapshot(
            partitions={name: active for name, active in selected.items() if active}
        )
        commit = self._write(
            self.layout.arrange(combine_fn(self.read(base=source_snapshot))),
            base,
            suffix,
        )
        self._commit(replace(commit, removed=source_snapshot.partitions), base)

    def drop(self, partitions: Collection[str], base: Snapshot | None = None) -> None:
        """Drop partitions in a metadata-only commit."""
        base = base or self.snapshot()
        self._commit(
            Commit(
                removed={name: base.partitions.get(name, []) for name in partitions},
                drops=True,
            ),
            base,
        )

    def record(self, progress: Mapping[str, Any], base: Snapshot | None = None) -> None:
        """Commit a job's progress without changing any rows."""
        self._commit(Commit(progress=progress), base or self.snapshot())

    def reclaim(self, keep_versions: int = 0) -> None:
        """Vacuum the directories that this instance both wrote and later replaced or dropped.

        The `keep_versions` snapshots before the latest remain readable. Directories from other
        runs are never deleted; `unused_folders` lists them for the storage owner to clean up.
        """
        cutoff_version = self.snapshot().version - keep_versions
        for path in [
            path
            for path, version in self._retired_in.items()
            if version <= cutoff_version
        ]:
            self.files.delete_folder(path)
            del self._retired_in[path]

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest snapshot: replaced, dropped, orphaned or being written."""
        writes = (
            self.files.values(self.path, "write")
            if self.files.exists(self.path)
            else []
        )
        existing_paths = {
            self._folder(write, name)
            for write in writes
            for name in self._partitions_of(write)
        }
        return sorted(existing_paths.difference(self.folders()))

    def _folder(self, write: str, partition: str = WHOLE_TABLE) -> str:
        write_path = f"{self.path}/write={write}"
        return (
            f"{write_path}/{self.layout.partition_by}={partition}"
            if partition
            else write_path
        )

    def _partitions_of(self, write: str) -> list[str]:
        partition_column = self.layout.partition_by
        return (
            self.files.values(self._folder(write), partition_column)
            if partition_column
            else [WHOLE_TABLE]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.tvf.inline(
                array().cast(f"array<{self._schema.simpleString()}>")
            ).limit(0)
        reader = self.spark.read.schema(f"{self.layout.schema}, write STRING").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def _append(
        self, write_fn: Callable[[Snapshot], Commit], batch: BatchId | None
    ) -> int:
        def try_append() -> int:
            base = self.snapshot()
            if base.has_batch(batch):
                return 0
            commit = write_fn(base)
            self._commit(replace(commit, progress=batch_progress(batch)), base)
            return commit.rows

        for _ in range(APPEND_RETRIES):
            with suppress(ConcurrentChangeError):
                return try_append()
        return try_append()

    def _write(
        self, df: DataFrame, base: Snapshot, suffix: str = "", stride: int = 0
    ) -> Commit:
        """Write rows to a new directory and return the pending commit that adds them."""
        layout = self.layout
        input_columns = set(df.columns)
        stride = stride or SERIALS_PER_TASK
        partition_by = [layout.partition_by] if layout.partition_by else []
        output_df = (
            df.sortWithinPartitions(*partition_by, *layout.sort_by)
            if partition_by or layout.sort_by
            else df
        )
        generates_serials = (
            layout.serial is not None and layout.serial not in input_columns
        )
        row_index_expr = (
            f"(_row_id & {(1 << _ROW_ID_BITS) - 1})" if generates_serials else "0"
        )
        if generates_serials:
            # Each write task assigns serial numbers from its own range, even when it is retried.
            serial_expr = f"{base.last_serial + 1} + shiftright(_row_id, {_ROW_ID_BITS}) * {stride} + {row_index_expr}"
            output_df = output_df.selectExpr(
                "*", "monotonically_increasing_id() AS _row_id"
            )
            output_df = output_df.selectExpr("*", f"{serial_expr} AS {layout.serial}")

        metrics = (
            f"count_if({f'{REJECTED} IS NULL' if REJECTED in input_columns else 'true'}) AS rows",
            f"coalesce(max({layout.serial or 0}), 0) AS last_serial",
            f"coalesce(max({row_index_expr}) + 1, 0) AS largest_task",
        )
        columns = [
            name
            for name in self._schema.names
            if name in input_columns or name not in layout.optional
        ]
        write = uuid4().hex + suffix
        observation = Observation()
        writer = (
            output_df.observe(observation, *map(expr, metrics))
            .selectExpr(*columns, *input_columns & {REJECTED})
            .write
        )
        writer.options(**WRITE_OPTIONS, **layout.write_options).partitionBy(
            partition_by
        ).parquet(self._folder(write))
        write_stats = observation.get
        if (max_task_rows := write_stats.pop("largest_task")) > stride:
            self.files.delete_folder(self._folder(write))
            return self._write(df, base, suffix, stride=2 * max_task_rows)
        if not max_task_rows:
            return Commit()
        return Commit(
            write,
            self._partitions_of(write),
            issues_serials=generates_serials,
            **write_stats,
        )

    def _commit(self, commit: Commit, base: Snapshot) -> None:
        if not self._is_described:
            self.files.publish_text(
                f"{self.path}/{LAYOUT_FILE}", json.dumps(asdict(self.layout))
            )
            self._is_described = True
        version = self.commits.add(commit, base)
        removed_paths = self._own_folders.intersection(
            self._folder(write, name)
            for name, writes in commit.removed.items()
            for write in writes
        )
        self._retired_in.update(dict.fromkeys(removed_paths, version))
        self._own_folders -= removed_paths
        self._own_folders.update(
            [self._folder(commit.write, name) for name in commit.partitions]
        )
