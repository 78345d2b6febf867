"""The warehouse tables of a single deployment, stored under one root directory."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.operators.filters import get_day_bounds, filter_time_range
from tallyweir.session import configure, new_checkpoint_path
from tallyweir.sources.commits import Snapshot
from tallyweir.sources.files import FileSystem
from tallyweir.sources.table import LAYOUT_FILE, TableLayout, Table


def make_event_layout(name: str, schema: str, **options: Any) -> TableLayout:
    """Build an event layout partitioned by UTC event day and sorted for data skipping on event type and time."""
    return TableLayout(
        name,
        f"{schema}, day DATE",
        "day",
        "to_date(timestamp)",
        ("event_type", "timestamp"),
        **options,
    )


def make_daily_layout(name: str, schema: str, time_column: str) -> TableLayout:
    """Build a layout partitioned by the UTC day of `time_column` and sorted by that column."""
    return TableLayout(
        name, f"{schema}, day DATE", "day", f"to_date({time_column})", (time_column,)
    )


def make_weekly_layout(name: str, schema: str, time_column: str) -> TableLayout:
    """Build a layout partitioned by week for derived tables, which are too small for daily partitions."""
    return TableLayout(
        name,
        f"{schema}, week DATE",
        "week",
        f"trunc(to_date({time_column}), 'week')",
        (time_column,),
    )


EVENTS_LAYOUT = make_event_layout(
    "events",
    f"{schemas.EVENTS_SCHEMA}, message_id BIGINT, request_no BIGINT, event_index INT",
    serial="id",
    optional=("message_id", "request_no", "event_index"),
    # The Bloom filter enables data skipping for lookups by actor, as the sort order does for type and time.
    write_options={
        "parquet.bloom.filter.enabled#actor_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)
ROLLUP_LAYOUT = TableLayout(
    "daily_rollup",
    schemas.ROLLUP_SCHEMA,
    partition_by="day",
    sort_by=("source", "event_type"),
)
MESSAGES_LAYOUT = TableLayout(
    "messages",
    f"{schemas.MESSAGES_SCHEMA}, request_no BIGINT, event_index INT",
    serial="message_id",
    optional=("request_no", "event_index"),
)
DEAD_LETTERS_LAYOUT = TableLayout(
    "dead_letters", schemas.DEAD_LETTERS_SCHEMA, serial="dead_id"
)


class Warehouse:
    """A folder of tables. Without a path it is a new folder inside `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/") if path else new_checkpoint_path(spark)
        self.files = FileSystem(spark, self.path)
        self._tables: dict[str, Table] = {}

    def table(self, layout: TableLayout) -> Table:
        """Return the table for this layout. A new table is empty until its first write."""
        cached_table = self._tables.get(layout.name)
        if cached_table is None or cached_table.layout != layout:
            self._tables[layout.name] = Table(
                self.spark, self.files, f"{self.path}/{layout.name}", layout
            )
        return self._tables[layout.name]

    def tables(self) -> list[Table]:
        """List every table in the warehouse directory that any run has written to."""
        table_names = self.files.folders_with(self.path, LAYOUT_FILE)
        layout_jsons = (
            self.files.read_text(f"{self.path}/{name}/{LAYOUT_FILE}")
            for name in table_names
        )
        return [
            self.table(TableLayout.from_json(layout_json))
            for layout_json in layout_jsons
        ]

    @property
    def events(self) -> Table:
        """The events table, partitioned by UTC event day, with each event's source message or request."""
        return self.table(EVENTS_LAYOUT)

    @property
    def rollup(self) -> Table:
        """The event counts per day, event type and source."""
        return self.table(ROLLUP_LAYOUT)

    @property
    def messages(self) -> Table:
        """The log of accepted events queued for the worker, serialized as strings."""
        return self.table(MESSAGES_LAYOUT)

    @property
    def dead_letters(self) -> Table:
        """The dead-lettered messages and their failure reasons."""
        return self.table(DEAD_LETTERS_LAYOUT)

    def publish(self, layout: TableLayout, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.table(layout)
        table.replace(df)
        return table.read()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.path}/checkpoints/{stream_name}"

    def reclaim(self, keep_versions: int) -> None:
        """Call `Table.reclaim` on every table opened by this instance."""
        for table in list(self._tables.values()):
            table.reclaim(keep_versions)


def list_day_partitions(
    snapshot: Snapshot, first_day: date | None, last_day: date | None
) -> list[str]:
    """List the day partitions within a date range. Both bounds are inclusive and optional."""

    def is_in_range(partition: str) -> bool:
        # Years after 9999 are written with a plus sign, which would sort before the digits.
        sort_key = partition.replace("+", "~")
        return (not first_day or sort_key >= str(first_day)) and (
            not last_day or sort_key <= str(last_day)
        )

    return sorted(filter(is_in_range, snapshot.partitions))


def read_day_partitions(
    table: Table,
    first_day: date | None = None,
    last_day: date | None = None,
    base: Snapshot | None = None,
) -> DataFrame:
    """Read a day-partitioned table over an inclusive date range."""
    base = base or table.snapshot()
    return table.read(list_day_partitions(base, first_day, last_day), base)


def scan_events(
    table: Table, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Read events with `since <= timestamp < until`, pruning day partitions outside that range."""
    return filter_time_range(
        read_day_partitions(table, *get_day_bounds(since, until)), since, until
    )
