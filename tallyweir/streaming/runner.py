"""Micro-batch stream runner with exactly-once semantics.

Spark commits a batch only after its handler returns, so after a failure it replays the batch
with the same id. Handlers pass that id to the tables, which use it to make writes idempotent.

Jobs keep their state in tables rather than in Spark's state store. The state store needs a
watermark to stay bounded, and a watermark would drop late events that must be counted.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sources.commits import BatchId
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import Warehouse

# A streaming DataFrame, or a warehouse table whose appends are read incrementally.
Source = DataFrame | Table
BatchHandler = Callable[[DataFrame, BatchId], object]

# A stream vacuums replaced files once this many newer table versions exist.
RETAINED_VERSIONS = 100

STOP_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings.

    Without `stop`, the stream processes all available data and returns. With `stop`, it triggers every
    `flush_interval` until the event is set, then drains the remaining data.
    `commits_per_batch` limits the batch size for table sources; DataFrame sources set their own limit.
    """

    flush_interval: timedelta = timedelta(seconds=2)
    stop: Event | None = None
    commits_per_batch: int = 100


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    source: Source,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call `handler` on each micro-batch of `source`, resuming from the checkpoint for `name`."""
    stream, read_rows = (
        (source, None)
        if isinstance(source, DataFrame)
        else _read_commit_stream(source, pace.commits_per_batch)
    )
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id and batch numbers are both stable for the lifetime of the checkpoint.
        handler(
            read_rows(batch_df) if read_rows else batch_df,
            BatchId(f"{name}-{query_id.result()}", batch_number),
        )
        warehouse.reclaim(RETAINED_VERSIONS)

    def start_query(**trigger: str | bool) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", warehouse.checkpoint(name)
        )
        query = writer.trigger(**trigger).start()
        if not query_id.done():
            query_id.set_result(query.id)
        return query

    if pace.stop is not None:
        query = start_query(
            processingTime=f"{pace.flush_interval // timedelta(milliseconds=1)} milliseconds"
        )
        try:
            while not pace.stop.is_set() and not query.awaitTermination(
                STOP_POLL_SECONDS
            ):
                pass
        finally:
            query.stop()
    start_query(availableNow=True).awaitTermination()


def _read_commit_stream(
    table: Table, commits_per_batch: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of the table's commits and a function that reads the rows appended by a batch of commits.

    Streaming the data files directly would also pick up failed writes and files rewritten by compaction.
    """
    table.files.make_folder(table.commits.folder)
    reader = table.spark.readStream.schema("version BIGINT").option(
        "maxFilesPerTrigger", commits_per_batch
    )

    def read_appended_rows(commits: DataFrame) -> DataFrame:
        return table.read_appended(commit.version for commit in commits.collect())

    return reader.json(table.commits.folder), read_appended_rows
