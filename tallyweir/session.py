"""Spark session configuration, the shared checkpoint directory, and DataFrame materialization helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

# Results depend on these, so they are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use the last value of a duplicate JSON key instead of failing to parse the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These only affect performance and memory use, so existing session values take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A request can be as large as 1 MB, so the default batch size could exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
}

# Defaults for local mode only; on a cluster they would produce too many files and too few listing tasks.
LOCAL_SETTINGS = {
    # Writes should use every core, whether they target many small day partitions or one large one.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}

ROWS_PER_TASK_SETTING = "spark.tallyweir.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

MAX_BROADCAST_KEYS = 1_000_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyweir").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The worker runs several plans per batch, which should all fit in the codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Recording the Python call site of every column costs more than planning a report.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Called by readers and warehouses."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (
        PREFERRED_SETTINGS | (LOCAL_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyweir-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without running an extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, expr("count(*) AS rows")))
    return materialized_df, observation.get["rows"]


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join and add a broadcast hint if its row count is within the limit.

    Adaptive query execution would only switch to a broadcast join after shuffling the large side.
    """
    materialized_df, row_count = materialize_with_count(keys_df)
    return (
        broadcast(materialized_df)
        if row_count <= MAX_BROADCAST_KEYS
        else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
