"""File-based streaming sources. Any streaming DataFrame with the same schema can be used instead."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.session import configure, get_parallelism
from tallyweir.sources.commits import BatchId
from tallyweir.sources.files import FileSystem
from tallyweir.sources.inputs import get_input_path, read_input
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import Warehouse

# The column that defines arrival order for each input table.
ARRIVAL_ORDER_COLUMNS = {
    "events_raw": "id",
    "bulk_requests": "request_no",
    "stream_messages": "message_id",
    "service_logs": "line_id",
}

# Target bytes per file (and so per task) in a replayed batch. Files per batch are capped at the core count.
REPLAY_FILE_BYTES = 256 * 1024

MAX_FILES_PER_CORE = 16


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder using an input table's schema."""
    reader = configure(spark).readStream.schema(schemas.INPUT_TABLE_SCHEMAS[table_name])
    # By default, Spark skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_input(
    warehouse: Warehouse, folder: str, table_name: str, num_batches: int
) -> DataFrame:
    """Replay an input table as a stream of about `num_batches` micro-batches, or more if they would be too large.

    A table with enough files is streamed in place. A micro-batch reads at least one whole file, so a table
    with too few files is first range-partitioned by arrival order and staged in the warehouse.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1.")
    spark = warehouse.spark
    path = get_input_path(folder, table_name)
    size = FileSystem(spark, path).size(path)
    if size.files > num_batches:
        return read_parquet_stream(
            spark,
            path,
            table_name,
            min(size.files // num_batches, MAX_FILES_PER_CORE * get_parallelism(spark)),
        )

    input_df = read_input(spark, folder, table_name)
    batch_bytes = size.bytes / num_batches
    files_per_batch = max(
        1, min(get_parallelism(spark), math.ceil(batch_bytes / REPLAY_FILE_BYTES))
    )
    staging_table = warehouse.table(
        TableLayout(
            f"replayed_{table_name}",
            schemas.INPUT_TABLE_SCHEMAS[table_name],
            fixed_files=True,
        )
    )
    staging_table.append(
        input_df.repartitionByRange(
            num_batches * files_per_batch, ARRIVAL_ORDER_COLUMNS[table_name]
        ),
        BatchId("replay"),
    )
    (staging_path,) = staging_table.folders() or [f"{staging_table.path}/empty"]
    staging_table.files.make_folder(staging_path)
    return read_parquet_stream(spark, staging_path, table_name, files_per_batch)
