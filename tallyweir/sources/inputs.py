"""Batch readers for captured input, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallyweir import schemas
from tallyweir.session import configure, get_parallelism, materialize
from tallyweir.sources.files import FileSystem

# The typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_input_path(input_dir: str, table: str) -> str:
    """Return the path of an input table: `<table>.parquet`, either a file or a directory."""
    return f"{input_dir}/{table}.parquet"


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table defined in `schemas.INPUT_TABLE_SCHEMAS` from `input_dir`."""
    return (
        configure(spark)
        .read.schema(schemas.INPUT_TABLE_SCHEMAS[table])
        .parquet(get_input_path(input_dir, table))
    )


def read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the captured bulk requests, ready for validation."""
    return _read_for_parsing(spark, input_dir, "bulk_requests", "request_no")


def read_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the message log, ready for decoding."""
    return _read_for_parsing(spark, input_dir, "stream_messages", "message_id")


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one request body per line as captured requests.

    The files have no request numbers, so unique ones are generated and materialized to keep them stable.
    Each request's `received_at` is the modification time of its file.
    """
    lines_df = configure(spark).read.text(path)
    return materialize(
        lines_df.select(
            monotonically_increasing_id().alias("request_no"),
            col("_metadata.file_modification_time").alias("received_at"),
            lit(None).cast("string").alias("experiment_mode"),
            col("value").alias("body"),
        )
    )


def _read_for_parsing(
    spark: SparkSession, input_dir: str, table: str, unique_key: str
) -> DataFrame:
    """Read a table of JSON strings, repartitioning it if needed to use all cores.

    JSON compresses so well that a few row groups can take minutes to parse. A table that is already large
    enough to saturate the cluster is not shuffled.
    """
    path = get_input_path(input_dir, table)
    df = read_input(spark, input_dir, table)
    if (
        FileSystem(spark, path).size(path).bytes
        < get_parallelism(spark) * ROW_GROUP_BYTES
    ):
        return df.repartition(get_parallelism(spark), unique_key)
    return df
