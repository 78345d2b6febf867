"""Split documents into contiguous shards of nearly equal byte size using a distributed prefix sum.

Documents are range-partitioned. A document's global offset is the total size of the preceding
partitions plus a running sum within its own, and shard boundaries fall at equal byte intervals.
Planning reads only the sizes, so the texts are shuffled once.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyweir.session import get_parallelism, materialize

BYTES_PER_PARTITION = 32 << 20
# Caps the number of partition totals and range boundaries, which are collected on one node and broadcast.
MAX_PARTITIONS = 200_000


def assign_shards(
    docs: DataFrame, shards: int = 16, bytes_per_partition: int = BYTES_PER_PARTITION
) -> DataFrame:
    """Assign documents to shards in `doc_id` order, adding `size`, `shard` and `slot` columns.

    `size` is the text's UTF-8 byte length plus one for a separator, so 1 for a null or empty text. A document
    goes to the shard containing its midpoint, so a shard deviates from its target size by less than the largest
    document, and may be empty next to a very large one. `slot` is the 0-based position within the shard.

    Null ids sort first, and rows sharing an id are ordered by a hash of their text. Duplicate rows and
    identical texts each get their own slot. The three new columns overwrite any of the same name.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct("doc_id", xxhash64("text").alias("tie")).alias("key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
    )
    sizes = materialize(keyed_docs.drop("row"))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    target_partitions = min(
        max(
            get_parallelism(docs.sparkSession),
            math.ceil(total_bytes / bytes_per_partition),
        ),
        MAX_PARTITIONS,
    )
    partition_id, num_partitions = _key_ranges(sizes, target_partitions)
    offsets = broadcast(
        materialize(_partition_offsets(sizes.withColumn("partition", partition_id)))
    )

    def add_position_and_shard(df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("partition")
            .orderBy("key", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumn("partition", partition_id)
            .repartitionById(num_partitions, "partition")
            .join(offsets, "partition")
            .withColumn("end", col("bytes_before") + F.sum("size").over(running_window))
            .withColumn(
                "position", col("rows_before") + count("*").over(running_window)
            )
            .withColumn(
                "shard",
                expr(f"int((2BD * end - size) * {shards} div {2 * total_bytes})"),
            )
        )

    shard_starts = broadcast(
        add_position_and_shard(sizes)
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    row = col("row").withField("size", col("size")).withField("shard", col("shard"))
    row = row.withField("slot", col("position") - col("first"))
    return (
        add_position_and_shard(keyed_docs)
        .join(shard_starts, "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to one new Parquet directory per shard, and return per-shard statistics.

    A large shard is written by multiple tasks; each of its files holds a contiguous range of slots.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        path
    )
    return written_docs.groupBy("shard").agg(
        count("*").alias("documents"),
        F.sum("size").alias("bytes"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def _key_ranges(sizes: DataFrame, target_partitions: int) -> tuple[Column, int]:
    """Return the range partition id of `key` and the partition count. Boundaries stay fixed across passes and retries."""
    partitioned = sizes.repartitionByRange(target_partitions, "key")
    min_keys = partitioned.groupBy(spark_partition_id()).agg(F.min("key").alias("key"))
    boundaries_json = min_keys.agg(
        to_json(F.slice(sort_array(collect_list("key")), 2, MAX_PARTITIONS))
    ).first()[0]
    num_partitions = len(json.loads(boundaries_json)) + 1
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sizes.schema["key"].dataType)
    )
    steps = lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= col("key"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), binary_search_step), num_partitions


def _partition_offsets(sizes: DataFrame) -> DataFrame:
    totals = sizes.groupBy("partition").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy("partition")
    return totals.select(
        "partition",
        (F.sum("bytes").over(running_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
    )
