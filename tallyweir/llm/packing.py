"""Pack token chunks into fixed-length sequences using best-fit decreasing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): chunks are processed longest first,
and each is assigned to the open sequence with the least remaining capacity that fits it. A segment tree over
the remaining capacities finds that sequence in time logarithmic in the sequence length.

Chunks are hash-partitioned into pools that are packed independently. Every pool has the same length
distribution, so the overhead is about one sequence per pool. Spark sorts each pool and one task streams it.
Only the lengths are sent to Python. The token ids stay in Spark-managed memory, which can spill to disk.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyweir.llm.tokens import tokenize_and_chunk

BYTES_PER_POOL = 48 << 20
# Shuffle overhead per chunk, excluding its token ids. Keeps pools of tiny documents bounded too.
_BYTES_PER_ROW = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    bytes_per_pool: int = BYTES_PER_POOL,
) -> DataFrame:
    """Return the chunks from `tokenize_and_chunk`, each with its `sequence_id` and `offset` in that sequence.

    A sequence holds at most `max_length` token ids, without gaps. A null or empty text occupies one position,
    for its end token. Duplicate rows are packed once per occurrence, and chunks of equal length are ordered
    by document, so the result does not depend on input order or partitioning.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW
    num_pools = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / bytes_per_pool)
    chunks = tokenize_and_chunk(docs, tokenizer_file, max_length, end_id)

    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        packers = defaultdict(lambda: BestFitBins(max_length))
        for pool_ids, lengths in batches:
            rows = zip(pool_ids.to_pylist(), lengths.to_pylist(), strict=True)
            bin_ids, offsets = np.array(
                [packers[pool_id].place(length) for pool_id, length in rows], np.int64
            ).T
            sequence_ids = bin_ids * num_pools + pool_ids.to_numpy()
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    # Each placement depends on the preceding rows, so the optimizer must not drop the sort or push filters down.
    pack_udf = arrow_udf(
        pack_batches, "sequence_id long, offset long"
    ).asNondeterministic()
    return (
        chunks.withColumn(
            "pool", pmod(xxhash64("doc_id", "piece", "ids"), lit(num_pools)).cast("int")
        )
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "ids")
        .withColumn("place", pack_udf("pool", "length"))
        .select(*chunks.columns, "place.*")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its `ids`, plus the `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class BestFitBins:
    """Best-fit bin packer backed by a max segment tree. Leaf r holds r if an open bin has remaining capacity r."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or a new one if none fits, and return the bin id and offset."""
        if self._tree[1] < length:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        else:
            free_space = self._tightest_room(length)
            bin_id = self._bins_with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._bins_with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._bins_with_room[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
