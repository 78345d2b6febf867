"""Exact top-k search by inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). Vectors
are split into blocks of adjacent ids, and each block stores the min and max of every term (dimension). These
give an upper bound on a query's scores in the block. A query visits blocks in descending bound order, scores
each with the block's forward index, and stops when the next bound is below its k-th best score.

Spark pairs every query batch with every vector shard, so each task holds a bounded part of both and
nothing is broadcast. Pruning is most effective when adjacent ids have similar vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tallyweir.llm.arrays import build_ranges
from tallyweir.session import get_parallelism, materialize_with_count

_NO_SCORE = np.iinfo(np.int64).min
# Below this squared norm, the inner product of two vectors cannot overflow int64.
_MAX_SQUARED_LENGTH = 9.2e18
_QUERY_BATCH_SIZE = 128
_RUNS_PER_SHARD = 64


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` to the integer `vector` floor(scale * x), returning one row per `vec_id`.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors large enough
    to overflow a score. Rows sharing an id are deduplicated to the lexicographically greatest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.where(
            col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(transform(scaled, lambda x: floor(x))).alias("vector"))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_size: int = 32,
    rows_per_task: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` matches by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. A query never matches the vector with its own
    id, and ties are broken by the smaller id. If there are fewer than `k` candidates, all are returned. The
    shorter of two vectors is treated as zero-padded. Other columns are ignored.
    """
    if min(k, block_size, rows_per_task) < 1:
        raise ValueError("k, block_size and rows_per_task must be at least 1")
    queries, query_count = materialize_with_count(queries.select("vec_id", "vector"))
    vectors, vector_count = materialize_with_count(vectors.select("vec_id", "vector"))
    num_batches, num_shards = (
        max(1, math.ceil(count / rows_per_task))
        for count in (query_count, vector_count)
    )
    # Shard the vectors even if they fit in one task, so that the search uses every core.
    num_shards = max(
        num_shards,
        min(
            math.ceil(get_parallelism(vectors.sparkSession) / num_batches),
            vector_count // block_size,
        ),
    )

    # Shard by contiguous id range to keep adjacent ids in the same block.
    id_range = expr(
        f"vec_id div {block_size * max(1, vector_count // (num_shards * _RUNS_PER_SHARD * block_size))}"
    )
    queries = queries.withColumn(
        "batch", _hash_bucket(col("vec_id"), num_batches)
    ).withColumn("shard", _explode_buckets(num_shards))
    vectors = vectors.withColumn(
        "shard", _hash_bucket(id_range, num_shards)
    ).withColumn("batch", _explode_buckets(num_batches))

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(batch, shard, k, block_size)

    def group_by_cell(df: DataFrame) -> GroupedData:
        # One task per (batch, shard) cell. Hash partitioning or size-based coalescing would give some tasks several.
        with_cell = df.select(
            "vec_id", "vector", (col("batch") * num_shards + col("shard")).alias("cell")
        )
        return with_cell.repartitionById(num_batches * num_shards, "cell").groupBy(
            "cell"
        )

    candidates = (
        group_by_cell(queries)
        .cogroup(group_by_cell(vectors))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class BlockIndex:
    """Index of vectors in blocks sorted by id, storing each block's min and max for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        row_indices = np.pad(
            np.argsort(ids), (0, -len(ids) % block_size), "edge"
        ).reshape(-1, block_size)
        self.is_padding = np.arange(row_indices.size).reshape(row_indices.shape) >= len(
            ids
        )
        self.ids = ids[row_indices]
        self.forward = vectors[row_indices]
        self.highest, self.lowest = self.forward.max(axis=1).astype(
            float
        ), self.forward.min(axis=1).astype(float)
        self.blocks_scored = 0

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and block."""
        weights = queries.astype(float)
        rounding_margin = 1e-9 * (
            np.abs(weights) @ np.maximum(self.highest, -self.lowest).T
        )
        return (
            weights.clip(min=0) @ self.highest.T
            + weights.clip(max=0) @ self.lowest.T
            + rounding_margin
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return top-k (query id, vector id, score) rows. Queries run in lockstep, each in its own block order."""
        bounds = self.bounds(queries)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for next_block in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_block[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            self.blocks_scored += len(active)
            blocks = next_block[active]
            ids = self.ids[blocks]
            scores = np.einsum("qvt,qt->qv", self.forward[blocks], queries[active])
            scores[self.is_padding[blocks] | (ids == query_ids[active, None])] = (
                _NO_SCORE
            )

            update_mask = scores.max(axis=1) >= best_scores[active, -1]
            to_update = active[update_mask]
            ids = np.hstack([best_ids[to_update], ids[update_mask]])
            scores = np.hstack([best_scores[to_update], scores[update_mask]])
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            best_ids[to_update] = np.take_along_axis(ids, top_indices, 1)
            best_scores[to_update] = np.take_along_axis(scores, top_indices, 1)
        query_indices, ranks = np.nonzero(best_scores != _NO_SCORE)
        return np.column_stack(
            [
                query_ids[query_indices],
                best_ids[query_indices, ranks],
                best_scores[query_indices, ranks],
            ]
        )


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    results = [np.empty((0, 3), np.int64)]
    if batch.num_rows and shard.num_rows:
        columns = batch["vector"].combine_chunks(), shard["vector"].combine_chunks()
        num_dims = min(column.value_lengths().to_numpy().max() for column in columns)
        queries, vectors = (_to_matrix(column, num_dims) for column in columns)
        index = BlockIndex(shard["vec_id"].to_numpy(), vectors, block_size)
        query_ids = batch["vec_id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                index.search(query_ids[query_slice], queries[query_slice], k)
            )
    return pa.table(
        list(np.concatenate(results).T), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    dim_indices = build_ranges(0, vectors.value_lengths().to_numpy())
    in_bounds = dim_indices.values < num_dims
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[dim_indices.owners[in_bounds], dim_indices.values[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))
