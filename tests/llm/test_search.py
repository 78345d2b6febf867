"""Tests for top-k vector search against a brute-force reference."""

import math
import random
import re
from operator import mul

import numpy as np

from tallyweir.llm.search import BlockIndex, quantize, top_k
from tallyweir.session import get_parallelism
from tests.llm.corpus import get_executed_plan, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
        "vector",
        "rank",
    )


def test_top_k_handles_ties_and_invalid_vectors_across_tasks(spark):
    rng = random.Random(0)
    valid_vectors = {
        n: [rng.randint(-2, 2) / 3 for _ in range(3)] for n in range(-50, 150)
    } | {150: [], 160: [1.0] * 9}
    invalid_vectors = [None, [None, 9.0], [math.nan], [math.inf], [1e30]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 200),
        (None, [9.0]),
        (0, valid_vectors[0]),
        (1, [-9.0]),
    ]
    vectors_df = quantize(embeddings(spark, rows))
    actual = top_k(
        vectors_df.where("vec_id % 2 = 0"),
        vectors_df,
        k=7,
        block_size=4,
        rows_per_task=60,
    ).collect()

    quantized = {
        n: [math.floor(1024 * float(np.float32(x))) for x in vector]
        for n, vector in valid_vectors.items()
    }
    expected = set()
    for query_id in (n for n in quantized if n % 2 == 0):
        ranked = sorted(
            (-sum(map(mul, quantized[query_id], quantized[n])), n)
            for n in quantized
            if n != query_id
        )
        expected |= {
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:7], 1)
        }
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_fewer_candidates_than_k(spark):
    vectors_df = quantize(embeddings(spark, [(0, [1.0]), (1, [-0.0001])]))
    assert sorted(map(tuple, top_k(vectors_df, vectors_df).collect())) == [
        (0, 1, 1, -1024),
        (1, 1, 0, -1024),
    ]


def test_small_table_search_uses_full_parallelism(spark):
    vectors_df = quantize(
        embeddings(spark, [(n, [float(n)]) for n in range(32 * get_parallelism(spark))])
    )
    plan = get_executed_plan(top_k(vectors_df.where("vec_id = 1"), vectors_df))
    cell_exchanges = re.findall(r"Exchange (\w+)\(\S*cell#\S+ (\d+)\)", plan)
    assert (
        cell_exchanges
        == [("shufflepartitionidpassthrough", str(get_parallelism(spark)))] * 2
    )


def test_index_prunes_blocks_from_unrelated_clusters():
    ids = np.arange(1600)
    vectors = 1000 * np.eye(16, dtype=np.int64)[ids // 100] + np.random.default_rng(
        0
    ).integers(-20, 20, (1600, 16))
    index = BlockIndex(ids, vectors, 20)
    actual = index.search(ids[::100], vectors[::100], 5)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(16), ids[::100]] = -1
    assert np.array_equal(
        actual[:, 1].reshape(16, 5), np.argsort(-scores, kind="stable")[:, :5]
    )
    assert index.blocks_scored <= 16 * 5
