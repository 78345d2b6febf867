"""Tests for benchmark decontamination: SimHash fingerprints, the Hamming index, and recall against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.decontamination import (
    HAMMING_RADIUS,
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from tallyweir.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import documents, replace_random_words, generate_text, shingle_set

BENCHMARK_SCHEMA = "item_id long, text string"


def max_window_containment(item, text):
    item_shingles = shingle_set(item, 5)
    words = text.split()
    length = len(item.split())
    windows = (" ".join(words[start : start + length]) for start in range(len(words)))
    return max(len(item_shingles & shingle_set(window, 5)) for window in windows) / len(
        item_shingles
    )


def test_window_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 9000)
    weights = rng.integers(0, 3, 9000).astype(np.int8)
    hashes[:400], weights[:400] = hashes[0], 2
    votes = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    ) * weights[:, None]
    prefix_sums = np.vstack([np.zeros(64, int), votes.cumsum(axis=0)])
    for size, actual in window_fingerprints(
        hashes, weights, [1, 14, 64, 320, 10_000]
    ).items():
        assert np.array_equal(
            actual,
            np.packbits(prefix_sums[size:] > prefix_sums[:-size]).view(np.uint64),
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9, 11])
def test_hamming_index_finds_all_neighbours_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 2, replace=False))
        for n in range(4000)
    ]
    probes = np.tile(indexed, 80) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for pairs in HammingIndex(indexed, radius).neighbours(probes)
        for pair in zip(*pairs, strict=True)
    }
    assert actual == set(
        zip(
            *np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius),
            strict=True,
        )
    )


def test_recall_against_brute_force():
    items = [generate_text(length, length) for length in range(5, 125)]
    variants = [
        (item_id, num_edits) for item_id in range(len(items)) for num_edits in range(3)
    ]
    texts = [
        f"{generate_text(n % 7, -n - 500)} {replace_random_words(items[item], num_edits, n)} {generate_text(n % 5, n + 999)}"
        for n, (item, num_edits) in enumerate(variants)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), {}, 5, HAMMING_RADIUS
    )
    batches = index.search(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], 0.8
    )
    matches = {
        (row["doc_id"], row["item_id"])
        for batch in batches
        for row in batch.to_pylist()
    }
    containment = {
        (doc, item): max_window_containment(items[item], texts[doc])
        for doc, (item, _) in enumerate(variants)
    }
    exact_pairs = {pair for pair, score in containment.items() if score == 1}
    fuzzy_pairs = {pair for pair, score in containment.items() if 0.8 <= score < 1}
    assert exact_pairs <= matches <= exact_pairs | fuzzy_pairs
    assert len(matches & fuzzy_pairs) >= 0.98 * len(fuzzy_pairs) > 100


def test_multi_pass_search_handles_edge_cases_and_shared_instructions(spark):
    item = generate_text(32, 1)
    instruction = generate_text(60, 2)
    items = [
        (7, item),
        (7, item),
        (8, None),
        (9, ""),
        (10, "too short"),
        (None, generate_text(20, 3)),
    ]
    items += [(20 + n, f"{instruction} {generate_text(6, n + 50)}") for n in range(10)]
    contaminated = [
        (0, f"{generate_text(30_000, 4)} {item}"),
        (1, f"“{item.upper().replace(' ', '!! ')}”"),
        (2, item.rpartition(" ")[0]),
        *[(None, f"{item} {item}")] * 2,
        (3, generate_text(20, 3)),
        (4, items[-1][1]),
    ]
    halves = " ".join(item.split()[:16]), " ".join(item.split()[16:])
    clean = [
        (4, generate_text(99, 5)),
        (5, None),
        (6, ""),
        (7, "too short"),
        (8, f"{instruction} {generate_text(9, 6)}"),
    ]
    clean += enumerate(halves, 9)
    docs_df = documents(spark, contaminated + clean).coalesce(1)
    passages_df = find_benchmark_passages(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA), bytes_per_pass=2000
    )

    flags = flag_contaminated(docs_df, passages_df).collect()
    assert len(flags) == len(contaminated + clean)
    assert {
        (row.doc_id, row.item_id, row.first_word, row.similarity)
        for row in flags
        if row.contaminated
    } == {
        (0, 7, 30_000, 1),
        (1, 7, 0, 1),
        (2, 7, 0, 27 / 28),
        (None, 7, 0, 1),
        (3, None, 0, 1),
        (4, 29, 0, 1),
    }
    clean_df = drop_contaminated(docs_df, passages_df)
    assert (
        clean_df.columns == docs_df.columns
        and sorted((row.doc_id, row.text) for row in clean_df.collect()) == clean
    )


@pytest.mark.parametrize("bytes_per_pass", [50, 2000])
def test_short_items_and_unsegmented_scripts_match_verbatim(spark, bytes_per_pass):
    # The questions are synthetic test data.
    items = [
        "Define oxidative phosphorylation",
        "世界上最高的山峰是哪一座？",
        "春天、夏天、秋天、冬天、哪个最冷",
        "Yes",
    ]
    contaminated = [
        f"{generate_text(9, 1)} DEFINE oxidative, phosphorylation!",
        f"quiz 请问{items[1]}请回答",
        f"请问{items[2]}呢",
    ]
    clean = [
        "redefine oxidative phosphorylation",
        "define oxidative",
        "phosphorylation",
        "世界上最高的楼",
        "Yes",
        None,
    ]
    docs_df = documents(spark, contaminated + clean).coalesce(1)
    benchmark_df = spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA)
    passages_df = find_benchmark_passages(
        docs_df, benchmark_df, bytes_per_pass=bytes_per_pass
    )

    actual = passages_df.select(
        "doc_id", "item_id", "first_word", "similarity"
    ).collect()
    assert sorted(actual) == [(0, 0, 9, 1), (1, 1, 1, 1), (2, 2, 0, 1)]
    assert drop_contaminated(docs_df, passages_df).count() == len(clean)


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_passages(
        documents(spark, [generate_text(50, 1)]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    ).isEmpty()
