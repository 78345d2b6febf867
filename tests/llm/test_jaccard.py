"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallyweir.llm.jaccard import (
    choose_boundary,
    drop_near_duplicates,
    jaccard_join,
    similarity_components,
)
from tallyweir.llm.shingle_sets import ShingleSets
from tests.llm.corpus import documents, replace_random_words, generate_text, shingle_set


def generate_near_duplicate_texts():
    """Generate dense clusters, edit chains, boilerplate and tiny shingle sets, with many pairs near the threshold."""
    rng = random.Random(0)
    chain = [generate_text(120, 1)]
    footer = generate_text(40, 2)
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    cluster = [replace_random_words(generate_text(90, 3), n % 5, n) for n in range(90)]
    with_footer = [f"{generate_text(n % 12, n + 100)} {footer}" for n in range(50)]
    prefixes = [" ".join(generate_text(40, 4).split()[:length]) for length in range(40)]
    short_texts = [
        " ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(150)
    ]
    long_texts = [
        generate_text(20_000, 5),
        replace_random_words(generate_text(20_000, 5), 200, 1),
        replace_random_words(generate_text(20_000, 5), 900, 2),
    ]
    texts = [
        *chain,
        *cluster,
        *with_footer,
        *prefixes,
        *short_texts,
        *long_texts,
        None,
        None,
        "",
        " \t\n",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


TEXTS = generate_near_duplicate_texts()


def brute_force_similar_pairs(shingles, threshold_pct):
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    candidates = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]}


def reference_components(texts, shingle_size, threshold_pct):
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b, *_ in brute_force_similar_pairs(shingles, threshold_pct):
        if component_ids[a] != component_ids[b]:
            new_root, old_root = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_connected_components_match_brute_force(spark, width, percent):
    actual = similarity_components(
        documents(spark, TEXTS.items()).coalesce(2), width, percent
    ).collect()
    assert sorted(map(tuple, actual)) == reference_components(TEXTS, width, percent)


@pytest.mark.parametrize("boundary", [0, 6, 40])
def test_join_finds_all_similar_pairs_for_any_boundary(spark, boundary):
    result = jaccard_join(documents(spark, TEXTS.items()).coalesce(2), 4, 80, boundary)
    set_ids = {
        frozenset(shingle_set(text, 4)): doc_id
        for doc_id, text in sorted(TEXTS.items(), reverse=True)
    }
    assert sorted(map(tuple, result.links.collect())) == sorted(
        brute_force_similar_pairs(
            {set_id: shingles for shingles, set_id in set_ids.items()}, 80
        )
    )
    for row in result.members.collect():
        assert row.set_id == (
            set_ids[frozenset(shingle_set(TEXTS[row.doc_id], 4))]
            if row.n_shingles
            else row.doc_id
        )


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_overlaps = ShingleSets.overlaps

    def spy_overlaps(shingle_sets, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_overlaps(shingle_sets, pairs_df)

    monkeypatch.setattr(ShingleSets, "overlaps", spy_overlaps)
    cluster = [
        replace_random_words(generate_text(150, 1), n % 3, n) for n in range(900)
    ]
    assert {
        row.component_id
        for row in similarity_components(documents(spark, cluster)).collect()
    } == {0}
    assert sum(pair_counts) <= 2 * len(cluster)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(100, 1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (4, text.upper()),
        *[(6, "twice")] * 2,
        (7, "a"),
        (7, "b"),
        (7, None),
    ]
    docs_df = documents(spark, [*rows, (8, None), (9, None), (10, ""), (None, "no id")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], (6, "twice"), (7, "b"), (8, None), (9, None), (10, "")]
    assert (
        sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == expected
    )


def test_boundary_is_chosen_by_estimated_cost():
    assert choose_boundary([]) == 0
    assert choose_boundary([(5, 10_000, 50_000), (50, 10_000, 500_000)]) == 0
    assert choose_boundary([(5, 10_000, 1_000_000), (50, 10_000, 10_000_000)]) == 5
    assert choose_boundary([(5, 10_000, 5_000_000), (50, 10_000, 50_000_000)]) == 50
