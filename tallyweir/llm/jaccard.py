"""Exact, size-aware Jaccard self-join on word shingles.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Similar documents
share two prefix tokens (see `shingle_sets`). Small prefixes enumerate their two-token subsets and are joined on
those. Large prefixes have too many subsets, so they scan the posting lists of their tokens and count matches.
The size boundary between the two strategies minimises the estimated cost. Candidate pairs are then verified
on their full sets.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size yields one
shingle containing all its words. A null text, or one without words, has no shingles and matches nothing.
Rows with a null `doc_id` are dropped; for duplicate ids, the row whose text sorts last is used.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyweir.llm.frames import deduplicate_by_doc_id
from tallyweir.llm.shingle_sets import ShingleSets
from tallyweir.operators.identities import find_connected_components
from tallyweir.session import broadcast_if_small, materialize

# Members of posting lists longer than this are first linked through the list's most representative member.
LONG_POSTING_LIST_THRESHOLD = 8

# Shuffling a subset costs about as much as scanning this many posting list entries.
_SUBSET_COST = 2
_MAX_BOUNDARY = 256


class JaccardJoinResult(NamedTuple):
    """All `links` between distinct sets, and the `members` of each set."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> JaccardJoinResult:
    """Find all pairs of distinct sets with 100 * `intersection` >= `percent` * `union`, as `left_id` < `right_id`.

    Documents with identical shingles share one set, identified by their smallest `doc_id`. `boundary` overrides the
    cost-based choice. The output is quadratic in the size of a near-duplicate cluster; `similarity_components` avoids that.
    """
    sets = _build_shingle_sets(docs, shingle_words, percent)
    postings = materialize(sets.prefixes(percent)).withColumn(
        "component", col("set_id")
    )
    return JaccardJoinResult(
        _verify_pairs(sets, _candidates(postings, percent, boundary), percent),
        sets.members(),
    )


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id reachable via `jaccard_join` links.

    The result is exact, but large near-duplicate clusters are not expanded into all pairs. Members of a long posting
    list are first verified against its centre, and the join then skips pairs that are already connected.
    """
    sets = _build_shingle_sets(docs, shingle_words, percent)
    postings = materialize(sets.prefixes(percent))
    initial_roots = find_connected_components(
        _as_edges(_verify_pairs(sets, _pair_with_centers(postings), percent))
    )
    postings = materialize(_with_root(postings, initial_roots, "component"))
    links = _verify_pairs(sets, _candidates(postings, percent, boundary), percent)
    roots = find_connected_components(initial_roots.unionByName(_as_edges(links)))
    return _with_root(sets.members(), roots, "component_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Texts without words are all kept."""
    components = similarity_components(docs, shingle_words, percent)
    duplicate_ids = broadcast_if_small(
        components.where("doc_id <> component_id").select("doc_id")
    )
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def choose_boundary(histogram: list[tuple[int, int, int]]) -> int:
    """Return the prefix length cutoff for subset enumeration that minimises the total estimated cost.

    Each histogram row holds a prefix length, the number of sets and the number of posting list entries to scan.
    A subset costs one shuffled row plus a match with every set containing both tokens, assuming independent tokens.
    """
    total_sets = sum(n_sets for _, n_sets, _ in histogram)
    best_savings = savings = 0.0
    boundary = 0
    for prefix_length, n_sets, n_entries in sorted(histogram):
        list_length = n_entries / (n_sets * prefix_length)
        savings += n_entries - n_sets * math.comb(prefix_length, 2) * (
            _SUBSET_COST + list_length * list_length / total_sets
        )
        if savings > best_savings and prefix_length <= _MAX_BOUNDARY:
            best_savings, boundary = savings, prefix_length
    return boundary


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> ShingleSets:
    # A threshold above 50% guarantees that two distinct matching sets share at least two shingles.
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 51 to 100")
    return ShingleSets(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), shingle_words
    )


def _pair_with_centers(postings: DataFrame) -> DataFrame:
    """Pair each set with the centres of its shortest and longest posting lists above the length threshold.

    A list's centre is the member whose rarest shingle is most frequent. Among near-duplicates, that is the least edited one.
    """
    center = max_by("set_id", struct("rarest", "set_id")).alias("centre")
    long_lists = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("length"), center)
        .where(f"length > {LONG_POSTING_LIST_THRESHOLD}")
    )
    by_length = struct("length", "token")
    return (
        postings.join(long_lists, "token")
        .where("set_id <> centre")
        .groupBy("set_id")
        .agg(
            array(min_by("centre", by_length), max_by("centre", by_length)).alias(
                "centres"
            )
        )
        .select(
            explode(array_distinct("centres")).alias("left_id"),
            col("set_id").alias("right_id"),
        )
    )


def _candidates(postings: DataFrame, percent: int, boundary: int | None) -> DataFrame:
    """Generate candidate pairs of sets from different components that share two prefix tokens."""
    prefixes = materialize(_cross_component_prefixes(postings, percent))
    prefix_length = size("entries")
    if boundary is None:
        histogram = prefixes.groupBy(least(prefix_length, lit(_MAX_BOUNDARY + 1))).agg(
            count("*"), F.sum("scan_cost")
        )
        boundary = choose_boundary(histogram.collect())
    entries = prefixes.select(
        "*",
        (prefix_length > boundary).alias("is_large"),
        posexplode("entries").alias("at", "entry"),
    )
    common_cols = ["set_id", "size", "component", "entry.probes"]

    subsets = (
        entries.where("NOT is_large")
        .withColumn("second", explode(F.slice("entries", col("at") + 2, prefix_length)))
        .select(
            *common_cols,
            xxhash64("entry.token", "second.token").alias("key"),
            expr("second.rest + 1 AS reach"),
        )
    )
    # Any token after a set's first may be the second shared token, so add one to the overlap upper bound.
    indexed = entries.select(
        *common_cols,
        "entry.token",
        "is_large",
        expr("entry.rest + least(at, 1) AS reach"),
    )
    probes = indexed.withColumn(
        "is_large", explode(array_distinct(array(lit(True), ~col("is_large"))))
    )
    join_sides = [
        side.withColumn("key", xxhash64("token", "is_large"))
        for side in (probes, indexed)
    ]

    small_pairs = _join_candidates(subsets, subsets, percent).distinct()
    large_pairs = (
        _join_candidates(*join_sides, percent)
        .groupBy("left_id", "right_id")
        .count()
        .where("count >= 2")
        .drop("count")
    )
    return small_pairs.unionByName(large_pairs)


def _cross_component_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """Collect each set's `entries` from posting lists that span multiple components, in global token order.

    An entry `probes` its list unless it belongs to the list's largest component. Every cross-component pair
    therefore has a probing entry, and the largest component is never joined to itself.
    """
    component_stats = postings.groupBy("token", "component").agg(
        count("*").alias("length"), F.min("size").alias("smallest")
    )
    list_stats = component_stats.groupBy("token").agg(
        F.sum("length").alias("length"),
        F.min("smallest").alias("smallest"),
        F.max(struct("length", "component")).alias("largest"),
    )
    is_probe = col("component") != col("largest.component")
    return (
        postings.join(materialize(list_stats.where("length > largest.length")), "token")
        .where(
            _meets_threshold(col("rest") + 1, col("size") + col("smallest"), percent)
        )
        .groupBy("set_id", "size", "component")
        .agg(
            sort_array(
                collect_list(struct("rest", "token", is_probe.alias("probes"))),
                asc=False,
            ).alias("entries"),
            F.sum(
                col("length") - when(is_probe, 1).otherwise(col("largest.length"))
            ).alias("scan_cost"),
        )
        .where(size("entries") >= 2)
    )


def _join_candidates(probes: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """Return one row per join key and pair of sets whose overlap upper bound meets the threshold (positional filter)."""
    join_condition = expr(
        "a.key = b.key AND a.component <> b.component AND (a.set_id < b.set_id OR NOT b.probes)"
    )
    positional_filter = _meets_threshold(
        least("a.reach", "b.reach"), col("a.size") + col("b.size"), percent
    )
    return (
        probes.where("probes")
        .alias("a")
        .join(indexed.alias("b"), join_condition & positional_filter)
        .select(
            least("a.set_id", "b.set_id").alias("left_id"),
            greatest("a.set_id", "b.set_id").alias("right_id"),
        )
    )


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)


def _verify_pairs(sets: ShingleSets, pairs: DataFrame, percent: int) -> DataFrame:
    return sets.overlaps(pairs).where(
        100 * col("intersection") >= percent * col("union")
    )


def _as_edges(links: DataFrame) -> DataFrame:
    return links.select(
        greatest("left_id", "right_id").alias("node"),
        least("left_id", "right_id").alias("root"),
    )


def _with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn(output_col, coalesce("root", "set_id")).drop("root")
