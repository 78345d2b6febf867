"""Document shingle sets: sizes, exact duplicates, prefix filtering and exact overlaps.

Two sets with Jaccard similarity t overlap in at least t times the size of either. Under a global shingle order,
they therefore share two shingles within their prefixes: the first 1 - t of each set, plus two. Shingles are ordered
by ascending document frequency across the corpus, and those unique to one document cannot match. Most documents
end up with an empty prefix, and boilerplate stays out of the prefixes of documents with original content.

There are about as many shingles as words, so they are shuffled as packed byte strings rather than as rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, pmod

from tallyweir.llm.arrays import (
    RaggedArray,
    from_binary,
    lookup_indices,
    run_start_mask,
    iter_slices,
)
from tallyweir.llm.memory import with_memory_release
from tallyweir.llm.words import hash_shingles, tokenize_on_whitespace
from tallyweir.session import broadcast_if_small, materialize

SHINGLES_PER_GROUP = 1 << 20
MAX_HOT_SHINGLES = 1 << 16

_MIN_GROUPS = 127
# For hot key detection, each batch slice emits a shingle once per this many documents containing it.
_HOLDERS_PER_REPORT = 16
# Token bit layout: frequency class in the top byte, then the hash group, then the low 32 bits of the shingle hash.
_CLASS_SHIFT, _HOT_CLASS = 56, 127


class ShingleSets:
    """Each document's distinct `width`-word shingles, compared as 64-bit hashes. Document ids must be unique."""

    def __init__(self, docs: DataFrame, width: int) -> None:
        self._texts = docs.select(col("doc_id").cast("long"), "text")
        self._width = width
        schema = "doc_id long, size long, digest binary, reports array<long>"
        summarize = with_memory_release(lambda batches: _summarize_sets(batches, width))
        self._described = materialize(self._texts.mapInArrow(summarize, schema))
        self._distinct = materialize(
            self._described.where("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("set_id"))
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `set_id`: the smallest id with an identical set, or its own id if empty."""
        return self._described.join(self._distinct, ["digest", "size"], "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("set_id", "doc_id").alias("set_id"),
        )

    def prefixes(self, threshold_pct: int) -> DataFrame:
        """Return each shared prefix `token` of every distinct set, with the set's `set_id` and `size`.

        Equal shingles have equal tokens. Collisions are rare and only add candidates. Token values increase with
        frequency, and `rest` counts the set's tokens from this one onward. `rarest` is the set's first token or,
        if it has unshared shingles, their negated count.
        """
        width = self._width
        hot_shingles = self._hot_shingles()
        total_shingles = self._described.agg(F.sum("size")).first()[0] or 0
        num_groups = _next_prime(max(_MIN_GROUPS, total_shingles // SHINGLES_PER_GROUP))
        partition_shingles = with_memory_release(
            lambda batches: _partition_by_shingle(
                batches, width, hot_shingles, num_groups
            )
        )
        by_shingle = self._texts.mapInArrow(
            partition_shingles, "group long, ids binary, values binary"
        )

        def rank_shared(packed: pa.Table) -> pa.Table:
            return _rank_shared_shingles(packed, num_groups)

        def extract_prefixes(packed: pa.Table, sets: pa.Table) -> pa.Table:
            return _extract_prefixes(packed, sets, threshold_pct)

        by_document = (
            by_shingle.groupBy("group")
            .applyInArrow(rank_shared, by_shingle.schema)
            .groupBy("group")
        )
        sets = self._distinct.select(
            pmod("set_id", lit(num_groups)).alias("group"), "set_id", "size"
        ).groupBy("group")
        schema = "set_id long, size long, token long, rest long, rarest long"
        return by_document.cogroup(sets).applyInArrow(extract_prefixes, schema)

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Compute the `intersection` and `union` sizes for each (`left_id`, `right_id`) pair.

        The left text is joined last so that Spark can detect and split partitions skewed by a frequent left id.
        """
        width, pairs = self._width, materialize(pairs)
        candidate_ids = pairs.select(
            explode(array("left_id", "right_id")).alias("doc_id")
        ).distinct()
        texts = self._texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        text_pairs = pairs.join(texts.toDF("right_id", "right"), "right_id").join(
            texts.toDF("left_id", "left"), "left_id"
        )
        schema = "left_id long, right_id long, intersection long, union long"
        return text_pairs.mapInArrow(
            with_memory_release(lambda batches: _compute_overlaps(batches, width)),
            schema,
        )

    def _hot_shingles(self) -> np.ndarray:
        """Return the shingles frequent enough to skew their hash group, in ascending order of frequency."""
        report_counts = (
            self._described.select(explode("reports").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        most_frequent = (
            report_counts.orderBy(desc("count"), "shingle")
            .limit(MAX_HOT_SHINGLES)
            .collect()
        )
        return np.array([row.shingle for row in reversed(most_frequent)], np.int64)


def _hash_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return hash_shingles(tokenize_on_whitespace(texts).hashes, width).distinct()


def _summarize_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        sets = _hash_shingle_sets(docs["text"], width)
        shingles, doc_freqs = np.unique(sets.values, return_counts=True)
        reports = np.repeat(shingles, doc_freqs // _HOLDERS_PER_REPORT)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "size": sets.sizes,
                "digest": [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in sets.split()
                ],
                "reports": RaggedArray(
                    reports, np.append(0, np.full(len(docs), len(reports)))
                ).to_arrow(),
            }
        )


def _partition_by_shingle(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot_shingles: np.ndarray,
    num_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Assign shingles to hash groups. Hot shingles need no counting, so they go to negative groups by document id."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        sets = _hash_shingle_sets(docs["text"], width)
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), sets.sizes)
        hot_rank = lookup_indices(sets.values, hot_shingles)
        group_ids = np.where(
            hot_rank < 0, (sets.values >> 32) % num_groups, -1 - doc_ids % num_groups
        )
        yield _pack_by_group(
            group_ids,
            doc_ids,
            np.where(hot_rank < 0, sets.values, hot_rank).astype(np.uint32),
        )


def _rank_shared_shingles(packed: pa.Table, num_groups: int) -> pa.Table:
    """Count one group's shingles, encode the shared ones as frequency-ordered tokens, and regroup by document id."""
    group_id = packed["group"][0].as_py()
    doc_ids = from_binary(packed["ids"], np.int64)
    values = from_binary(packed["values"], np.uint32).astype(np.int64)
    if group_id < 0:
        tokens = _HOT_CLASS << _CLASS_SHIFT | values
    else:
        codes = pa.array(values).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(codes)[codes]
        doc_ids = doc_ids[doc_freqs > 1]
        values = values[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        frequency_class = np.frexp(doc_freqs * doc_freqs)[1].astype(np.int64)
        tokens = frequency_class << _CLASS_SHIFT | (group_id & 0xFFFFFF) << 32 | values
    return pa.table(_pack_by_group(doc_ids % num_groups, doc_ids, tokens))


def _extract_prefixes(packed: pa.Table, sets: pa.Table, threshold_pct: int) -> pa.Table:
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    set_idx = lookup_indices(from_binary(packed["ids"], np.int64), set_ids)
    set_idx, tokens = (
        set_idx[set_idx >= 0],
        from_binary(packed["values"], np.int64)[set_idx >= 0],
    )
    min_overlap = -(-sizes * threshold_pct // 100)
    num_shared = np.bincount(set_idx, minlength=len(sizes))
    num_shared[num_shared < min_overlap] = 0
    set_idx, tokens = set_idx[num_shared[set_idx] > 0], tokens[num_shared[set_idx] > 0]
    order = np.lexsort((tokens, set_idx))
    set_idx, tokens = set_idx[order], tokens[order]
    num_remaining = np.cumsum(num_shared)[set_idx] - np.arange(len(set_idx))
    rarest = np.where(
        (num_shared < sizes)[set_idx],
        (num_shared - sizes)[set_idx],
        tokens[(np.cumsum(num_shared) - num_shared)[set_idx]],
    )
    prefixes = {
        "set_id": set_ids[set_idx],
        "size": sizes[set_idx],
        "token": tokens,
        "rest": num_remaining,
        "rarest": rarest,
    }
    return pa.table(prefixes).filter(num_remaining >= min_overlap[set_idx] - 1)


def _compute_overlaps(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for pairs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["left"])
    ):
        left = _hash_shingle_sets(pairs["left"], width)
        right = _hash_shingle_sets(pairs["right"], width)
        set_pairs = zip(left.split(), right.split(), strict=True)
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs],
            np.int64,
        )
        sizes = {
            "intersection": intersection_sizes,
            "union": left.sizes + right.sizes - intersection_sizes,
        }
        yield pa.record_batch(
            {"left_id": pairs["left_id"], "right_id": pairs["right_id"], **sizes}
        )


def _pack_by_group(
    group_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per group. A document's entries stay contiguous so its repeated id compresses well."""
    order = np.sort(group_ids << 32 | np.arange(len(group_ids))) & 0xFFFFFFFF
    starts = np.flatnonzero(run_start_mask(group_ids[order]))
    doc_ids, values = (
        RaggedArray(column[order], np.append(starts, len(order))).to_binary()
        for column in (doc_ids, values)
    )
    return pa.record_batch(
        {"group": group_ids[order[starts]], "ids": doc_ids, "values": values}
    )


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= `minimum`. A prime group count distributes strided ids evenly."""
    return next(
        number
        for number in count(minimum)
        if all(number % d for d in range(2, math.isqrt(number) + 1))
    )
