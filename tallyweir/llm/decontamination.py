"""Benchmark decontamination: find benchmark items in documents to keep test data out of the training set.

An item-sized window slides over every document, one word at a time. Windows whose SimHash is within a
Hamming radius of the item's are candidates, which are verified by exact weighted shingle containment.

To limit the number of window sizes, an item's length is rounded down by less than a fifth, and the item
is fingerprinted at every offset of that window. A verbatim copy is therefore always found. An edited copy is
found if one of its windows stays within the radius, which is likely but not guaranteed.

Sliding windows can't find an item that is shorter than one shingle or not aligned with word boundaries, as happens in
scripts without spaces. Such items are also searched by exact match, unless they are too short to be distinctive.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyweir.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    lookup_indices,
    build_ranges,
    iter_slices,
)
from tallyweir.llm.frames import apply_text_udf
from tallyweir.llm.memory import with_memory_release
from tallyweir.llm.simhash import HammingIndex, window_fingerprints
from tallyweir.llm.words import HashedWords, tokenize_normalized, hash_shingles
from tallyweir.session import broadcast_if_small, materialize

BENCHMARK_BYTES_PER_PASS = 1 << 20
# The largest radius at which the index needs at most two bit flips per fingerprint block.
HAMMING_RADIUS = 11
# Shorter phrases, such as "none of the above", occur in clean documents by chance.
MIN_DISTINCTIVE_LETTERS = 16

_SYLLABIC_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}"
_UNSPACED_SCRIPT_PATTERN = rf"[{_SYLLABIC_SCRIPTS}\p{{Thai}}\p{{Lao}}\p{{Khmer}}\p{{Myanmar}}\p{{Tibetan}}\x{{FF00}}-\x{{FFEF}}]"
_ANCHOR_UNITS = 4

_PASSAGE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "similarity": pa.float64(),
    }
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = HAMMING_RADIUS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
    min_letters: int = MIN_DISTINCTIVE_LETTERS,
) -> DataFrame:
    """Return the best match per document and item: `doc_id`, `text_md5`, `item_id`, `first_word`, `similarity`.

    `benchmark` has `item_id` and `text` columns. Case and punctuation are ignored. Similarity is the fraction of
    the item's shingle weight contained in a window of the item's length. A shingle's weight is the inverse of the
    number of items containing it, so a shared instruction alone does not match. Ties go to the earliest position.

    An item shorter than one shingle must match in full, and needs at least `min_letters` letters or digits.
    A Chinese, Japanese or Korean character counts as two. Null and empty texts never match. Duplicate items count
    once, duplicate documents are each reported, and other columns are ignored. A benchmark larger than
    `bytes_per_pass` is sent to the tasks in parts of about that size, each with its own pass over the documents.
    """
    items_df = materialize(
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    num_passes = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / bytes_per_pass
    )
    items_df = items_df.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(num_passes))
    )

    def get_distinct_shingles(texts: pa.Array) -> pa.Array:
        return (
            hash_shingles(tokenize_normalized(texts).hashes, shingle_words)
            .distinct()
            .to_arrow()
        )

    shared_shingles_df = materialize(
        items_df.select(
            "part",
            explode(apply_text_udf(get_distinct_shingles, "array<long>")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg((1 / count("*")).alias("weight"), collect_set("part").alias("parts"))
        .where("weight < 1")
    )
    texts_df = docs.select(
        col("doc_id").cast("long"), md5("text").alias("text_md5"), "text"
    )

    def search_part(part: int) -> DataFrame:
        shared_weights = dict(
            shared_shingles_df.where(array_contains("parts", part))
            .select("shingle", "weight")
            .collect()
        )
        part_items = items_df.where(col("part") == part).toArrow()
        build_index = partial(
            BenchmarkIndex,
            part_items,
            shared_weights,
            shingle_words,
            radius,
            min_letters,
        )
        output_schema = "doc_id long, text_md5 string, item_id long, first_word long, similarity double"
        search_batches = with_memory_release(
            lambda batches: build_index().search(batches, min_similarity)
        )
        return materialize(texts_df.mapInArrow(search_batches, output_schema))

    return reduce(DataFrame.unionByName, map(search_part, range(num_passes)))


def flag_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items`, and the best match's id, position and similarity.

    A clean document has a null `item_id` and `first_word`, and a `similarity` of 0. Ties go to the smaller item id.
    """
    best_match = F.min(
        struct(-col("similarity"), "item_id", "first_word", "similarity")
    ).alias("closest")
    matches_df = (
        passages.drop("doc_id")
        .distinct()
        .groupBy("text_md5")
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select("doc_id", md5("text").alias("text_md5"))
        .join(broadcast_if_small(matches_df), "text_md5", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.first_word",
            coalesce("closest.similarity", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop documents that contain any of the passages, preserving all columns. The join key is the text hash, not the id."""
    contaminated_df = broadcast_if_small(passages.select("text_md5").distinct())
    return docs.join(
        contaminated_df, md5(docs["text"]) == contaminated_df["text_md5"], "left_anti"
    )


class BenchmarkIndex:
    """A search index over one part of the benchmark. Each task builds its own from the item texts."""

    def __init__(
        self,
        items: pa.Table,
        shared_weights: dict[int, float],
        shingle_words: int,
        radius: int,
        min_letters: int = MIN_DISTINCTIVE_LETTERS,
    ) -> None:
        texts = items["text"].combine_chunks()
        words = tokenize_normalized(texts)
        self._item_ids = items["item_id"].to_pylist()
        self._lengths = words.hashes.sizes
        self._shingle_words = shingle_words
        self._weights = [
            {
                shingle: shared_weights.get(shingle, 1.0)
                for shingle in item_shingles.tolist()
            }
            for item_shingles in hash_shingles(words.hashes, shingle_words).split()
        ]
        letter_counts = pc.count_substring_regex(texts, r"[\p{L}\p{M}\p{N}]").to_numpy()
        letter_counts = (
            letter_counts
            + pc.count_substring_regex(
                texts, rf"[{_SYLLABIC_SCRIPTS}\p{{Hangul}}]"
            ).to_numpy()
        )
        has_unspaced_script = pc.match_substring_regex(
            texts, _UNSPACED_SCRIPT_PATTERN
        ).to_numpy(zero_copy_only=False)
        use_exact_match = np.where(
            self._lengths < shingle_words,
            letter_counts >= max(min_letters, 1),
            has_unspaced_script,
        )
        self._verbatim = _ExactMatchIndex(
            texts, np.flatnonzero(use_exact_match & (self._lengths > 0))
        )
        items_by_window_size = defaultdict(list)
        for item in np.flatnonzero(self._lengths >= shingle_words):
            items_by_window_size[window_size(int(self._lengths[item]))].append(item)
        self._windows = {}
        for size, item_indices in items_by_window_size.items():
            window_offsets = build_ranges(0, self._lengths[item_indices] - size + 1)
            word_indices = build_ranges(
                words.hashes.offsets[item_indices], self._lengths[item_indices]
            )
            hashes = words.hashes.values[word_indices.values]
            weights = _word_weights(words)[word_indices.values]
            window_starts = (
                word_indices.offsets[window_offsets.owners] + window_offsets.values
            )
            fingerprints = window_fingerprints(hashes, weights, [size])[size][
                window_starts
            ]
            self._windows[size] = (
                HammingIndex(fingerprints, radius),
                np.take(item_indices, window_offsets.owners),
                window_offsets.values,
            )

    def search(
        self, batches: Iterator[pa.RecordBatch], min_similarity: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of verified matches, with each document's non-text columns followed by the match columns."""
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = tokenize_normalized(docs["text"])
            doc_shingles = hash_shingles(words.hashes, self._shingle_words).split()
            best_matches = {}
            for row, item, start in sorted(self._candidates(words)):
                window = doc_shingles[row][
                    start : start + self._lengths[item] - self._shingle_words + 1
                ]
                weights = self._weights[item]
                similarity = math.fsum(
                    map(weights.get, weights.keys() & window.tolist())
                ) / math.fsum(weights.values())
                if (
                    similarity >= min_similarity
                    and similarity > best_matches.get((row, item), [-1])[-1]
                ):
                    best_matches[row, item] = (
                        row,
                        self._item_ids[item],
                        start,
                        similarity,
                    )
            for row, item, start in self._verbatim.copies(docs["text"], words):
                if (
                    (row, item) not in best_matches
                    or best_matches[row, item][3] < 1
                    or start < best_matches[row, item][2]
                ):
                    best_matches[row, item] = row, self._item_ids[item], start, 1.0
            if best_matches:
                matches = pa.record_batch(
                    list(zip(*best_matches.values(), strict=True)),
                    schema=_PASSAGE_SCHEMA,
                )
                matched_docs = docs.drop_columns("text").take(matches["row"])
                matches = matches.drop_columns("row")
                yield pa.record_batch(
                    matched_docs.columns + matches.columns,
                    matched_docs.column_names + matches.column_names,
                )

    def _candidates(self, words: HashedWords) -> set[tuple[int, int, int]]:
        """Return (document index, item index, estimated start word) for every window within the Hamming radius."""
        if not self._windows:
            return set()
        # Pad with zero-weight words so that a text slightly shorter than a window can still fill one.
        word_counts = words.hashes.sizes
        pad_sizes = np.where(word_counts < max(self._windows), word_counts // 4, 0)
        pad_positions = np.repeat(words.hashes.offsets[1:], pad_sizes)
        offsets = sizes_to_offsets(word_counts + pad_sizes)
        padded = RaggedArray(np.insert(words.hashes.values, pad_positions, 0), offsets)
        weights = np.insert(_word_weights(words), pad_positions, 0)
        doc_indices = padded.owners
        candidates = set()
        for size, fingerprints in window_fingerprints(
            padded.values, weights, list(self._windows)
        ).items():
            hamming_index, item_indices, item_offsets = self._windows[size]
            for window_starts, match_indices in hamming_index.neighbours(fingerprints):
                rows = doc_indices[window_starts]
                starts = (
                    window_starts - offsets[rows] - item_offsets[match_indices]
                ).clip(min=0)
                in_bounds = window_starts + size <= offsets[rows + 1]
                candidates.update(
                    map(
                        tuple,
                        np.column_stack([rows, item_indices[match_indices], starts])[
                            in_bounds
                        ].tolist(),
                    )
                )
        return candidates


class _ExactMatchIndex:
    """An index of selected items by full token sequence. Texts are compared only where an item's prefix occurs."""

    def __init__(self, texts: pa.Array, item_indices: np.ndarray) -> None:
        self._items = defaultdict(list)
        self._anchors = defaultdict(lambda: defaultdict(set))
        if not len(item_indices):
            return
        token_hashes = _tokenize_units(texts.take(item_indices)).hashes
        for item, item_tokens, ngrams in zip(
            item_indices,
            token_hashes.split(),
            hash_shingles(token_hashes, _ANCHOR_UNITS).split(),
            strict=True,
        ):
            self._items[item_tokens.tobytes()].append(int(item))
            self._anchors[min(len(item_tokens), _ANCHOR_UNITS)][int(ngrams[0])].add(
                len(item_tokens)
            )

    def copies(
        self, texts: pa.Array, words: HashedWords
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, start word) for every exact match."""
        if not self._items:
            return
        tokens = _tokenize_units(texts)
        # Words and tokens cover the same bytes, so byte offsets map one to the other.
        doc_tokens = tokens.hashes.split()
        token_byte_offsets = sizes_to_offsets(tokens.lengths)
        word_byte_offsets = sizes_to_offsets(words.lengths)
        for anchor_size, lengths_by_anchor in self._anchors.items():
            ngrams = hash_shingles(tokens.hashes, anchor_size)
            hits = np.flatnonzero(
                lookup_indices(ngrams.values, np.array(list(lengths_by_anchor))) >= 0
            )
            for row, hit in zip(
                ngrams.owners[hits].tolist(), hits.tolist(), strict=True
            ):
                start = hit - ngrams.offsets[row]
                for item_length in lengths_by_anchor[int(ngrams.values[hit])]:
                    for item in self._items.get(
                        doc_tokens[row][start : start + item_length].tobytes(), ()
                    ):
                        word_index = (
                            np.searchsorted(
                                word_byte_offsets,
                                token_byte_offsets[tokens.hashes.offsets[row] + start],
                                "right",
                            )
                            - 1
                        )
                        yield row, item, int(word_index - words.hashes.offsets[row])


def window_size(word_count: int) -> int:
    """Round an item's length down to its three most significant bits, giving four sizes per power of two."""
    shift = max(word_count.bit_length() - 3, 0)
    return word_count >> shift << shift


def _tokenize_units(texts: pa.Array) -> HashedWords:
    """Tokenize into words, treating each character of a script without spaces as a separate token."""
    return tokenize_normalized(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _word_weights(words: HashedWords) -> np.ndarray:
    """Return SimHash weights that down-weight short words, which are frequent and would make all fingerprints similar."""
    return (words.lengths > 3).astype(np.int8) + 1
