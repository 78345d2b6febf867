"""Language identification by word frequencies, backing off to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary
words are scored by their longest known n-grams. Each text is assigned the language with the highest mean score.

Frequent words and n-grams are sent to every task. Rare words stay in a table and are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    inline,
    lit,
    log10,
    md5,
    rint,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from tallyweir.llm.arrays import (
    RaggedArray,
    mix64,
    sizes_to_offsets,
    build_ranges,
    run_start_mask,
    iter_slices,
)
from tallyweir.llm.frames import apply_text_udf
from tallyweir.llm.words import (
    dictionary_encode_words,
    hash_shingles,
    tokenize_on_whitespace,
)
from tallyweir.session import broadcast_if_small, materialize, materialize_with_count

UNDETERMINED = "und"
MAX_MODEL_ENTRIES = 10_000_000

# Features are counted by order: 0 for whole words, n for n-grams.
_WORD_ORDER = 0
# Scores are quantized to this step size so that sums don't depend on row order.
_SCORE_STEP = 2.0**-20


@dataclass(frozen=True)
class FrequentFeatures:
    """Lookup table from sorted feature hashes to lists of language indices and their gains.

    A gain is a feature's log10 frequency relative to the penalty for features unseen in that language.
    """

    languages: list[str]
    longest_gram: int
    features: np.ndarray
    entries: RaggedArray
    gains: np.ndarray

    def score_known_words(self, texts: pa.Array) -> pa.Array:
        """Return, per text, the frequent words' contribution to each language's mean and the fraction of other words."""
        words, word_ids = _distinct_words(texts)
        text_indices = word_ids.owners
        sizes = word_ids.sizes.clip(min=1)
        columns = [
            *self._score_words(words, [_WORD_ORDER]).T,
            self._lacks(_word_hashes(words)),
        ]
        *means, rare_share = (
            np.bincount(text_indices, column[word_ids.values], len(texts)) / sizes
            for column in columns
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        fields = [
            _to_list_array(np.column_stack(means)),
            pa.array(rare_share),
            has_letter,
        ]
        return pa.StructArray.from_arrays(fields, ["means", "rest", "has_letter"])

    def other_words(self, texts: pa.Array) -> pa.Array:
        """Return, per text, the `feature` hash and `word` for every occurrence of a rare or unknown word."""
        words, word_ids = _distinct_words(texts)
        hashes = _word_hashes(words)
        rare_ids = word_ids.where(self._lacks(hashes)[word_ids.values])
        occurrences = pa.StructArray.from_arrays(
            [pa.array(hashes), words], ["feature", "word"]
        ).take(rare_ids.values)
        return RaggedArray(occurrences, rare_ids.offsets).to_arrow()

    def score_by_grams(self, words: pa.Array) -> pa.Array:
        """Score each word in each language by its longest known n-grams. Null words score 0."""
        scores = np.zeros((len(words), len(self.languages)))
        is_valid = words.is_valid().to_numpy(zero_copy_only=False)
        scores[is_valid] = self._score_words(
            words.drop_null(), range(self.longest_gram, 0, -1)
        )
        return _to_list_array(scores)

    def _lacks(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.ones(len(hashes), bool)
        return (
            self.features.take(np.searchsorted(self.features, hashes), mode="clip")
            != hashes
        )

    def _score_words(self, words: pa.Array, orders: Iterable[int]) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in orders:
            if not len(unscored) or not len(self.features):
                break
            features = _hash_features(words.take(unscored), order)
            positions = np.searchsorted(self.features, features.values).clip(
                max=len(self.features) - 1
            )
            matches = RaggedArray(positions, features.offsets).where(
                self.features[positions] == features.values
            )
            entries = build_ranges(
                self.entries.offsets[matches.values], self.entries.sizes[matches.values]
            )
            word_indices = matches.owners[entries.owners]
            score_indices = unscored[word_indices], self.entries.values[entries.values]
            np.add.at(
                scores,
                score_indices,
                self.gains[entries.values] / matches.sizes[word_indices],
            )
            unscored = unscored[matches.sizes == 0]
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """In-memory frequent features and a table of rare words with their `feature` hash and per-language `gains`."""

    frequent: FrequentFeatures
    rare_words: DataFrame


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, min_share: float = 1e-6
) -> LanguageModel:
    """Train a model by counting the words and character n-grams in `text` for each `lang`.

    A language's vocabulary includes all its words, plus each n-gram that makes up at least `min_share` of its n-grams
    of that length. A word is frequent if it reaches that share in any language. Rows with a null language or
    no letters are ignored; duplicate rows are counted every time they occur.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", "text")
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, uses long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(longest_gram + 1):
                features = _hash_features(batch["word"], order)
                feature_counts = pa.table(
                    batch.select(["lang", "uses"]).take(features.owners)
                )
                for totals in _sum_counts(
                    feature_counts.append_column("feature", [features.values]),
                    "feature",
                ).to_batches():
                    yield totals.append_column(
                        "order", pa.array(np.full(len(totals), order))
                    )

    partial_counts = word_counts.mapInArrow(
        count_features, "lang string, feature long, uses long, order long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "order", "feature").agg(
            F.sum("uses").alias("uses")
        )
    )
    totals = broadcast_if_small(
        counts.groupBy("lang", "order").agg(F.sum("uses").alias("total"))
    )
    word_totals = dict(
        totals.where(col("order") == _WORD_ORDER).select("lang", "total").collect()
    )
    share = col("uses") / col("total")
    is_word = col("order") == _WORD_ORDER
    # A word seen only once must still score higher than an unseen word.
    share_floor = when(
        is_word, min(min_share, 1 / max(word_totals.values(), default=1))
    ).otherwise(min_share)
    gain = log10(share / (share_floor / 10)).cast("float").alias("gain")
    counts = counts.join(totals, ["lang", "order"])
    frequent_words = broadcast_if_small(
        counts.where(is_word & (share >= min_share)).select("feature").distinct()
    )
    frequent_word_counts = counts.where(is_word).join(
        frequent_words, "feature", "left_semi"
    )
    frequent_entries, n_entries = materialize_with_count(
        frequent_word_counts.unionByName(
            counts.where(~is_word & (share >= min_share))
        ).select("feature", "lang", gain)
    )
    if n_entries > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"A model of {n_entries} entries is too large to send to every task. Raise min_share."
        )

    table = frequent_entries.toArrow().sort_by("feature")
    languages = pa.array(sorted(word_totals), pa.string())
    features = table["feature"].to_numpy()
    starts = np.flatnonzero(run_start_mask(features))
    entries = RaggedArray(
        pc.index_in(table["lang"], languages).to_numpy(),
        np.append(starts, len(features)),
    )
    frequent = FrequentFeatures(
        sorted(word_totals),
        longest_gram,
        features[starts],
        entries,
        table["gain"].to_numpy(),
    )

    rare_entries = (
        counts.where(is_word)
        .join(frequent_words, "feature", "left_anti")
        .select("feature", "lang", gain)
    )
    gains = (
        F.max(when(col("lang") == lang, col("gain")).otherwise(0))
        for lang in frequent.languages
    )
    return LanguageModel(
        frequent,
        materialize(rare_entries.groupBy("feature").agg(array(*gains).alias("gains"))),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, both based only on the full text.

    Null texts and texts without letters get "und" with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. All rows are returned, including duplicates, and the two new
    columns overwrite any of the same name. Columns used downstream are shuffled once.
    """
    languages = model.frequent.languages
    if not languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    # Store intermediate values in the two output columns to avoid name collisions with input columns.
    frequent_scores = apply_text_udf(
        model.frequent.score_known_words,
        "means array<double>, rest double, has_letter boolean",
    )
    scored_docs = docs.drop("score").withColumn(
        "lang_pred", struct(_text_digest(), frequent_scores.alias("known"))
    )
    rare_scores = _score_rare_words(docs, model).select(
        struct("digest", "means").alias("score")
    )
    joined = scored_docs.join(
        rare_scores, col("lang_pred.digest") == col("score.digest"), "left"
    )
    frequent_scores, rare_means = col("lang_pred.known"), col("score.means")
    joined = joined.withColumn(
        "score",
        transform(
            frequent_scores["means"],
            lambda mean, i: mean + frequent_scores["rest"] * zeroifnull(rare_means[i]),
        ),
    )

    means = col("score")
    best_score = array_max("score")
    has_letter = frequent_scores["has_letter"]
    prediction = element_at(
        lit(languages), array_position(means, best_score).cast("int")
    )
    confidence = 1 / aggregate(
        means, lit(0.0), lambda acc, mean: acc + F.pow(10.0, mean - best_score)
    )
    prediction = when(has_letter, prediction).otherwise(UNDETERMINED)
    confidence = when(has_letter, confidence).otherwise(0.0)
    return joined.withColumns({"lang_pred": prediction, "score": confidence})


def _score_rare_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean scores of rare and unknown words per text `digest`. Duplicate texts don't affect the `means`."""
    words = apply_text_udf(
        model.frequent.other_words, "array<struct<feature: long, word: string>>"
    )
    occurrences = docs.select(_text_digest(), words.alias("words")).select(
        "digest", inline("words")
    )
    occurrences = occurrences.join(model.rare_words, "feature", "left")
    occurrences = occurrences.select(
        "digest", "gains", when(col("gains").isNull(), col("word")).alias("text")
    )
    scored = occurrences.withColumn(
        "gains",
        coalesce(
            "gains", apply_text_udf(model.frequent.score_by_grams, "array<double>")
        ),
    )
    quantized_gains = (
        rint(col("gains")[i] / _SCORE_STEP)
        for i in range(len(model.frequent.languages))
    )
    means = array(*(avg(gain) * _SCORE_STEP for gain in quantized_gains))
    return materialize(scored.groupBy("digest").agg(means.alias("means")))


def _text_digest() -> Column:
    return unhex(md5("text")).alias("digest")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct words (lowercased runs of letters and marks) and each text encoded as word ids."""
    tokens, token_ids = dictionary_encode_words(texts)
    words, word_ids = dictionary_encode_words(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}]+", " ")
    )
    return words, token_ids.expand(
        word_ids.where(pc.binary_length(words).to_numpy()[word_ids.values] > 0)
    )


def _hash_features(words: pa.Array, order: int) -> RaggedArray:
    """Hash each word (order 0), or its character n-grams after padding it with a space on each side."""
    if order == _WORD_ORDER:
        return tokenize_on_whitespace(words).hashes
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    lengths = pc.utf8_length(words).to_numpy() + 2
    ngrams = hash_shingles(
        RaggedArray(
            mix64(np.frombuffer(padded.encode("utf-32-le"), "<u4")),
            sizes_to_offsets(lengths),
        ),
        order,
    )
    return ngrams.where(lengths[ngrams.owners] >= order)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Return exactly one hash per word, using 0 for the empty string."""
    features = _hash_features(words, _WORD_ORDER)
    hashes = np.zeros(len(words), np.int64)
    hashes[features.owners] = features.values
    return hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(docs: pa.RecordBatch) -> pa.Table:
        words, word_ids = _distinct_words(docs["text"])
        languages = docs["lang"].dictionary_encode()
        packed_keys = (
            languages.indices.to_numpy().astype(np.int64)[word_ids.owners] << 32
            | word_ids.values
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        lang = languages.dictionary.take(packed_keys >> 32)
        word = words.take(packed_keys & 0xFFFFFFFF)
        return pa.table({"lang": lang, "word": word, "uses": counts})

    for batch in batches:
        yield from _sum_counts(
            pa.concat_tables(
                count_slice(batch[row_slice])
                for row_slice in iter_slices(batch["text"])
            ),
            "word",
        ).to_batches()


def _sum_counts(uses: pa.Table, key: str) -> pa.Table:
    totals = uses.group_by(["lang", key], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return totals.rename_columns({"uses_sum": "uses"})
