"""Tokenize documents with a Hugging Face `tokenizers` file and chunk them to a maximum sequence length."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from tallyweir.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    build_ranges,
    iter_slices,
)
from tallyweir.llm.memory import release_memory, with_memory_release
from tallyweir.llm.words import dictionary_encode_words

# Bytes of text whose distinct words are encoded as one vocabulary.
_VOCABULARY_BYTES = 40 << 20
_LENGTH_CLASSES = 8
_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's  a\ttest,\n\nof 12 Wörter \r\n. "
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PLAIN_PROBES = ["Word", "word,", "ÉTÉ.", "Mr.", "a."]
# This delimiter contains whitespace, so it cannot occur inside a word.
_WORD_END = " \n "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split sequences longer than `max_length` into chunks of that length.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    as little-endian unsigned 32-bit integers. A null or empty text produces one chunk containing only `eos_id`.
    Each row is chunked independently, regardless of its `doc_id`; other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_json)
        for batch, ids in (
            (batch[span], ids)
            for batch in batches
            for span, ids in encoder.encode(batch["text"])
        ):
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
            sizes = ids.sizes + 1
            chunks = build_ranges(0, -(-sizes // max_length))
            starts = chunks.values * max_length
            lengths = np.minimum(sizes[chunks.owners] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chunks.owners),
                    "piece": chunks.values.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": RaggedArray(
                        ids_with_eos, sizes_to_offsets(lengths)
                    ).to_binary(),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        with_memory_release(tokenize_partition),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Batch encoder that produces the same token ids as `Tokenizer.encode` without special tokens.

    A tokenizer that discards whitespace encodes each word independently of its context. When a probe text detects
    this, each distinct word in a batch is encoded only once, which is many times faster. If the tokenizer also
    ignores case and splits off periods and commas, those variants of a word are deduplicated too.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, per_word_ids = (
            self._encode_each(texts).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = np.array_equal(text_ids, per_word_ids)
        normalized_ids = self._encode_each(
            _normalize_plain_words(pa.array(_PLAIN_PROBES)).to_pylist()
        ).values
        self._ignores_spelling = np.array_equal(
            self._encode_each(_PLAIN_PROBES).values, normalized_ids
        )
        if self._drops_white_space:
            self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield (slice, token ids per text) for consecutive slices of `texts`."""
        if not self._drops_white_space:
            yield from (
                (span, self._encode_each(texts[span].fill_null("").to_pylist()))
                for span in iter_slices(texts)
            )
            return
        for batch in iter_slices(texts, _VOCABULARY_BYTES):
            word_tokens, indices = self._encode_vocabulary(texts[batch])
            release_memory()
            for span in iter_slices(texts[batch]):
                yield slice(
                    batch.start + span.start, batch.start + span.stop
                ), indices.sliced(span).expand(word_tokens)

    def _encode_vocabulary(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the token ids of each distinct word and the vocabulary indices of each text's words."""
        words, word_indices = _build_vocabulary(texts)
        parts, part_indices = _build_vocabulary(
            _normalize_plain_words(words) if self._ignores_spelling else words
        )
        release_memory()
        part_tokens = self._encode_words(parts)
        word_tokens = [
            part_indices.sliced(span).expand(part_tokens) for span in iter_slices(words)
        ]
        sizes = np.concatenate([ids.sizes for ids in word_tokens])
        return (
            RaggedArray(
                np.concatenate([ids.values for ids in word_tokens]),
                sizes_to_offsets(sizes),
            ),
            word_indices,
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        joined = (
            _WORD_END.join(batch.to_numpy(zero_copy_only=False)) + _WORD_END
            for batch in batches
        )
        ids = self._encode_each(joined).values
        is_delimiter = ids == self._tokenizer.token_to_id(_WORD_END)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_delimiter) + 1)).where(
            ~is_delimiter
        )

    def _encode_each(self, texts: Iterable[str]) -> RaggedArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return RaggedArray(
            np.concatenate(ids), sizes_to_offsets([len(text_ids) for text_ids in ids])
        )


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode words using less memory than `dictionary_encode_words`, which needs several times the input.

    Texts are split one slice at a time. Equal words have equal lengths, so the per-slice dictionaries are then
    bucketed by word length and merged with a small hash table per bucket.
    """
    entries, slice_indices = zip(
        *(dictionary_encode_words(texts[span]) for span in iter_slices(texts)),
        strict=True,
    )
    starts, entries = sizes_to_offsets(
        [len(dictionary) for dictionary in entries]
    ), pa.concat_arrays(entries)
    release_memory()
    buckets = pc.binary_length(entries).to_numpy() % _LENGTH_CLASSES
    words = []
    index_map = np.empty(len(entries), np.int32)
    for in_bucket in (buckets == bucket for bucket in range(_LENGTH_CLASSES)):
        merged = entries.filter(in_bucket).dictionary_encode()
        index_map[in_bucket] = merged.indices.to_numpy() + sum(map(len, words))
        words.append(merged.dictionary)
    del entries
    release_memory()
    offsets = sizes_to_offsets(
        np.concatenate([indices.sizes for indices in slice_indices])
    )
    remapped = RaggedArray(
        np.empty(offsets[-1], np.int32),
        sizes_to_offsets([len(indices.values) for indices in slice_indices]),
    )
    for start, indices, output in zip(
        starts[:-1], slice_indices, remapped.split(), strict=True
    ):
        output[:] = index_map[start:].take(indices.values)
    return pa.concat_arrays(words), RaggedArray(remapped.values, offsets)


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before a trailing period or comma. Other words are unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)
