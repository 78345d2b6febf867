"""Compute 64-bit hashes of the words and word shingles in a batch of texts. Null texts are treated as empty."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.arrays import RaggedArray, mix64, sizes_to_offsets, build_ranges

# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITESPACE_SPLIT_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}]"
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class HashedWords(NamedTuple):
    """The word hashes of each text, plus each word's byte length and eight-byte prefix."""

    hashes: RaggedArray
    lengths: np.ndarray
    heads: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    return _split_and_hash(texts, _WHITESPACE_SPLIT_TABLE)


def tokenize_normalized(texts: pa.Array) -> HashedWords:
    """Lowercase the texts, split on whitespace and punctuation, and hash each word."""
    return _split_and_hash(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _PUNCTUATION_SPLIT_TABLE,
    )


def hash_shingles(items: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of `width` consecutive items. A shorter list produces one hash, and an empty list none."""
    sizes = items.sizes
    starts = build_ranges(items.offsets[:-1], np.maximum(sizes - width + 1, sizes > 0))
    padded = np.concatenate([items.values, np.zeros(width, np.int64)])
    rolling_hashes = np.zeros(len(items.values), np.int64)
    list_hashes = np.zeros(len(sizes), np.int64)
    for length in range(1, width + 1):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[length - 1 : length - 1 + len(rolling_hashes)]
        list_hashes[sizes == length] = rolling_hashes[
            items.offsets[:-1][sizes == length]
        ]
    is_short = (sizes > 0) & (sizes < width)
    rolling_hashes[items.offsets[:-1][is_short]] = list_hashes[is_short]
    return RaggedArray(mix64(rolling_hashes[starts.values]), starts.offsets)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the distinct words and each text's indices into them.

    Words repeat heavily in text, so expensive operations are best run once per distinct word.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), sizes_to_offsets(words.value_lengths().to_numpy())
    )


def _split_and_hash(texts: pa.Array, translation_table: bytes) -> HashedWords:
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    text_offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    data = (
        b" "
        + terminated.buffers()[2][: text_offsets[-1]]
        .to_pybytes()
        .translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash words eight bytes at a time, using a strided view that exposes an int64 at every byte offset.
    int64_view = np.ndarray(len(data) - 8, "<i8", data, offset=1, strides=(1,))
    prefixes = int64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths
    long_words = np.flatnonzero(lengths > 8)
    tails = build_ranges(1, (lengths[long_words] - 1) // 8)
    word_indices = long_words[tails.owners]
    offsets = 8 * tails.values
    blocks = (
        int64_view[starts[word_indices] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(blocks) + offsets), tails.offsets[:-1]
    )
    return HashedWords(
        RaggedArray(mix64(hashes), np.searchsorted(starts, text_offsets)),
        lengths,
        prefixes,
    )
