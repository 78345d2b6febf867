"""Tests that the vectorized text helpers match pure-Python equivalents on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.arrays import iter_slices
from tallyweir.llm.words import (
    dictionary_encode_words,
    tokenize_normalized,
    hash_shingles,
    tokenize_on_whitespace,
)
from tests.llm.corpus import shingle_set

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "abcdefgh",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    ".",
    "😀",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    hashed = [
        set(hashes.tolist())
        for hashes in hash_shingles(tokenize_on_whitespace(sliced).hashes, width)
        .distinct()
        .split()
    ]
    reference = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_dictionary_encoding_round_trips_words(texts):
    dictionary, indices = dictionary_encode_words(pa.array(texts, pa.string()))
    decoded = [
        list(filter(None, dictionary.take(row_indices).to_pylist()))
        for row_indices in indices.split()
    ]
    assert decoded == [re.findall(r"[^ \t-\r]+", text or "") for text in texts]


def test_normalized_tokens_ignore_case_and_punctuation():
    actual, expected = tokenize_normalized(
        pa.array(["“ÉTÉ”—what?\xa0Yes!", "été what yes"])
    ).hashes.split()
    assert len(actual) == 3 and np.array_equal(actual, expected)


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)] == [
        ["aaaa", None, "b" * 50],
        ["", "cc"],
    ]
    assert list(iter_slices(texts[:0])) == []
