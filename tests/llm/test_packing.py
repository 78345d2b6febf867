"""Tests for tokenization and sequence packing: lossless round trips, and best-fit placement against a linear search."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyweir.llm.packing import BestFitBins, assemble_sequences, pack_documents
from tallyweir.llm.plans import tokenizer_file
from tallyweir.llm.tokens import Encoder
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    generate_vocabulary,
)

# An Arrow memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_best_fit_placement_matches_linear_search(capacity):
    rng = random.Random(capacity)
    packer = BestFitBins(capacity)
    free_space = []
    for length in (rng.randint(1, capacity) for _ in range(800)):
        best_fit = min((space for space in free_space if space >= length), default=None)
        bin_index, offset = packer.place(length)
        if best_fit is None:
            free_space.append(capacity)
        assert free_space[bin_index] == capacity - offset == (best_fit or capacity)
        free_space[bin_index] -= length


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0\u2003\0'sA1.!",
        "e",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "😀",
        "中",
    ]
    fragments += ["<|endoftext|>", " \n ", "word", ",", "ß", "É", "J\u030c", " Word. "]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
    ]
    encoded = [
        row_ids.tolist()
        for _, ids in Encoder(tokenizer.to_str()).encode(pa.array(texts))
        for row_ids in ids.split()
    ]
    assert encoded == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        generate_text(5000, 1),
        *(generate_text(n % 23, n) for n in range(600)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (2, texts[2])]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(), max_length=64, bytes_per_pool=40_000
    ).cache()
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.piece, chunk.start, tuple(ids)] += 1
    assert actual == expected and max(sequence_lengths.values()) == 64
    assert len(sequences) <= 1.03 * sum(sequence_lengths.values()) / 64

    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(3),
        tokenizer_file(),
        64,
        bytes_per_pool=40_000,
    )
    assert Counter(map(tuple, repacked_df.drop("ids").collect())) == Counter(
        map(tuple, packed_df.drop("ids").collect())
    )


def test_packing_udf_does_not_receive_token_ids(spark):
    plan = get_executed_plan(
        pack_documents(documents(spark, ["some words"]), tokenizer_file())
    )
    udf_args = re.search(r"\bpack\(([^)]*)\)", plan)[1]
    assert re.findall(r"(\w+)#", udf_args) == ["pool", "length"]


def test_placement_is_independent_of_batch_size_and_downstream_operations(spark):
    def build_packed_df(session):
        docs_df = documents(
            session, [generate_text(n % 23, n) for n in range(90)]
        ).coalesce(1)
        return pack_documents(docs_df, tokenizer_file(), max_length=64).drop("ids")

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    actual = (
        build_packed_df(small_batch_session)
        .where("doc_id % 3 = 0")
        .sortWithinPartitions("doc_id", "piece")
        .collect()
    )
    assert actual == sorted(
        chunk for chunk in build_packed_df(spark).collect() if chunk.doc_id % 3 == 0
    )


def test_encoding_large_batch_keeps_peak_arrow_memory_below_input_size():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    distinct_texts = [
        generate_text(500, n, generate_vocabulary(200, n)) for n in range(80)
    ]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in distinct_texts
    ]
    texts = pa.array([text for text in distinct_texts for _ in range(100)])
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        encoded = (
            row_ids.tolist()
            for _, ids in Encoder(tokenizer.to_str()).encode(texts)
            for row_ids in ids.split()
        )
        matches_expected = [
            ids == expected[row // 100] for row, ids in enumerate(encoded)
        ]
    finally:
        pa.set_memory_pool(original_pool)
    assert matches_expected == [True] * len(texts)
    assert 0 < COUNTING_POOL.max_memory() < texts.nbytes
