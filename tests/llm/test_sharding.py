"""Tests for shard assignment against a pure-Python cumulative sum."""

from collections import Counter

import pytest

from tallyweir.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, generate_text, has_python_operator

EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, None),
    (-5, ""),
    (3, "é" * 3000),
    *[(200, "copy")] * 150,
]
ROWS = [*((n, generate_text(n % 30, n)) for n in range(400)), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("bytes_per_partition", [1500, 1 << 30])
def test_shards_are_contiguous_balanced_and_gapless(spark, bytes_per_partition):
    sharded_df = assign_shards(documents(spark, ROWS), 7, bytes_per_partition)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS) and {
        row.key for row in rows
    } == {"kept"}
    ids = [-99 if row.doc_id is None else row.doc_id for row in rows]
    assert ids == sorted(ids) and not has_python_operator(sharded_df)
    total_bytes = sum(row.size for row in rows)
    byte_offset = 0
    next_slot = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        assert (row.shard, row.slot) == (
            (2 * byte_offset + row.size) * 7 // (2 * total_bytes),
            next_slot[row.shard],
        )
        byte_offset += row.size
        next_slot[row.shard] += 1


def test_written_shards_contain_every_document(spark, tmp_path):
    manifest_df = write_shards(
        assign_shards(documents(spark, ["aaa"] * 12), 3), str(tmp_path / "shards")
    )
    assert sorted(map(tuple, manifest_df.collect())) == [
        (0, 4, 16, 0, 3),
        (1, 4, 16, 4, 7),
        (2, 4, 16, 8, 11),
    ]
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
