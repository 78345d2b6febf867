"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    max_by,
    octet_length,
    struct,
    to_json,
    translate,
)

from tallyweir.llm.arrays import iter_slices
from tallyweir.llm.memory import release_memory
from tallyweir.session import broadcast_if_small, materialize

MAX_BROADCAST_BYTES = 32 << 20


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, a few megabytes of whole texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so it isn't re-evaluated in every filter the optimizer derives from it.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()("text")


def broadcast_if_light(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join and add a broadcast hint if its size as JSON is within `MAX_BROADCAST_BYTES`."""
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest, keeping the row whose text sorts last.

    Only rows with duplicate ids are grouped, so a table with a unique key is not shuffled.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = broadcast_if_small(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )
