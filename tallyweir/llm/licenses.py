"""Detect license text in documents by diagonal voting.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. A hit at document
position p and template position q votes for the diagonal p - q. A verbatim copy puts all its votes on one
diagonal; an inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore
merged into spans, and each span is verified by its edit distance from the template.

Texts are read once and never shuffled. Only the hits are passed downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    decode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.llm.frames import ascii_lower, broadcast_if_light
from tallyweir.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
    max_drift: int = 8,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and its license `matches` in text order.

    `templates` has `label` and `text` columns. Each match has zero-based `first_word` and `last_word`, the `label`,
    the `template` (its words) and a `similarity`: 1 - word edit distance / max(span length, template length).
    Words only count as equal within a shared n-gram of `ngram_size` words. A shorter template is a single n-gram
    and must match in full. Diagonals are merged across at most `max_drift` inserted or deleted words.

    Words are matches of `WORD_PATTERN` after lowercasing A-Z. Null or empty texts have no words and no matches.
    Each row is scanned independently of its id; other columns are ignored. Templates without a label
    or words are ignored, and duplicate templates count once.
    """
    templates = materialize(_encode_templates(templates, ngram_size))
    widths = sorted(
        row.width for row in templates.select("width").distinct().collect()
    ) or [ngram_size]
    hits = materialize(
        _find_ngram_hits(docs, broadcast_if_light(_template_grams(templates)), widths)
    )

    allowed_edits = floor((1 - min_similarity) * col("length") + 1e-9)
    spans = _merge_diagonals(
        hits.where(col("template_id").isNotNull()), least(allowed_edits, lit(max_drift))
    )
    # Each vote covers at most `ngram_size` words, so prune spans with too few votes before building any strings.
    spans = spans.where(size("votes") * ngram_size >= col("length") - allowed_edits)
    template_lookup = templates.select(
        "template_id", "label", "code", array_join("words", " ").alias("template")
    )
    verified = _verify_spans(
        spans.join(broadcast_if_light(template_lookup), "template_id")
    )
    match = struct("first_word", "last_word", "label", "template", "similarity")
    matches = (
        verified.where(col("similarity") >= min_similarity)
        .groupBy("row_no")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    doc_metadata = (
        hits.where("position = 0").select("row_no", "doc_id", "n_words").distinct()
    )
    return doc_metadata.join(matches, "row_no", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce(text_col, lit(""))), lit(WORD_PATTERN), 0
    )


def _encode_templates(templates: DataFrame, ngram_size: int) -> DataFrame:
    """Assign template ids and encode each template as a `code` with one character per word, for Spark's `levenshtein`."""

    def encode_word(word: Column) -> Column:
        code_point = 0x10000 + array_position("words", word)
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    tokenized = templates.select("label", _extract_words("text").alias("words")).where(
        "label IS NOT NULL AND size(words) > 0"
    )
    return tokenized.distinct().withColumns(
        {
            "template_id": monotonically_increasing_id(),
            "width": least(size("words"), lit(ngram_size)),
            "code": array_join(transform("words", encode_word), ""),
        }
    )


def _template_grams(templates: DataFrame) -> DataFrame:
    """Explode templates into word n-grams, each with its `offset` and its substring of the template's code."""
    with_offsets = templates.withColumn(
        "offset", explode(sequence(lit(0), size("words") - col("width")))
    )
    ngram = array_join(F.slice("words", col("offset") + 1, col("width")), " ")
    return with_offsets.select(
        "template_id",
        "offset",
        size("words").alias("length"),
        xxhash64(ngram).alias("template_hash"),
        ngram.alias("template_gram"),
        substr("code", col("offset") + 1, col("width")).alias("gram_code"),
    )


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each document's n-gram hits, keeping position 0 even without a hit so that no document is dropped."""
    numbered_docs = docs.select(
        monotonically_increasing_id().alias("row_no"), "doc_id", "text"
    )
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(f"word{offset}")
        for offset in range(widths[-1])
    ]
    word_windows = with_expensive_column(
        numbered_docs, "words", _extract_words("text")
    ).select(
        "row_no",
        "doc_id",
        size("words").cast("long").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "run"),
    )

    def build_ngram(width: int) -> Column:
        words = [col(f"run.word{offset}") for offset in range(width)]
        return when(words[-1].isNotNull(), concat_ws(" ", *words))

    ngrams = word_windows.fillna({"position": 0}).withColumn(
        "gram", explode(array(*map(build_ngram, widths)))
    )
    # Join on the hash, then compare the n-gram text to rule out collisions.
    join_condition = (xxhash64("gram") == col("template_hash")) & col("gram").between(
        *[col("template_gram")] * 2
    )
    return (
        ngrams.join(template_ngrams, join_condition, "left")
        .where("template_id IS NOT NULL OR position = 0")
        .select(
            "row_no",
            "doc_id",
            "n_words",
            "position",
            "template_id",
            "length",
            "offset",
            "gram_code",
        )
    )


def _merge_diagonals(hits: DataFrame, max_drift: Column) -> DataFrame:
    """Collect the `votes` for each diagonal and merge diagonals at most `max_drift` apart into spans."""
    group_cols = ["row_no", "template_id", "length"]
    diagonals = (
        hits.repartition("row_no")
        .groupBy(*group_cols, (col("position") - col("offset")).alias("diagonal"))
        .agg(collect_list(struct("position", "gram_code")).alias("votes"))
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    return (
        diagonals.withColumn(
            "is_apart", col("diagonal") - lag("diagonal").over(window) > max_drift
        )
        .withColumn("span", count_if("is_apart").over(window))
        .groupBy(*group_cols, "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Encode each span like its template, with `?` for unmatched words, and compute their Levenshtein similarity."""

    def encode_segment(vote: Column, index: Column) -> Column:
        distance_to_next = get("votes", index + 1)["position"] - vote["position"]
        return rpad(
            vote["gram_code"],
            coalesce(distance_to_next, length(vote["gram_code"])),
            "?",
        )

    encoded_spans = with_expensive_column(
        spans, "spelled", array_join(transform("votes", encode_segment), "")
    )
    first_word = col("votes")[0]["position"].cast("long")
    max_length = greatest(length("spelled"), length("code"))
    return encoded_spans.withColumns(
        {
            "first_word": first_word,
            "last_word": first_word + length("spelled") - 1,
            "similarity": (max_length - levenshtein("spelled", "code")) / max_length,
        }
    )
