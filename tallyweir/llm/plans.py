"""Predefined corpus pipelines over a directory of input tables, each a function of `(spark, sf_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from tallyweir.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    search,
    sharding,
    toxicity,
    urls,
)
from tallyweir.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tallyweir.session import configure
from tallyweir.sources.inputs import get_input_path

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

TOKENIZER_FILE = "word_bpe_49k.json"

# Spark redacts config values whose name contains "secret". The default key is public and only suitable for demos.
SURROGATE_KEY_SETTING = "spark.tallyweir.surrogates.secret"
DEMO_SURROGATE_KEY = "tallyweir trial key"


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return configure(spark).read.parquet(get_input_path(sf_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training. Rows with a null id are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of `labels`."""
    return read_table(spark, sf_dir, "labels").where(~is_held_out())


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates, defaulting to the demo key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a URL keyword blocklist."""
    rules = [
        (urls.SITE_RULE_PREFIX + rule, verdict) for rule, verdict in SITE_RULES.items()
    ]
    rules += [(f"^{word}^", "block") for word in urls.UNWANTED_WORDS]
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    pattern = col("pattern")
    rule = when(
        pattern.startswith(urls.SITE_RULE_PREFIX),
        substr(pattern, lit(len(urls.SITE_RULE_PREFIX) + 1)),
    )
    classified = urls.classify_urls(
        pages, _create_pairs_df(spark, rules).toDF("pattern", "verdict")
    )
    return classified.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", "pattern"
    )


def replace_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the number and kinds of replacements."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, surrogate_key(spark)).select(
        "doc_id",
        "text",
        size("entities").alias("n_replaced"),
        _concat_distinct(col("entities.kind")).alias("kinds"),
    )


def flag_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the position of the best match."""
    docs = read_table(spark, sf_dir, "documents")
    passages = decontamination.find_benchmark_passages(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, passages)


def nearest_vectors(
    spark: SparkSession, sf_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vector whose id is a multiple of `query_stride`."""
    vectors = search.quantize(read_table(spark, sf_dir, "embeddings"))
    return search.top_k(vectors.where(col("vec_id") % query_stride == 0), vectors, k)


def pack_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(tokenizer_dir)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a slot in byte-balanced shards, with a checksum of its text (0 if null).

    The sharding strategy (`law`) is always "bytes". Adding a shard moves every boundary, so `grown_shard` is null.
    """
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's license labels. The `base` columns cover only the names of the three main licenses."""
    templates = _create_pairs_df(spark, [*LICENSE_NAMES, *LICENSE_NOTICES]).toDF(
        "label", "text"
    )
    license_names = [name.lower() for _, name in LICENSE_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(license_names)
    )
    return licenses.scan_licenses(
        read_table(spark, sf_dir, "documents"), templates
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _concat_distinct(base_matches["label"]).alias("base_labels"),
        _concat_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def group_near_duplicates(
    spark: SparkSession, sf_dir: str, shingle_words: int = 4, threshold_pct: int = 85
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate connected component."""
    return jaccard.similarity_components(
        read_table(spark, sf_dir, "documents"), shingle_words, threshold_pct
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, training_labels(spark, sf_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _create_pairs_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Build a small DataFrame of string pairs. Unlike `createDataFrame`, this needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(array(*(struct(*map(lit, pair)) for pair in pairs)))
    )


def _concat_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
