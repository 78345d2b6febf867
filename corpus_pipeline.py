"""Process raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains `documents`, `labels` and `benchmark`. Each stage consumes the previous stage's output and
is checkpointed to Parquet, so losing an executor never recomputes more than one stage's tasks.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallyweir.llm import decontamination, jaccard, packing, pii, plans, toxicity
from tallyweir.session import build_session, new_checkpoint_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are scored as non-toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, plans.training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts without words are kept unclustered. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    passages = decontamination.find_benchmark_passages(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, passages)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for non-null text. No rows are dropped."""
    masked_df = pii.replace_personal_data(docs, plans.surrogate_key(spark), report=None)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position. Null or empty text yields one EOS token."""
    return packing.pack_documents(docs, plans.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage writes to a new folder named after it under `output`, which defaults to a path in `spark.checkpoint.dir`.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    output = output or new_checkpoint_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input", help="the folder of input tables")
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
