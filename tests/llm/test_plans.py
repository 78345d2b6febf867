"""Tests for the corpus plans and the end-to-end pipeline on sample and empty tables."""

import re
import zlib
from collections import Counter
from itertools import pairwise

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyweir.llm import plans, plans_sql
from tests.compare import assert_tables_equal
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.llm.test_jaccard import reference_components

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
PII_PATTERN = re.compile(
    r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d{16}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}",
    re.IGNORECASE,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("plan", "statement", "unstated"),
    [
        (plans.filter_urls, plans_sql.URL_VERDICTS, []),
        (plans.nearest_vectors, plans_sql.NEAREST_VECTORS, []),
        (plans.shard_documents, plans_sql.DOCUMENT_SHARDS, ["text_crc32"]),
        (plans.scan_licenses, plans_sql.LICENSE_NAME_PLACES, ["labels", "score"]),
    ],
    ids=["urls", "vectors", "shards", "licenses"],
)
def test_plan_matches_reference_sql(spark, folder, plan, statement, unstated):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(statement).arrow())
    assert_tables_equal(plan(spark, folder).toArrow(), expected, unstated)


def test_near_duplicate_groups_match_brute_force(spark, folder):
    actual = plans.group_near_duplicates(spark, folder).collect()
    assert sorted(map(tuple, actual)) == reference_components(
        read_column_by_id(folder, "documents", "text"), 4, 85
    )


def test_flags_only_documents_containing_benchmark_items(spark, folder):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = list(
        map(normalize, read_column_by_id(folder, "benchmark", "text").values())
    )
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = plans.flag_benchmark_leaks(spark, folder).collect()
    assert {row.doc_id for row in flags if row.contaminated} == expected_ids != set()


def test_replaces_pii_and_preserves_other_text(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    rows = plans.replace_personal_data(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        pii_values = PII_PATTERN.findall(texts[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert PII_PATTERN.sub("", row.text) == PII_PATTERN.sub("", texts[row.doc_id])


def test_language_accuracy_on_held_out_documents(spark, folder):
    languages = read_column_by_id(folder, "documents", "lang")
    rows = plans.identify_languages(spark, folder).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    outcomes = Counter(
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    )
    assert outcomes[True] >= 0.98 * outcomes.total()


def test_toxicity_accuracy_on_held_out_documents_without_label_leakage(
    spark, folder, tmp_path
):
    labels = read_column_by_id(folder, "labels", "toxic")
    rows = plans.score_toxicity(spark, folder).collect()
    outcomes = Counter(
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert outcomes[True] >= 0.95 * outcomes.total()

    flipped_labels = [toxic ^ is_held_out(doc_id) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert sorted(plans.score_toxicity(spark, str(tmp_path)).collect()) == sorted(rows)


@pytest.mark.parametrize(
    "plan",
    [
        plans.filter_urls,
        plans.nearest_vectors,
        plans.identify_languages,
        plans.shard_documents,
        plans.scan_licenses,
        corpus_pipeline.run,
    ],
    ids=lambda plan: plan.__name__,
)
def test_empty_tables_produce_empty_results(spark, folder, tmp_path, plan):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert plan(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insults and the email address are synthetic test data.
    item, texts = generate_text(30, 999), dict(
        enumerate(generate_text(80, n) for n in range(120))
    )
    texts |= {n: f"{texts[n]} idiot, worthless scum" for n in range(12)}
    texts |= {
        20: replace_random_words(texts[19], 1, 1),
        21: f"{texts[21]} {item}",
        22: "mail é jo@example.org",
        23: None,
        24: "",
    }
    texts[25] = generate_text(9000, 25)
    docs_df = documents(
        spark, [*texts.items(), (30, texts[30]), (None, "no id")]
    ).selectExpr("*", "-1L AS n_chars")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": [0, 50, None], "toxic": [1, 0, None]}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs_df.columns for table in stage_outputs)
    id_counts = [
        Counter([*texts, 30, None]),
        *(Counter(table["doc_id"].to_pylist()) for table in stage_outputs),
    ]
    assert [set(before - after) for before, after in pairwise(id_counts)] == [
        set(range(12)),
        {20, 30, None},
        {21},
        set(),
    ]
    final_docs = {row["doc_id"]: row for row in stage_outputs[-1].to_pylist()}
    assert (
        re.fullmatch(r"mail é \w\w@(?!example)\w{7}\.org", final_docs[22]["text"])
        and final_docs[22]["n_chars"] == 21
    )
    assert all(
        row["text"] == texts[doc_id]
        for doc_id, row in final_docs.items()
        if doc_id != 22
    )
    assert {chunk.doc_id for chunk in chunks} == set(final_docs)
