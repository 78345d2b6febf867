"""Tests for exact and fuzzy matching of license names and notices."""

import pytest

from tallyweir.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tallyweir.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text, has_python_operator

TEMPLATE_SCHEMA = "label string, text string"
NOTICE_WORDS = [f"w{n}" for n in range(40)]


def collect_license_matches(spark, texts, templates):
    scanned_df = scan_licenses(
        documents(spark, texts), spark.createDataFrame(templates, TEMPLATE_SCHEMA)
    )
    assert not has_python_operator(scanned_df)
    rows = sorted(
        scanned_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    return [
        (
            row.n_words,
            [(m.label, m.first_word, m.last_word, m.similarity) for m in row.matches],
        )
        for row in rows
    ]


def test_finds_every_occurrence_of_license_names(spark):
    cases = [
        ("MIT License, mit_license", (4, [("mit", 0, 1, 1), ("mit", 2, 3, 1)])),
        ("the GENERAL\npublic  License", (4, [("gpl", 1, 3, 1)])),
        (
            "general public, x license; mit x license; submit license; mit licenseé; MİT license; mit",
            (14, []),
        ),
        (
            f"{generate_text(30_000, 1)} Apache-License",
            (30_002, [("apache", 30_000, 30_001, 1)]),
        ),
        ("?!", (0, [])),
        ("", (0, [])),
        (None, (0, [])),
        *[((None, "mit license"), (2, [("mit", 0, 1, 1)]))] * 2,
    ]
    templates = [
        *LICENSE_NAMES,
        *LICENSE_NAMES,
        (None, "the"),
        ("none", None),
        ("none", "..."),
    ]
    assert collect_license_matches(spark, [text for text, _ in cases], templates) == [
        expected for _, expected in cases
    ]


def test_fuzzy_matching_merges_nearby_diagonals_and_verifies_spans(spark):
    cases = [
        (
            ["x", *NOTICE_WORDS[:20], "new", "words", *NOTICE_WORDS[20:]],
            [(1, 42, 40 / 42)],
        ),
        (NOTICE_WORDS[:10] + NOTICE_WORDS[13:], [(0, 36, 37 / 40)]),
        ([*NOTICE_WORDS[:10], "other", *NOTICE_WORDS[11:]], [(0, 39, 39 / 40)]),
        (NOTICE_WORDS + NOTICE_WORDS, [(0, 39, 1), (40, 79, 1)]),
        (NOTICE_WORDS[:32], [(0, 31, 0.8)]),
        (NOTICE_WORDS[:31], []),
        (NOTICE_WORDS[20:] + NOTICE_WORDS[:20], []),
        (NOTICE_WORDS[:20] + ["far"] * 30 + NOTICE_WORDS[20:], []),
    ]
    actual = collect_license_matches(
        spark,
        [" ".join(words) for words, _ in cases],
        [("notice", " ".join(NOTICE_WORDS))],
    )
    assert [[match[1:] for match in matches] for _, matches in actual] == [
        spans for _, spans in cases
    ]


def test_every_built_in_notice_matches_itself(spark):
    actual = collect_license_matches(
        spark, [text for _, text in LICENSE_NOTICES], list(LICENSE_NOTICES)
    )
    for (label, _), (n_words, matches) in zip(LICENSE_NOTICES, actual, strict=True):
        assert (label, 0, n_words - 1, pytest.approx(1)) in matches


def test_scan_without_templates_only_counts_words(spark):
    assert collect_license_matches(spark, ["mit license"], []) == [(2, [])]
