"""Tests for language identification against a pure-Python reference, using synthetic languages."""

import math
from collections import Counter

import pytest
import regex

from tallyweir.llm import language
from tallyweir.llm.language import identify_languages, train_language_model
from tests.llm.corpus import documents, generate_text, generate_vocabulary

LETTERS = {"aa": "abcdeé", "bb": "defghß", "cc": "абвгде"}
TRAINING_ROWS = [
    (lang, generate_text(80, n, generate_vocabulary(60, 1, letters)))
    for lang, letters in LETTERS.items()
    for n in range(5)
]
LABELLED_SCHEMA = "lang string, text string"


def features(word, order):
    return (
        [f" {word} "[start : start + order] for start in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_scores(text, min_share):
    weights = {}
    for order in range(5):
        for lang in LETTERS:
            words = [
                word
                for label, text in TRAINING_ROWS
                if label == lang
                for word in text.split()
            ]
            counts = Counter(
                feature for word in words for feature in features(word, order)
            )
            cutoff = min_share if order else min(min_share, 1 / counts.total())
            for feature, count in counts.items():
                if (frequency := count / counts.total()) >= cutoff:
                    weights.setdefault((order, feature), {})[lang] = math.log10(
                        10 * frequency / cutoff
                    )
    words, means = regex.findall(r"[\p{L}\p{M}]+", text.lower()), dict.fromkeys(
        LETTERS, 0.0
    )
    for word in words:
        backoff_levels = (
            [weights[n, f] for f in features(word, n) if (n, f) in weights]
            for n in (0, 4, 3, 2, 1)
        )
        matched = next(filter(None, backoff_levels), [])
        for lang in means:
            means[lang] += sum(
                entry.get(lang, 0) / len(matched) for entry in matched
            ) / len(words)
    return {
        lang: 10**mean / sum(10**other for other in means.values())
        for lang, mean in means.items()
    }


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark):
    invalid_rows = [(None, "abc"), ("dd", None), ("dd", "123")]
    model = train_language_model(
        spark.createDataFrame(TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA),
        min_share=0.004,
    )
    unseen = {
        lang: generate_text(12, 7, generate_vocabulary(50, 2, letters))
        for lang, letters in LETTERS.items()
    }
    long_text = " ".join([unseen["aa"], *[unseen["bb"]] * 900])
    texts = [
        *unseen.values(),
        TRAINING_ROWS[0][1].upper(),
        "de, ed-d 9e",
        "zzz",
        long_text,
    ]
    rows = identify_languages(
        documents(spark, [*texts, (None, texts[0]), None, "", "12 ?! \u0301"]), model
    ).collect()

    assert len(rows) == len(texts) + 4 and {row.label for row in rows} == {"kept"}
    for row in rows:
        scores = (
            reference_scores(row.text, 0.004) if row.text in texts else {"und": 0.0}
        )
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(max(scores.values()), abs=1e-5)
    assert all(
        row.lang_pred == lang
        for lang, text in unseen.items()
        for row in rows
        if row.text == text
    )


def test_word_seen_once_in_over_a_million_stays_in_vocabulary(spark):
    training_rows = [
        *[("aa", "abc " * 10_000)] * 110,
        ("aa", "xyzxyz"),
        ("bb", "xyzx yzxy zxyz"),
    ]
    model = train_language_model(spark.createDataFrame(training_rows, LABELLED_SCHEMA))
    rows = identify_languages(
        documents(spark, ["xyzxyz", "xyzxyz", "xyzxyz!", "xyzxy"]), model
    ).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in rows) == [
        (0, "aa"),
        (1, "aa"),
        (2, "aa"),
        (3, "bb"),
    ]
    assert [row.score for row in rows if row.doc_id < 3] == pytest.approx([10 / 11] * 3)


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["word"]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_training_raises_when_model_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_ENTRIES", 10)
    with pytest.raises(ValueError, match="min_share"):
        train_language_model(spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA))
