"""Tests for the label model and the weakly supervised toxicity classifier. The abusive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.label_model import fit_label_model
from tallyweir.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tallyweir.llm.voters import VoterEnsemble, extract_terms
from tests.llm.corpus import documents, generate_text, generate_vocabulary

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_corpus(insults):
    """Generate texts, appending three randomly sampled insults to every eighth one."""
    rng = random.Random(0)
    return [
        " ".join([generate_text(40, n), *rng.sample(insults, 3 * (n % 8 == 0))])
        for n in range(800)
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.5, 0.3],
        [0.01, 0.02, 0.01, 0.05, 0.1, 0.3],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = np.where(rng.random(len(y_true)) < 0.95, votes[:, 4], False)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.full(7, 0.4)
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.precisions == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [-1] * 6 + [4]
    assert model.correlations[4, 6] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 3) == y_true
    ).mean()


def test_each_voter_type_flags_matching_text():
    cases = {
        "IDIOT!": ["stupidity"],
        "Quel crétin": ["other_languages"],
        "You're such a bore. Shut up.": ["name_calling", "dismissal"],
        "I'll hurt you": ["threat"],
        "f**k": ["masked_profanity"],
        "an idiom about trashcans": [],
        None: [],
    }
    ensemble = VoterEnsemble.with_mined(np.array([], np.int64))
    texts = pa.array(cases.keys(), pa.string())
    votes = ensemble.as_matrix(ensemble.vote(texts, extract_terms(texts)))
    assert [
        [ensemble.names[voter] for voter in np.flatnonzero(row)] for row in votes
    ] == list(cases.values())


def test_classifier_generalizes_beyond_voters_without_labels(spark):
    docs_df = documents(
        spark,
        generate_corpus(["idiot", "moron", "scum", "loser", "bastard", "zorblat"]),
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert all(
        (row.score >= 0.5) == (row.doc_id % 8 == 0)
        for row in score_toxicity(docs_df, model).collect()
    )
    baseline_score, out_of_lexicon_score = model.score(
        pa.array(["you", "you zorblat"])
    ).to_pylist()
    assert out_of_lexicon_score > 5 * baseline_score


def test_mines_lexicons_and_scores_edge_case_rows(spark):
    texts = generate_corpus(["zorblat", "quaxling", "grumph", "snarfle"])
    labels = [
        *((n, int(n % 8 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    toxic = [(900, f"{generate_text(30_000, 1)} Grumph, snarfle! zorblat")]
    clean = [(901, None), (902, ""), *[(None, "x")] * 2]
    docs_df = documents(spark, [*texts, *toxic, *clean])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=500
    )

    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == 805 and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        *range(0, 800, 8),
        900,
    }
    clean_df = drop_toxic(docs_df, model)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.where("score = 'kept'").count() == 704
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["equal", "near"])
def test_duplicates_of_long_toxic_text_do_not_evict_vocabulary_terms(spark, ending):
    texts = generate_corpus(["zorblat", "quaxling", "grumph", "snarfle"])
    long_text = " ".join([*generate_vocabulary(6000, 5, "абвгде"), "idiot"])
    docs_df = documents(
        spark, [*texts, *(long_text + ending.format(n) for n in range(120))]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 8 == 0 or n >= 800)) for n in range(920)], LABEL_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df)

    assert {row.doc_id for row in drop_toxic(docs_df, model).collect()} == {
        n for n in range(800) if n % 8
    }
    assert np.isin(model.panel.terms, model.terms).all()
    in_vocabulary = np.isin(extract_terms(pa.array([long_text])).values, model.terms)
    assert in_vocabulary.all() if ending else in_vocabulary.sum() == 1


def test_detects_toxic_terms_outside_training_sample(spark):
    insults = [f"z{n:03}" for n in range(100)]
    texts = [
        f"{generate_text(20, n)} {insults[n // 8 % 100] if n % 8 == 0 else ''}"
        for n in range(4000)
    ]
    unlabelled = [f"{generate_text(20, -n)} {insults[n]} grumph" for n in range(1, 6)]
    docs_df = documents(spark, texts + unlabelled)
    labels_df = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(4000)], LABEL_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df, max_examples=200)

    assert {row.doc_id for row in drop_toxic(docs_df, model).collect()} == {
        n for n in range(4000) if n % 8
    }
    assert model.score(pa.array(["arschloch"]))[0].as_py() >= 0.5
    assert np.isin(extract_terms(pa.array(["grumph"])).values, model.terms).all()
