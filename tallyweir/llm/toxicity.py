"""Toxicity scoring with weak supervision.

1. Lexicons are mined from any labelled documents and added to an ensemble of built-in voters (labelling functions).
2. The ensemble votes on every document, and a generative label model estimates the voters' accuracies and
   correlations from the vote pattern counts.
3. The posterior labels are used to train a logistic regression on votes, words and stems, which also learns terms
   that no voter covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log, pmod, xxhash64

from tallyweir.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    lookup_indices,
    iter_slices,
)
from tallyweir.llm.frames import apply_text_udf
from tallyweir.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyweir.llm.memory import with_memory_release
from tallyweir.llm.voters import PATTERNS, VoterEnsemble, extract_terms
from tallyweir.session import broadcast_if_small, materialize

# Labels are summed as fixed-point integers (thousandths) so that totals do not depend on row order.
_LABEL_SCALE = 1000
# Minimum log-likelihood ratio for a term's association with toxic documents to count as significant.
_MIN_EVIDENCE = 6.0
_LEXICON_PRECISION, _FEATURE_PRECISION = 0.8, 0.5
_STEPS, _RIDGE = 400, 0.05

# Maps texts and their terms to the probability that each text is toxic.
_Posterior = Callable[[pa.Array, RaggedArray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voter ensemble and label model used to train it.

    `weights` has one entry per term, then one per voter, and a final entry shared by all lexicons.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    panel: VoterEnsemble
    label_model: LabelModel

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = _extract_features(texts, self.terms, self.panel)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    features.owners, self.weights[features.values], len(texts)
                )
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train a model on `docs` and `labels` (`doc_id`, `toxic` 0 or 1), which may cover any subset of them or be empty.

    Lexicons are mined from all labelled documents, and votes and terms are counted over all documents. The classifier
    has a weight for every significant term, every lexicon term and every vote. Only the classifier is fitted on a
    sample, of at most `max_examples` texts chosen by hash. Lexicon terms missing from it still contribute via votes.

    Null labels and labels with unknown or null ids are ignored. Null texts are treated as empty, and identical texts
    are deduplicated. Conflicting labels for an id or a text resolve to toxic.
    """
    examples = _deduplicate_examples(docs, labels)
    labelled = examples.where("label IS NOT NULL")
    base_rate = labelled.agg(
        expr("(count_if(label >= 0.5) + 1) / (count(*) + 2)")
    ).first()[0]
    ensemble = VoterEnsemble.with_mined(
        _select_predictive_terms(labelled, base_rate, _LEXICON_PRECISION)
    )

    votes = apply_text_udf(
        lambda texts: pa.array(ensemble.vote(texts, extract_terms(texts))), "long"
    ).alias("votes")
    pattern_counts = (
        examples.select(votes, "label").groupBy("votes", "label").count().toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    label_model = fit_label_model(
        ensemble.as_matrix(vote_masks), counts, known_labels, ensemble.trust
    )

    def compute_posterior(texts: pa.Array, terms: RaggedArray) -> np.ndarray:
        return label_model.posterior(ensemble.as_matrix(ensemble.vote(texts, terms)))

    soft_labels = np.where(
        np.isnan(known_labels),
        label_model.posterior(ensemble.as_matrix(vote_masks)),
        known_labels,
    )
    base_rate = float((counts[soft_labels >= 0.5].sum() + 1) / (counts.sum() + 2))
    terms = np.union1d(
        _select_predictive_terms(
            examples, base_rate, _FEATURE_PRECISION, compute_posterior
        ),
        ensemble.terms,
    )

    sample_key = pmod(xxhash64("text"), lit(max(int(counts.sum()), 1)))
    sample = examples.withColumn("draw", sample_key).where(col("draw") < max_examples)
    label = coalesce(
        "label",
        apply_text_udf(
            lambda texts: pa.array(compute_posterior(texts, extract_terms(texts))),
            "double",
        ),
    )
    features = apply_text_udf(
        lambda texts: _extract_features(texts, terms, ensemble).to_arrow(), "array<int>"
    )
    training = sample.select("draw", label.alias("label"), features.alias("features"))
    training = (
        materialize(training)
        .orderBy("draw", "label", "features")
        .limit(max_examples)
        .toArrow()
    )
    num_features = len(terms) + len(ensemble.names) + 1
    weights, bias = _fit_logistic(
        training["features"].combine_chunks(),
        training["label"].to_numpy(),
        num_features,
    )
    return ToxicityModel(terms, weights, bias, ensemble, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column from 0 to 1, computed only from the full text.

    A null or empty text scores the same as any text with no predictive terms or votes. All rows are returned,
    without a shuffle.
    """
    return docs.withColumn("score", apply_text_udf(model.score, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(apply_text_udf(model.score, "double") < threshold)


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct `text` with its `label`, if any. Only texts with a duplicate hash are grouped."""
    labels = broadcast_if_small(
        labels.groupBy("doc_id").agg(F.max(col("toxic").cast("double")).alias("label"))
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    duplicate_hashes = broadcast_if_small(
        texts.groupBy("hash").count().where("count > 1").select("hash")
    )
    examples = texts.join(labels, "doc_id", "left")
    merged = (
        examples.join(duplicate_hashes, "hash", "left_semi")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return (
        examples.join(duplicate_hashes, "hash", "left_anti")
        .select("text", "label")
        .unionByName(materialize(merged))
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray, ensemble: VoterEnsemble
) -> RaggedArray:
    """Return each text's active features as indices into the weight vector."""
    terms = extract_terms(texts)
    indices = lookup_indices(terms.values, vocabulary)
    term_features = RaggedArray(indices, terms.offsets).where(indices >= 0)
    votes = ensemble.as_matrix(ensemble.vote(texts, terms))
    # The shared weight is a fallback for lexicons that are too rare to match in the training sample.
    text_indices, voter_indices = np.nonzero(
        np.column_stack([votes, votes[:, : -len(PATTERNS)].any(axis=1)])
    )
    values = np.insert(
        term_features.values,
        term_features.offsets[text_indices + 1],
        len(vocabulary) + voter_indices,
    )
    return RaggedArray(
        values,
        sizes_to_offsets(
            term_features.sizes + np.bincount(text_indices, minlength=len(texts))
        ),
    )


def _select_predictive_terms(
    examples: DataFrame,
    base_rate: float,
    min_precision: float,
    posterior: _Posterior | None = None,
) -> np.ndarray:
    """Return all terms whose toxic document rate significantly exceeds `base_rate`, most significant first.

    Null `label` values are imputed with `posterior`.
    """
    count_terms = with_memory_release(lambda batches: _count_terms(batches, posterior))
    partial_counts = examples.mapInArrow(
        count_terms, "term long, holders long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    rate = col("toxic") / (_LABEL_SCALE * col("holders"))
    divergence = rate * log(rate / base_rate) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    scored = counts.where(rate >= min_precision).select(
        "term", (col("holders") * divergence).alias("evidence")
    )
    significant = scored.where(col("evidence") >= _MIN_EVIDENCE).toArrow()
    return significant.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_numpy()


def _count_terms(
    batches: Iterator[pa.RecordBatch], posterior: _Posterior | None
) -> Iterator[pa.RecordBatch]:
    def sum_by_term(table: pa.Table) -> pa.Table:
        summed = table.group_by("term", use_threads=False).aggregate(
            [("holders", "sum"), ("toxic", "sum")]
        )
        return summed.rename_columns({"holders_sum": "holders", "toxic_sum": "toxic"})

    def count_slice(docs: pa.RecordBatch) -> pa.Table:
        terms = extract_terms(docs["text"])
        labels = docs["label"].to_numpy(zero_copy_only=False)
        if posterior:
            labels = np.where(np.isnan(labels), posterior(docs["text"], terms), labels)
        toxic = np.repeat(np.rint(labels * _LABEL_SCALE).astype(np.int64), terms.sizes)
        return sum_by_term(
            pa.table(
                {"term": terms.values, "holders": np.ones_like(toxic), "toxic": toxic}
            )
        )

    for batch in batches:
        yield from sum_by_term(
            pa.concat_tables(
                count_slice(batch[span]) for span in iter_slices(batch["text"])
            )
        ).to_batches()


def _fit_logistic(
    rows: pa.ListArray, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on binary features and soft labels, using RMSProp with learning rate decay."""
    features = RaggedArray(
        rows.flatten().to_numpy(), sizes_to_offsets(rows.value_lengths().to_numpy())
    )
    row_indices = features.owners
    weights = np.zeros(num_features + 1)
    squared_grads = np.zeros(num_features + 1)
    for learning_rate in np.linspace(0.5, 0, _STEPS):
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(row_indices, weights[features.values], len(labels))
            )
            - labels
        )
        # One empty, non-toxic pseudo-example keeps the bias negative when there is no training data.
        bias_grad = errors.sum() + sigmoid(weights[-1])
        grad = (
            np.append(
                np.bincount(features.values, errors[row_indices], num_features),
                bias_grad,
            )
            + _RIDGE * weights
        )
        squared_grads = 0.9 * squared_grads + grad**2
        weights -= learning_rate * grad / np.sqrt(squared_grads + 1e-4)
    return weights[:-1], float(weights[-1])
