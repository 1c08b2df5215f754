"""A weakly supervised quality classifier (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic labeling functions vote on each document or abstain, so no manual labels are needed.
Expectation-maximization estimates their accuracies from overlapping votes, giving each document a
posterior label. These labels train a logistic regression on hashed features, which also covers
documents on which all labeling functions abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import lengths_to_offsets, list_sums, parent_indices, sigmoid
from fitwright.llm.tasks import (
    Columns,
    Rows,
    column,
    flatten_array_column,
    select_id_and_text,
    map_groups,
    map_texts,
    numbers,
    checkpoint_to_storage,
    text_chunk_slices,
)
from fitwright.llm.text_style import SIGNALS, TextStyle
from fitwright.sources.small_tables import collect_at_most

# SQL expressions over `SIGNALS`: 1 votes high quality, -1 low quality, and 0 or null abstains.
LABELING_FUNCTIONS = {
    "no_words": "if(n_words = 0, -1, 0)",
    "shouting": "if(upper_case > 0.5, -1, 0)",
    "exclaiming": "if(exclaimed > 0.3 and n_words > 3, -1, 0)",
    "symbols": "if(with_symbols > 0.25, -1, 0)",
    "few_letters": "if(letterless > 0.3, -1, 0)",
    "stuttering": "if(stuttered > 0.3, -1, 0)",
    "looping": "if(echoed > 0.75, -1, 0)",
    "plain_words": "case when plain < 0.6 then -1 when plain - stuttered > 0.7 then 1 end",
    "fresh_prose": "case when fresh < 0.15 then -1 when fresh > 0.7 then 1 end",
    "sentences": "if(sentence_starts > 0.02 and plain > 0.7 and stuttered < 0.2, 1, 0)",
}
DOCS_PER_LEARNER = 2_000
_MAX_PATTERNS = 1_000_000
# Accuracy prior for each labeling function, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_EXAMPLE_SCHEMA = (
    "learner int, doc_id bigint, label double, feature array<int>, value array<float>"
)


@dataclass(frozen=True)
class LabelModel:
    """The high-quality class prior and the accuracy of each labeling function (at least 0.5)."""

    prior: float
    accuracies: dict[str, float]

    @classmethod
    def fit(cls, votes: DataFrame, max_iterations: int = 500) -> "LabelModel":
        """Estimate the prior and accuracies from one vote column per labeling function.

        Identical vote patterns are aggregated into counts first.
        """
        names = votes.columns
        pattern_counts = votes.groupBy(F.array(*names)).count()
        rows = sorted(
            collect_at_most(pattern_counts, _MAX_PATTERNS, "patterns of votes")
        )
        patterns = np.array([row[0] for row in rows]).reshape(-1, len(names))
        counts = np.array([row[1] for row in rows], float)
        prior = 0.5
        accuracies = np.full(len(names), _PRIOR_RIGHT / _PRIOR_VOTES)
        for _ in range(max_iterations):
            n_positive = counts * sigmoid(_logit(prior) + patterns @ _logit(accuracies))
            n_correct = n_positive @ (patterns > 0) + (counts - n_positive) @ (
                patterns < 0
            )
            updated = (n_correct + _PRIOR_RIGHT) / (
                counts @ (patterns != 0) + _PRIOR_VOTES
            )
            # Without this lower bound, low-quality text flagged by only a few labeling functions
            # could be mistaken for an error they share.
            updated = np.maximum(updated, 0.5)
            max_delta = np.abs(updated - accuracies).max()
            accuracies = updated
            prior = (n_positive.sum() + 1) / (counts.sum() + 2)
            if max_delta < 1e-10:
                break
        return cls(float(prior), dict(zip(names, accuracies.tolist(), strict=True)))

    def posterior(self) -> Column:
        """Return the probability that a document is high quality, given its vote columns."""
        votes = (
            F.col(name) * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(votes, F.lit(float(_logit(self.prior))))))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over hashed words and word shapes, with the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Mapping[str, str] = LABELING_FUNCTIONS,
        max_training_docs: int = 24_000,
        feature_bits: int = 16,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit the label model on all documents and the classifier on up to `max_training_docs`.

        Training documents are sampled pseudo-randomly and partitioned across learners, whose
        weights are averaged.

        Null texts are treated as empty, and duplicate rows vote separately. Rows with a null id and
        other columns are ignored. If the input is empty, any text with words gets probability 0.5.
        """
        texts = select_id_and_text(docs)
        schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in SIGNALS)])
        vote_columns = [
            F.sign(F.nvl(F.expr(rule), F.lit(0))).cast("tinyint").alias(name)
            for name, rule in labeling_functions.items()
        ]
        votes = checkpoint_to_storage(
            map_texts(texts, _compute_style_signals, schema).select(
                "doc_id", *vote_columns
            )
        )
        label_model = LabelModel.fit(votes.drop("doc_id"))

        doc_hash = F.xxhash64("doc_id", F.lit(seed))
        labels = votes.orderBy(doc_hash).limit(max_training_docs).groupBy("doc_id")
        labels = labels.agg(F.avg(label_model.posterior()).alias("label"))
        n_learners = max(1, min(votes.count(), max_training_docs) // DOCS_PER_LEARNER)
        sample = texts.join(F.broadcast(labels), "doc_id")
        sample = sample.withColumn("learner", F.pmod(doc_hash, F.lit(n_learners)))
        examples = map_texts(
            sample, partial(_vectorize, bits=feature_bits), _EXAMPLE_SCHEMA
        )
        learner_weights = map_groups(
            examples,
            "learner",
            _fit_logistic_regression,
            "feature int, weight decimal(18, 9)",
        )
        weight_sums = learner_weights.groupBy("feature").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weight_sums = weight_sums.toArrow()
        weights = np.zeros(2**feature_bits)
        weights[numbers(weight_sums, "feature")] = (
            numbers(weight_sums, "weight") / n_learners
        )
        return cls(label_model, weights)

    def probability(self, text: Column) -> Column:
        """Return the probability that the full text is high quality (0 if null or wordless)."""
        weights = self.weights
        bits = len(self.weights).bit_length() - 1

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in text_chunk_slices(texts):
                style = TextStyle(texts[rows])
                sums = list_sums(
                    weights[style.features(bits)].sum(axis=0), style.bounds
                )
                scores[rows] = sigmoid(sums / np.maximum(style.counts, 1)) * (
                    style.counts > 0
                )
            return pa.array(scores)

        return quality(F.coalesce(text.cast("string"), F.lit("")))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return doc_id, score (from `probability`) and kept (score >= `threshold`) per document.

        Duplicate rows get the same result, rows with a null id are dropped, other columns are
        ignored, and empty input returns an empty result.
        """
        scored = select_id_and_text(docs).select(
            "doc_id", self.probability(F.col("text")).alias("score")
        )
        return scored.withColumn("kept", F.col("score") >= threshold)


def _logit(probability):
    return np.log(probability / (1 - probability))


def _compute_style_signals(rows: Rows) -> Columns:
    return {"doc_id": rows["doc_id"], **TextStyle(rows["text"]).signals()}


def _vectorize(rows: Rows, bits: int) -> Columns:
    """Build a sparse vector of feature counts for each text, normalized by word count."""
    style = TextStyle(rows["text"])
    keys = parent_indices(style.bounds) << bits | style.features(bits)
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys >> bits, np.arange(len(rows) + 1)).astype(np.int32)
    return {
        **{name: rows[name] for name in ("learner", "doc_id", "label")},
        "feature": pa.ListArray.from_arrays(bounds, keys % 2**bits),
        "value": pa.ListArray.from_arrays(bounds, counts / style.counts[keys >> bits]),
    }


def _fit_logistic_regression(
    _: int, examples: Rows, penalty: float = 1e-4, n_steps: int = 200
) -> Columns:
    """Fit a logistic regression on soft labels using gradient descent with Nesterov momentum."""
    examples = examples.sort_by("doc_id")
    labels = numbers(examples, "label")
    values = flatten_array_column(examples, "value").astype(float)
    features, indices = np.unique(
        flatten_array_column(examples, "feature"), return_inverse=True
    )
    sizes = column(examples, "value").value_lengths().to_numpy()
    bounds = lengths_to_offsets(sizes)
    # The curvature of the loss is bounded by a quarter of the mean squared row norm.
    learning_rate = 1 / (values @ values / len(labels) / 4 + penalty)
    weights = lookahead = np.zeros(len(features))
    for step in range(n_steps):
        errors = sigmoid(list_sums(lookahead[indices] * values, bounds)) - labels
        gradient = np.bincount(indices, np.repeat(errors, sizes) * values) / len(labels)
        updated = lookahead - learning_rate * (gradient + penalty * lookahead)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return {"feature": features, "weight": weights}
