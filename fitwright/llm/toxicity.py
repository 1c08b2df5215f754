"""Toxicity scoring with two class-conditional Kneser-Ney bigram models (Kneser and Ney, 1995).

Independently trained models would differ by chance on every rare word, and that noise would
dominate the few informative n-grams. Both models therefore use the same counts, and each count is
split between the classes by an estimated toxic share. An n-gram uses its own estimate only to the
extent that the evidence supports it. Otherwise it backs off: from bigram to last word, from word
to stem, and from stem to the overall share in the sample.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import lookup_sorted, list_sums, parent_indices, sigmoid
from fitwright.llm.blocks import (
    MODEL_BROADCAST_BYTES,
    Finalizer,
    Probe,
    ShardedModel,
    shard_column,
)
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
)
from fitwright.llm.words import END_TOKEN, Tokens, Words, extend_ngram_hashes

DISCOUNT = 0.75
_STEM_BYTES = 5
# Log-likelihood ratio above which an n-gram's own counts outweigh its backoff estimate.
_CLEAR_EVIDENCE = 7.0
# Cap on the effective sample size, because word occurrences are bursty rather than independent.
_MAX_INDEPENDENT = 100.0
_PSEUDO_COUNT = 0.1
_CALIBRATION_FOLDS = 6
_ENTRIES_PER_SHARD = 2**17
_BIGRAM_SCHEMA = "context bigint, word bigint, stem int, toxic int"
_SHARD_SCHEMA = "address int, n_bytes bigint, key array<bigint>, masses array<float>"


@dataclass(frozen=True)
class KneserNeyPair:
    """Bigram models for toxic and ordinary text. Every mass is a (toxic, ordinary) pair.

    `entries` holds the discounted mass of each bigram and word, and the total and backoff mass of
    each context. `total` is the total unigram mass, and `floor` is the uniform share that every
    word receives of the mass freed by discounting unigrams.
    """

    entries: ShardedModel
    total: np.ndarray
    floor: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "KneserNeyPair":
        """Fit both models on the `text` and `toxic` columns, counting each bigram once per text."""
        occurrences = map_texts(examples, _list_bigrams, _BIGRAM_SCHEMA)
        bigrams = checkpoint_to_storage(
            occurrences.groupBy("context", "word", "stem").agg(
                *_count_aggregates(F.col("toxic"))
            )
        )
        # A word's continuation count is the number of distinct words that precede it.
        words = checkpoint_to_storage(
            bigrams.groupBy("word", "stem").agg(
                *_count_aggregates(F.col("n_toxic") / F.col("n"))
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_toxic")]
        n_words, n_bigrams, n_toxic = (
            x or 0 for x in words.agg(F.count("*"), *sum_exprs).first()
        )
        toxic_prior = (n_toxic + 0.5) / (n_bigrams + 1)

        stems = (
            words.groupBy("stem")
            .agg(*sum_exprs)
            .withColumn("share", _share(F.lit(toxic_prior)))
        )
        words = checkpoint_to_storage(
            _join_backoff(words, checkpoint_to_storage(stems), "stem")
        )
        bigrams = _join_backoff(bigrams, words, "word")
        contexts = checkpoint_to_storage(
            bigrams.groupBy("context").agg(*_context_masses())
        )
        discounted_masses = _split_mass_by_class(F.col("n") - DISCOUNT)
        entries = [
            bigrams.select(F.expr("shiftleft(context, 1) ^ word"), *discounted_masses),
            words.select("word", *discounted_masses),
            contexts.select(F.expr("context ^ 1"), "total_toxic", "total_ordinary"),
            contexts.select(F.expr("context ^ 2"), "freed_toxic", "freed_ordinary"),
        ]
        entries = reduce(DataFrame.union, entries).toDF("key", "toxic", "ordinary")
        masses = np.array([x or 0.0 for x in words.agg(*_context_masses()).first()])
        total, backoff_mass = masses.reshape(2, 2) + [toxic_prior, 1 - toxic_prior]
        return cls(
            _build_sharded_model(entries, n_bigrams + 3 * n_words),
            total,
            backoff_mass / (n_words + 1),
        )

    def compare(
        self, docs: DataFrame, broadcast_bytes: int = MODEL_BROADCAST_BYTES
    ) -> DataFrame:
        """Return doc_id, toxic_likelihood and ordinary_likelihood (mean log probability per token)."""
        prepare = partial(_prepare_scoring, total=self.total, floor=self.floor)
        schema = "doc_id bigint, toxic_likelihood double, ordinary_likelihood double"
        return self.entries.apply(
            select_id_and_text(docs), prepare, schema, broadcast_bytes
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A `KneserNeyPair` with a logistic calibration from log-likelihood ratio to probability."""

    models: KneserNeyPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 4_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

        Up to `max_rows_per_class` documents per class are sampled pseudo-randomly and deduplicated
        by text. One sixth of the sample is held out to fit the calibration curve.

        Null labels and labels without a matching document are ignored, and conflicting labels
        resolve to 1. With fewer than two classes, every text gets the same probability: the
        smoothed positive rate.
        """
        texts = select_id_and_text(docs)
        valid_labels = labels.select(
            "doc_id", F.col("toxic").cast("int").alias("toxic")
        )
        valid_labels = valid_labels.filter("toxic in (0, 1)").join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
        valid_labels = checkpoint_to_storage(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        class_sizes = valid_labels.agg(
            *(F.count_if(F.col("toxic") == c) for c in (0, 1))
        ).first()

        shuffled_labels = valid_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)))
        class_samples = [
            shuffled_labels.filter(F.col("toxic") == c).limit(max_rows_per_class)
            for c in (0, 1)
        ]
        examples = texts.join(F.broadcast(DataFrame.union(*class_samples)), "doc_id")
        examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = checkpoint_to_storage(
            examples.withColumn("doc_id", F.xxhash64("text", F.lit(seed)))
        )

        is_holdout = F.pmod("doc_id", F.lit(_CALIBRATION_FOLDS)) == 0
        models = KneserNeyPair.fit(examples.filter(~is_holdout))
        # The holdout set is smaller than the models, so shuffle it instead of broadcasting them.
        holdout = models.compare(examples.filter(is_holdout), broadcast_bytes=0)
        holdout = (
            holdout.join(examples.drop("text"), "doc_id")
            .select(_log_likelihood_ratio(), "toxic")
            .toArrow()
        )
        coefficients = fit_calibration_curve(
            numbers(holdout, "ratio"), numbers(holdout, "toxic"), np.array(class_sizes)
        )
        return cls(models, *coefficients)

    def score(
        self, docs: DataFrame, broadcast_bytes: int = MODEL_BROADCAST_BYTES
    ) -> DataFrame:
        """Return doc_id, both likelihoods and `score` (the toxicity probability) for each document.

        The score depends only on the text as a whole. A null or empty text is scored as a single
        end token. Duplicate rows get the same score, rows with a null id are dropped, other columns
        are ignored, and empty input yields empty output.
        """
        probability = 1 / (
            1 + F.exp(-(self.slope * _log_likelihood_ratio() + self.intercept))
        )
        return self.models.compare(docs, broadcast_bytes).withColumn(
            "score", probability
        )


def fit_calibration_curve(
    ratios: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression reweighted to match `class_sizes` and return (slope, intercept).

    If the sample lacks a class, the ratios are constant or the fitted slope is not positive, fall
    back to the prior log odds and a slope of 1 (or 0 if a class in `class_sizes` is empty).
    """
    prior_log_odds = float(np.log((class_sizes[1] + 0.5) / (class_sizes[0] + 0.5)))
    holdout_counts = np.bincount(labels, minlength=2)
    if not holdout_counts.all() or not ratios.std():
        return float(class_sizes.all()), prior_log_odds
    weights = (class_sizes / holdout_counts)[labels] * len(labels) / class_sizes.sum()
    features = np.column_stack([ratios / ratios.std(), np.ones(len(ratios))])
    # A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    coefficients, l2_penalty = np.zeros(2), 0.01
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels))
            + l2_penalty * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return (
        (float(coefficients[0] / ratios.std()), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, prior_log_odds)
    )


def _log_likelihood_ratio() -> Column:
    return (F.col("toxic_likelihood") - F.col("ordinary_likelihood")).alias("ratio")


def _count_aggregates(toxic_fraction: Column) -> list[Column]:
    # Sum as decimals so that the result does not depend on aggregation order.
    n_toxic = F.sum(toxic_fraction.cast("decimal(7, 6)")).cast("double")
    return [F.count("*").alias("n"), n_toxic.alias("n_toxic")]


def _share(backoff: Column) -> Column:
    """Interpolate between an n-gram's observed toxic share and `backoff`, weighted by evidence."""
    n = F.col("n")
    observed = (F.col("n_toxic") + _PSEUDO_COUNT * backoff) / (n + _PSEUDO_COUNT)
    observed = F.least(F.greatest(observed, F.lit(1e-6)), F.lit(1 - 1e-6))
    kl_divergence = observed * F.log(observed / backoff) + (1 - observed) * F.log(
        (1 - observed) / (1 - backoff)
    )
    evidence = kl_divergence * n / (1 + n / _MAX_INDEPENDENT)
    return backoff + (observed - backoff) / (1 + F.exp(_CLEAR_EVIDENCE - evidence))


def _join_backoff(
    ngrams: DataFrame, lower_order: DataFrame, join_key: str
) -> DataFrame:
    joined = ngrams.join(
        lower_order.select(join_key, F.col("share").alias("backoff")), join_key
    )
    return joined.withColumn("share", _share(F.col("backoff"))).drop("backoff")


def _split_mass_by_class(mass: Column) -> list[Column]:
    return [mass * F.col("share"), mass * (1 - F.col("share"))]


def _context_masses() -> list[Column]:
    """Build per-class aggregates for the total mass and the backoff mass freed by discounting."""
    names = ["total_toxic", "total_ordinary", "freed_toxic", "freed_ordinary"]
    masses = [*_split_mass_by_class(F.col("n")), *_split_mass_by_class(F.lit(DISCOUNT))]
    return [F.sum(mass).alias(name) for mass, name in zip(masses, names, strict=True)]


def _build_sharded_model(entries: DataFrame, n_entries: int) -> ShardedModel:
    n_shards = 1 + n_entries // _ENTRIES_PER_SHARD
    sharded_entries = entries.select(
        shard_column(F.col("key"), n_shards).alias("address"),
        "key",
        *(F.col(name).cast("float") for name in ("toxic", "ordinary")),
    )
    shards = checkpoint_to_storage(
        map_groups(sharded_entries, "address", _build_shard, _SHARD_SCHEMA)
    )
    return ShardedModel(shards, n_shards, (np.float32, np.float32), _load_shards)


def _list_bigrams(rows: Rows) -> Columns:
    words = Words.folded(rows["text"])
    tokens = Tokens.of(words)
    stems = Tokens.of(
        replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    )
    contexts = tokens.previous(tokens.hashes, END_TOKEN)
    text_indices = parent_indices(tokens.bounds)
    _, first_indices = np.unique(
        extend_ngram_hashes(contexts, tokens.hashes) + text_indices.view(np.uint64),
        True,
    )
    return {
        "context": contexts[first_indices],
        "word": tokens.hashes[first_indices],
        "stem": stems.hashes[first_indices].astype(np.int32),
        "toxic": numbers(rows, "toxic")[text_indices[first_indices]],
    }


def _build_shard(shard: int, entries: Rows) -> Columns:
    keys = numbers(entries, "key")
    order = np.argsort(keys.view(np.uint64))
    masses = np.column_stack([numbers(entries, "toxic"), numbers(entries, "ordinary")])[
        order
    ]
    return {
        "address": [shard],
        "n_bytes": [keys.nbytes + masses.nbytes],
        "key": [keys[order]],
        "masses": [masses.ravel()],
    }


def _load_shards(shards: Rows) -> Probe:
    stored_keys = flatten_array_column(shards, "key").view(np.uint64)
    masses = flatten_array_column(shards, "masses").reshape(-1, 2)

    def probe(keys: np.ndarray) -> np.ndarray:
        values, (found, positions) = np.zeros(
            (len(keys), 2), np.float32
        ), lookup_sorted(stored_keys, keys)
        values[found] = masses[positions]
        return values

    return probe


def _prepare_scoring(
    rows: Rows, total: np.ndarray, floor: np.ndarray
) -> tuple[np.ndarray, Finalizer]:
    tokens = Tokens.of(Words.folded(column(rows, "text")))
    vocabulary, word_ids = np.unique(tokens.hashes, return_inverse=True)
    context_ids = tokens.previous(word_ids, word_ids[-1])
    bigram_keys = vocabulary[context_ids] << 1 ^ tokens.hashes

    def finalize(values: np.ndarray) -> Columns:
        discounted_masses, totals, backoff_masses = (
            values[len(bigram_keys) :].astype(float).reshape(3, -1, 2)
        )
        # An unseen context backs off entirely to the unigram continuation probability.
        totals, backoff_masses = np.where(totals > 0, totals, 1), np.where(
            totals > 0, backoff_masses, 1
        )
        continuation_probs = (discounted_masses + floor) / total
        masses = (
            values[: len(bigram_keys)]
            + backoff_masses[context_ids] * continuation_probs[word_ids]
        )
        log_probs = np.log(masses / totals[context_ids])
        toxic, ordinary = (
            list_sums(class_log_probs, tokens.bounds) / tokens.counts
            for class_log_probs in log_probs.T
        )
        return dict(
            doc_id=rows["doc_id"], toxic_likelihood=toxic, ordinary_likelihood=ordinary
        )

    return (
        np.concatenate([bigram_keys, vocabulary, vocabulary ^ 1, vocabulary ^ 2]),
        finalize,
    )
