import math
import random

import numpy as np
import pytest

from fitwright.llm.toxicity import KneserNeyPair, ToxicityModel, fit_calibration_curve
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

# Made-up words that stand in for insults in these tests.
INSULTS = [
    stem + ending for stem in ("grolk", "snarv", "blegh") for ending in ("", "s", "ish")
]


def generate_text(rng: random.Random, toxic: bool, n_words: int = 150) -> str:
    tokens = words(rng, n_words)
    for position in rng.sample(range(n_words), toxic * n_words // 50):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [(n, generate_text(rng, n % 8 == 0)) for n in range(800)]
    docs += [*enumerate(EDGE_CASE_TEXTS, start=1001), docs[0], (None, "unnamed")]
    label_rows = [(n, int(n % 8 == 0)) for n in range(1005)]
    label_rows += [(0, 0), (None, 1), (1005, None), (1006, 7)]
    return ToxicityModel.fit(
        documents(spark, docs), labels(spark, label_rows), max_rows_per_class=400
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(1)
    docs = [
        (n, generate_text(rng, n % 2 == 0, 100_000 if n < 2 else 50 + n))
        for n in range(200)
    ]
    scores = collect_sorted_rows(model.score(documents(spark, docs)), "doc_id", "score")
    assert [score >= 0.3 for _, score in scores] == [n % 2 == 0 for n in range(200)]


def test_edge_case_scores_match_for_broadcast_and_sharded_models(spark, model):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(20, "You GROLK!")] * 2, (None, "grolk")]
    )
    scores = collect_sorted_rows(model.score(docs), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.3] == list(
        range(len(EDGE_CASE_TEXTS))
    )
    assert [doc_id for doc_id, score in scores if 0.9 < score <= 1] == [20, 20]
    assert (
        collect_sorted_rows(model.score(docs, broadcast_bytes=0), "doc_id", "score")
        == scores
    )


def test_identical_class_corpora_reduce_to_standard_kneser_ney(spark):
    rows = [(text, toxic) for text in ("a b", "c b", "a c") for toxic in (0, 1)]
    pair = KneserNeyPair.fit(create_local_df(spark, rows, "text string, toxic int"))

    def continuation_prob(n_contexts: int) -> float:
        """Return the continuation probability for 7 distinct bigrams over 4 tokens.

        One pseudocount is spread across all 5 outcomes.
        """
        return (max(n_contexts - 0.75, 0) + (4 * 0.75 + 1) / 5) / 8

    def bigram_prob(
        count: int, total: int, n_successors: int, n_contexts: int
    ) -> float:
        return (
            max(count - 0.75, 0) + 0.75 * n_successors * continuation_prob(n_contexts)
        ) / total

    token_probs = [
        bigram_prob(4, 6, 2, 1),
        bigram_prob(2, 4, 2, 2),
        bigram_prob(0, 4, 1, 0),
        continuation_prob(2),
    ]
    expected = pytest.approx(sum(map(math.log, token_probs)) / 4)
    assert collect_sorted_rows(pair.compare(documents(spark, [(1, "a b new")]))) == [
        (1, expected, expected)
    ]


def test_calibration_curve_corrects_for_class_priors():
    rng = np.random.default_rng(0)
    classes = np.arange(20_000) % 2
    slope, intercept = fit_calibration_curve(
        rng.normal(2 * classes, 1), classes, np.array([900, 100])
    )
    assert (slope, intercept) == pytest.approx((2, -2 - math.log(9)), abs=0.15)


@pytest.mark.parametrize(
    ("known", "share"), [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.125)]
)
def test_single_class_or_no_labels_falls_back_to_smoothed_prior(spark, known, share):
    docs = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    scores = ToxicityModel.fit(docs, labels(spark, known)).score(docs)
    assert collect_sorted_rows(scores, "score") == [(pytest.approx(share),)] * 3
