import random

import numpy as np
import pytest

from fitwright.llm.quality import LabelModel, QualityClassifier
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import collect_sorted_rows

# Synthetic corruptions used to generate low-quality text for these tests.
CORRUPTIONS = [
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: "### ".join(tokens),
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:6] for _ in range(20)),
]


def generate_mixed_quality_texts(
    rng: random.Random, n_docs: int
) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fifth text is corrupted."""
    sizes = (rng.choice([2, 9, 40, 150, 600]) for _ in range(n_docs))
    return [
        (
            n,
            (
                generate_prose(rng, size)
                if n % 5
                else rng.choice(CORRUPTIONS)(words(rng, 20 + size))
            ),
        )
        for n, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (1000, None),
        (None, "unnamed"),
    ]
    return QualityClassifier.fit(
        documents(
            spark, generate_mixed_quality_texts(random.Random(0), 400) + edge_case_rows
        )
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    schema = "a int, b int, c int, d int, e int, truth int"
    votes_df = create_local_df(spark, np.hstack([votes, true_labels]).tolist(), schema)
    model = LabelModel.fit(votes_df.drop("truth"))
    assert [model.prior, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    n_correct = votes_df.filter(
        (model.posterior() > 0.5) == (votes_df["truth"] > 0)
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)).sum() + 500


def test_rejects_unseen_corrupted_text_and_keeps_prose_of_any_length(spark, classifier):
    scores_df = classifier.score(
        documents(spark, generate_mixed_quality_texts(random.Random(1), 300))
    )
    assert collect_sorted_rows(scores_df, "doc_id", "kept") == [
        (n, n % 5 > 0) for n in range(300)
    ]


def test_scores_use_full_text_and_are_defined_for_edge_case_rows(spark, classifier):
    rng = random.Random(2)
    corrupted_tail_text = (
        f"{generate_prose(rng, 20_000)} {CORRUPTIONS[1](words(rng, 200_000))}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, corrupted_tail_text),
        *[(21, generate_prose(rng, 5000))] * 2,
        (None, "a"),
    ]
    scores = collect_sorted_rows(classifier.score(documents(spark, rows)))
    assert scores[:3] == [(n, 0.0, False) for n in range(3)]
    assert [row[::2] for row in scores[-3:]] == [(20, False), (21, True), (21, True)]
    assert len(scores) == len(rows) - 1 and all(0 <= row[1] <= 1 for row in scores)


def test_keeps_entire_clean_corpus_and_supports_custom_labeling_functions(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, 60) if n % 4 else "12 ab3 " + generate_prose(rng, 5))
        for n in range(200)
    ]
    clean_df = documents(spark, [row for row in rows if row[0] % 4])
    assert QualityClassifier.fit(clean_df).score(clean_df).filter("not kept").isEmpty()
    docs_df = documents(spark, rows)
    labeling_functions = {"a": "if(plain < 1, -1, 1)", "b": "n_words - 30"}
    strict_classifier = QualityClassifier.fit(
        docs_df, labeling_functions, max_training_docs=100
    )
    assert collect_sorted_rows(strict_classifier.score(docs_df), "doc_id", "kept") == [
        (n, n % 4 > 0) for n in range(200)
    ]
