import math
import random
from collections import Counter

import numpy as np
import pytest

from fitwright.llm.arrays import random_uint64
from fitwright.llm.language_model import BloomLanguageModel, LogFrequencyFilter
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, VOCABULARY, documents, generate_prose
from tests.support import collect_sorted_rows


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text in which each word has only three possible successors."""
    word_ids = [rng.randrange(200)]
    while len(word_ids) < n_words:
        word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 200)
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def test_log_frequency_filter_bounds_quantization_error_and_false_positives():
    frequency_filter = LogFrequencyFilter()
    keys = random_uint64(40_000)
    counts = np.append(np.random.default_rng(0).zipf(2, 19_999), 10**15)
    cells = frequency_filter.build(keys[:20_000], counts)
    estimates = frequency_filter.read(
        cells, np.zeros(40_000, int), np.full(40_000, len(cells)), keys
    )
    assert (estimates[:20_000] / counts > 0.74).all() and (
        estimates[:20_000] / counts < 1.5
    ).mean() > 0.97
    assert (estimates[20_000:] > 0).mean() < 0.02 and cells.nbytes < 3 * 20_000


@pytest.mark.parametrize("order", [1, 2, 3])
def test_high_precision_filter_matches_exact_count_scores(spark, order):
    rng = random.Random(order)
    train_docs = list(
        enumerate([*(generate_markov_text(rng, 40) for _ in range(30)), "", "Ba"])
    )
    docs = list(
        enumerate(
            [
                train_docs[0][1],
                generate_markov_text(rng, 60),
                generate_prose(rng, 30),
                None,
                "ba",
            ]
        )
    )
    padded_docs = [
        [brute_force.END_TOKEN, *brute_force.tokenize(text)] for _, text in train_docs
    ]
    counts = Counter(
        tuple(tokens[end - n : end + 1])
        for tokens in padded_docs
        for end in range(1, len(tokens))
        for n in range(min(order, end + 1))
    )
    smoothed_unigram_total = (
        sum(n + 1 for ngram, n in counts.items() if len(ngram) == 1) + 1
    )

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_unigram_total
        prior_weight = 20 * math.sqrt(max(counts[ngram[:-1]], 1))
        return (counts[ngram] + prior_weight * compute_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_weight
        )

    def score(text: str | None) -> float:
        tokens = (brute_force.END_TOKEN, *brute_force.tokenize(text))
        ends = range(2, len(tokens) + 1)
        return sum(
            math.log10(compute_probability(tokens[max(0, n - order) : n])) for n in ends
        )

    high_precision_filter = LogFrequencyFilter(base=1.01, bits_per_entry=400)
    model = BloomLanguageModel.fit(
        documents(spark, train_docs), order, high_precision_filter
    )
    actual = collect_sorted_rows(model.score(documents(spark, docs)), "doc_id", "score")
    assert actual == [(doc_id, pytest.approx(score(text))) for doc_id, text in docs]


def test_broadcast_and_sharded_scores_match_on_edge_case_rows(spark):
    rng = random.Random(0)
    train_docs = list(
        enumerate([*(generate_prose(rng, 80) for _ in range(40)), *EDGE_CASE_TEXTS[:5]])
    )
    docs = list(
        enumerate(
            [
                generate_prose(rng, 200_000),
                generate_prose(rng, 50).upper(),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    model = BloomLanguageModel.fit(
        documents(spark, [*train_docs, train_docs[0], (None, "unnamed")])
    )
    docs_df = documents(spark, [*docs, docs[-1], (None, "unnamed")])
    scores = collect_sorted_rows(model.score(docs_df))
    expected = brute_force.score_with_add_one_smoothing(
        [*train_docs, train_docs[0]], docs
    )
    assert [row[0] for row in scores] == [*range(len(docs)), len(docs) - 1]
    assert all(
        row[1:4] == pytest.approx(expected[row[0]]) and row[4] < 0 for row in scores
    )
    assert collect_sorted_rows(model.score(docs_df, broadcast_bytes=0)) == scores


def test_model_beats_unigram_baseline_on_unseen_text_unless_words_are_shuffled(spark):
    rng = random.Random(1)
    model = BloomLanguageModel.fit(
        documents(spark, [(n, generate_markov_text(rng, 300)) for n in range(200)])
    )
    unseen_words = generate_markov_text(rng, 500).split()
    texts = [
        " ".join(unseen_words),
        " ".join(rng.sample(unseen_words, len(unseen_words))),
    ]
    ordered, shuffled = sorted(
        model.score(documents(spark, enumerate(texts))).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = BloomLanguageModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0.0, 0.0)]
