import random

import pytest

from fitwright.llm.near_dedup import ChosenPathJoin, find_near_duplicates
from fitwright.operators import lookups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with near-threshold pairs, chained edits, a loose cluster and a shared passage."""
    rng, texts = random.Random(0), []
    for n in range(60):
        texts += [
            original := generate_prose(rng, 150),
            replace_random_words(rng, original, n % 7),
        ]
    for _ in range(15):
        texts.append(replace_random_words(rng, texts[-1], 2))
    base_text = generate_prose(rng, 150)
    shared_passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 40_000)
    texts += [
        replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(200)
    ]
    texts += [f"{shared_passage} {generate_prose(rng, 40)}" for _ in range(100)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 200),
        "One two",
        "one\nTWO",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "join",
    [
        ChosenPathJoin(),
        ChosenPathJoin(shingle_words=4, leaf_docs=16, max_levels=3),
        ChosenPathJoin(threshold=0.6, leaf_docs=40, max_levels=1),
    ],
)
def test_components_match_all_pairs_comparison(spark, corpus, join):
    width = join.shingle_words
    expected = brute_force.components(corpus, width, round(100 * join.threshold))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, corpus), join)
    ) == [
        (
            doc_id,
            len(brute_force.get_shingles(text, width)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in sorted(corpus)
    ]


def test_components_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_SHARES", 4)
    rng = random.Random(1)
    base_text = generate_prose(rng, 100)
    docs = list(
        enumerate(replace_random_words(rng, base_text, n % 4) for n in range(80))
    )
    components_df = find_near_duplicates(
        documents(spark, docs), ChosenPathJoin(leaf_docs=30, max_levels=1)
    )
    assert dict(
        collect_sorted_rows(components_df, "doc_id", "component_id")
    ) == brute_force.components(docs, 5)


def test_threshold_is_inclusive_and_duplicate_rows_share_component(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    text_specs = {1: ("a", 104), 2: ("a", 84), 3: ("b", 104), 4: ("b", 83)}
    rows = [(doc_id, make_numbered_text(*spec)) for doc_id, spec in text_specs.items()]
    components_df = find_near_duplicates(
        documents(spark, [*rows, rows[1], (None, rows[0][1])])
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_tree_count_increases_with_recall_and_depth():
    assert ChosenPathJoin(max_levels=1, recall=0.99).count_trees() == 5
    assert (
        ChosenPathJoin(recall=0.9999).count_trees() > ChosenPathJoin().count_trees() > 7
    )
    assert ChosenPathJoin(threshold=1.0).count_trees() == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1.0)
