import math
import random
from collections import Counter

import numpy as np
import pytest

from fitwright.llm.arrays import random_uint64
from fitwright.llm.decontamination import find_leaks, flag_contaminated
from fitwright.llm.simhash import HammingIndex, simhash
from fitwright.sources.small_tables import create_local_df
from tests.llm.brute_force import get_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan, collect_sorted_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def test_simhash_is_bitwise_weighted_majority_of_features():
    features = random_uint64(30)
    weights = np.arange(30) % 4 + 1
    spans = [(0, 1), (3, 12), (5, 9), (20, 30)]

    def has_weighted_majority(start: int, end: int, bit: int) -> bool:
        set_bit_weight = sum(
            weights[n] for n in range(start, end) if int(features[n]) >> bit & 1
        )
        return 2 * set_bit_weight > weights[start:end].sum()

    expected = [
        sum(2**bit for bit in range(64) if has_weighted_majority(*span, bit))
        for span in spans
    ]
    assert simhash(features, weights, *np.transpose(spans)).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 6, 13])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    fingerprints = random_uint64(300)
    groups = np.arange(300) % 3
    flip_masks = [
        sum(2**bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    query_groups = np.arange(3000) // 2 % 3
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        query_groups[:, None] == groups
    )
    actual = HammingIndex.build(fingerprints, groups, radius).neighbours(
        queries, query_groups
    )
    assert is_match.any()
    np.testing.assert_array_equal(actual, is_match.nonzero())


@pytest.mark.parametrize(("width", "slice_bytes"), [(5, 10**6), (3, 10**6), (3, 1000)])
def test_find_leaks_matches_brute_force_at_max_radius(spark, width, slice_bytes):
    rng = random.Random(0)
    shared_prefix = words(rng, 8)
    items = [
        " ".join(shared_prefix * (n % 2) + words(rng, rng.randrange(8, 40)))
        for n in range(10)
    ]
    leaks = [
        replace_random_words(rng, rng.choice(items), n % 5).split()[n % 3 :]
        for n in range(100)
    ]
    tokenized_docs = [
        words(rng, n % 4 * 9) + leak + words(rng, n % 2 * 9)
        for n, leak in enumerate(leaks)
    ]
    item_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(item, width)
    )

    def sum_idf(shingles) -> float:
        return sum(
            math.log1p(len(items) / max(item_frequencies[shingle], 1))
            for shingle in shingles
        )

    def compute_max_similarity(tokens: list[str], item: str) -> float:
        window_size = len(item.split())
        item_shingles = get_shingles(item, width)
        starts = range(width - window_size, len(tokens) - width + 1)
        windows = (tokens[max(start, 0) : start + window_size] for start in starts)
        window_shingles = [get_shingles(" ".join(window), width) for window in windows]
        return max(
            2
            * sum_idf(shingles & item_shingles)
            / (sum_idf(shingles) + sum_idf(item_shingles))
            for shingles in window_shingles
        )

    pairs = [
        (doc_id, item_id, compute_max_similarity(tokens, item))
        for doc_id, tokens in enumerate(tokenized_docs)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, pytest.approx(similarity))
        for doc_id, item_id, similarity in pairs
        if similarity > 0.8 - 1e-9
    ]
    docs_df = documents(spark, enumerate(map(" ".join, tokenized_docs)))
    benchmark_df = benchmark(spark, enumerate(items))
    leaks_df = find_leaks(
        docs_df, benchmark_df, width, radius=64, slice_bytes=slice_bytes
    )
    assert 15 < len(expected) < 60
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity") == expected
    assert find_leaks(docs_df, benchmark_df, width).count() >= 0.9 * len(expected)


def test_detects_leaks_after_reformatting_and_at_end_of_long_text(spark):
    rng = random.Random(1)
    item = (
        "Which river's delta, Élise asked, lies by the two old salt ports of the south?"
    )
    reformatted_item = "WHICH RIVER’S DELTA — ÉLISE asked — lies by\nthe two old salt ports of the south"
    texts = [
        item,
        reformatted_item,
        f"{generate_prose(rng, 300_000)} {item}",
        f"{item} {item}",
    ]
    texts += [item[:40], item[40:], generate_prose(rng, 500), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, [*enumerate(texts), (0, item), (None, item)])
    benchmark_df = benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "ba")]
    )
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        (n, True, 2, 1.0) if n < 4 else (n, False, 0, 0.0)
        for n in [0, *range(len(texts))]
    ]
    leaks_df = find_leaks(docs_df, benchmark_df).filter("item_id = 7 and doc_id > 1")
    assert collect_sorted_rows(leaks_df, "doc_id", "first_word", "n_words") == [
        (2, 300_000, 16),
        (3, 0, 16),
    ]


def test_multiple_benchmark_slices_share_one_scan(spark):
    rng = random.Random(2)
    items = [(n, " ".join(words(rng, 20))) for n in range(12)]
    docs_df = documents(
        spark, [(n, f"{generate_prose(rng, 30)} {item}") for n, item in items]
    )
    n_bytes = sum(len(item.encode()) + 100 for _, item in items)
    leaks_df = find_leaks(
        docs_df, benchmark(spark, items), slice_bytes=n_bytes // 5, slices_per_scan=3
    )
    assert physical_plan(leaks_df).count("MapInArrow") == 2
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (n, n) for n in range(12)
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        documents(spark, [(1, "a b c d")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(flags_df) == [(1, False, 0, 0.0)]
