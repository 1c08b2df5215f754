import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_overlapping_docs
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(
    st.lists(st.sampled_from([0, 1, 300]), min_size=1, max_size=25), min_size=1
)


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 6))
def test_factorization_is_greedy_and_finds_repeated_windows_across_factor_boundaries(
    sequences, width
):
    block = ReferenceBlock(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    suffixes = {
        int(start) + n: sequence[n:]
        for start, sequence in zip(block.starts, sequences, strict=True)
        for n in range(len(sequence))
    }

    def get_longest_match_length(position: int) -> int:
        earlier_suffixes = (
            suffix for start, suffix in suffixes.items() if start < position
        )
        return max(
            (
                len(commonprefix([suffixes[position], other]))
                for other in earlier_suffixes
            ),
            default=0,
        )

    factors = []
    for cursor, end in zip(block.starts, block.ends, strict=True):
        while cursor < end:
            factors.append((cursor, get_longest_match_length(cursor)))
            cursor += max(factors[-1][1], 1)
    assert list(zip(*block.factor(), strict=True)) == factors
    assert sorted(block.repeated_windows(width)) == [
        p for p in suffixes if get_longest_match_length(p) >= width
    ]


@pytest.mark.parametrize(
    ("min_words", "options"),
    [(20, {}), (20, {"block_bytes": 20_000, "hot_anchor": 3}), (3, {}), (1, {})],
)
def test_remove_repeated_words_matches_sequential_scan(spark, min_words, options):
    docs = generate_overlapping_docs(random.Random(min_words), 150)
    docs += [(n, " ".join(f"{n}-{k % n}" for k in range(n + 20))) for n in range(1, 25)]
    deduped_rows = remove_repeated_words(
        documents(spark, docs), min_words, **options
    ).collect()
    actual = {
        row.doc_id: (row.text, list(map(tuple, row.spans))) for row in deduped_rows
    }
    assert actual == brute_force.without_repeated_words(docs, min_words)
    assert all(
        row.n_words - row.n_removed == len(brute_force.split_words(row.text))
        for row in deduped_rows
    )


def test_matching_is_case_sensitive_and_treats_duplicate_row_as_later_occurrence(spark):
    rows = [(1, "a b\nc"), (1, "a b\nc"), (2, "A b c"), (None, "a b c")]
    deduped_df = remove_repeated_words(documents(spark, rows), min_words=3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, ""),
        (1, "a b c"),
        (2, "A b c"),
    ]
