import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.suffix_dedup import lcp_array, remove_repeated_bytes, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_overlapping_docs
from tests.support import collect_sorted_rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_two_stage_suffix_sort_matches_naive_sort(text, depth):
    data = np.array(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [
        bytes(text[start : start + depth]).ljust(depth, b"\x00") for start in order
    ]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(prefixes, prefixes[1:], strict=False)
        ),
    ]
    assert lcp_array(data, order, depth).tolist() == expected


@pytest.mark.parametrize(
    ("min_bytes", "options"),
    [(50, {}), (50, {"block_bytes": 20_000, "hot_anchor": 3}), (13, {}), (1, {})],
)
def test_remove_repeated_bytes_matches_sequential_scan_in_id_order(
    spark, min_bytes, options
):
    docs = generate_overlapping_docs(random.Random(min_bytes), 150)
    deduped_rows = remove_repeated_bytes(
        documents(spark, docs), min_bytes, **options
    ).collect()
    actual = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.spans)))
        for row in deduped_rows
    }
    assert actual == brute_force.without_repeated_bytes(docs, min_bytes)


def test_ignores_matches_spanning_documents_and_repeats_within_one_document(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef wxyz wxyz"), (4, "-wxyz-wxy")]
    deduped_df = remove_repeated_bytes(documents(spark, rows), min_bytes=4)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *rows[:3],
        (4, "--wxy"),
    ]


def test_handles_split_utf8_characters_duplicate_rows_and_null_ids(spark):
    rows = [(1, "abcé"), (1, "abcé"), (2, "abcè"), (None, "abcé")]
    deduped_df = remove_repeated_bytes(documents(spark, rows), min_bytes=4)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *rows[:2],
        (2, "\ufffd"),
    ]
