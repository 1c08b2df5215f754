"""Task-level MinHash sketching of shingle sets, and exact Jaccard comparison in small groups."""

from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from fitwright.llm import arrays
from fitwright.llm.arrays import (
    list_sums,
    mix64,
    parent_indices,
    random_uint64,
    concat_ranges,
    run_offsets,
)
from fitwright.llm.tasks import Columns, Rows, column, numbers
from fitwright.llm.words import ASCII_LOWER, Words, from_bytes, text_bytes

N_TOKENS = 128
SKETCH_SCHEMA = """doc_id bigint, n_bytes bigint, n_shingles bigint, digest binary, tokens array<int>,
    token_bytes binary"""
_MATRIX_CELLS = 2**20


def sketch(rows: Rows, width: int, seed: int) -> Columns:
    """Compute the size, 128-bit digest and MinHash tokens of each text's shingle set.

    The result follows `SKETCH_SCHEMA`. `token_bytes` stores one byte per token, which is enough to
    estimate similarity.
    """
    words = Words.split(column(rows, "text"), ASCII_LOWER)
    shingles, offsets = words.shingles(width)
    _, codes = arrays.encode(shingles + parent_indices(offsets).view(np.uint64))
    first_indices = arrays.first_occurrence_indices(codes)
    shingles = shingles[first_indices]
    offsets = np.searchsorted(first_indices, offsets)
    digests = np.column_stack(
        [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
    )

    tokens = np.zeros((len(rows), N_TOKENS), np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    hashes32 = shingles.astype(np.uint32)
    for i, multiplier in enumerate(random_uint64(N_TOKENS, seed).astype(np.uint32) | 1):
        tokens[non_empty_rows, i] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[non_empty_rows]
        )
    row_offsets = np.arange(len(rows) + 1, dtype=np.int32)
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(words.byte_bounds),
        "n_shingles": np.diff(offsets),
        "digest": from_bytes(digests.ravel().view(np.uint8), 16 * row_offsets),
        "tokens": pa.ListArray.from_arrays(
            N_TOKENS * row_offsets, tokens.ravel().view(np.int32)
        ),
        "token_bytes": from_bytes(
            tokens.ravel().astype(np.uint8), N_TOKENS * row_offsets
        ),
    }


def min_matching_tokens(threshold: float, miss_rate: float) -> int:
    """Return the token match cutoff that misses at most `miss_rate` of pairs at the threshold."""
    counts = range(N_TOKENS)
    pmf = (
        comb(N_TOKENS, n) * threshold**n * (1 - threshold) ** (N_TOKENS - n)
        for n in counts
    )
    return sum(tail <= miss_rate for tail in accumulate(pmf))


def screen_groups(rows: Rows, groups: np.ndarray, min_shared: int) -> Columns:
    """Split groups into connected components, returned as sorted `ids` without singletons.

    Two documents are connected if at least `min_shared` of their tokens match.
    """
    tokens = text_bytes(column(rows, "token_bytes"))[0].reshape(-1, N_TOKENS)
    doc_ids = numbers(rows, "doc_id")
    roots = np.empty(len(rows), np.int64)
    for start, end in pairwise(groups):
        group_tokens, chunk_size = tokens[start:end], max(
            1, _MATRIX_CELLS // tokens[start:end].size
        )
        chunks = (
            group_tokens[i : i + chunk_size, None]
            for i in range(0, len(group_tokens), chunk_size)
        )
        n_shared = np.concatenate(
            [(chunk == group_tokens).sum(axis=2, dtype=np.uint8) for chunk in chunks]
        )
        roots[start:end] = start + _roots(n_shared >= min_shared)
    order = np.lexsort((doc_ids, roots))
    order = order[np.bincount(roots)[roots[order]] > 1]
    offsets = run_offsets(roots[order]).astype(np.int32)
    return {"ids": pa.ListArray.from_arrays(offsets, doc_ids[order])}


def link_groups(
    rows: Rows, groups: np.ndarray, width: int, threshold: Fraction
) -> Columns:
    """Cluster each group by exact Jaccard similarity and link texts to their component's minimum id.

    A group therefore yields fewer links than it has texts, regardless of how many pairs are similar.
    """
    shingles, offsets = Words.split(column(rows, "text"), ASCII_LOWER).shingles(width)
    text_indices = parent_indices(offsets)
    _, codes = arrays.encode(
        shingles + parent_indices(groups)[text_indices].view(np.uint64)
    )
    packed_pairs = np.sort(codes.astype(np.int64) << 32 | text_indices)
    codes, text_indices = np.divmod(packed_pairs[run_offsets(packed_pairs)[:-1]], 2**32)
    set_sizes = np.bincount(text_indices, minlength=len(rows))
    posting_offsets = run_offsets(codes)

    # Merge shingles with identical posting lists into one, weighted by the number merged.
    shared_shingles = np.flatnonzero(np.diff(posting_offsets) > 1)
    postings = list_sums(random_uint64(len(rows))[text_indices], posting_offsets)[
        shared_shingles
    ]
    _, posting_codes = arrays.encode(postings)
    shared_shingles = shared_shingles[arrays.first_occurrence_indices(posting_codes)]
    weights = np.bincount(posting_codes)
    doc_freqs = posting_offsets[shared_shingles + 1] - posting_offsets[shared_shingles]
    shared_offsets = np.searchsorted(
        text_indices[posting_offsets[shared_shingles]], groups
    )

    roots = np.arange(len(rows))
    for group in np.flatnonzero(np.diff(shared_offsets)):
        start, end = groups[group : group + 2]
        group_slice = slice(*shared_offsets[group : group + 2])
        postings = (
            text_indices[
                concat_ranges(
                    posting_offsets[shared_shingles[group_slice]],
                    doc_freqs[group_slice],
                )
            ]
            - start
        )
        intersection = _intersection_sizes(
            postings, doc_freqs[group_slice], weights[group_slice], end - start
        )
        union = set_sizes[start:end, None] + set_sizes[start:end] - intersection
        is_linked = (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        roots[start:end] = start + _roots(is_linked)
    doc_ids = numbers(rows, "doc_id")
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    linked_rows = np.flatnonzero(min_ids[roots] < doc_ids)
    return {"doc_id": doc_ids[linked_rows], "linked_id": min_ids[roots[linked_rows]]}


def _intersection_sizes(
    postings: np.ndarray, doc_freqs: np.ndarray, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the pairwise intersection size matrix from the posting lists of weighted shingles."""
    intersection = np.zeros((n_texts, n_texts))
    offsets = arrays.lengths_to_offsets(doc_freqs)
    chunk_size = max(1, _MATRIX_CELLS // n_texts)
    for start in range(0, len(weights), chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk_offsets) - 1, n_texts))
        incidence[
            parent_indices(chunk_offsets),
            postings[chunk_offsets[0] : chunk_offsets[-1]],
        ] = 1
        intersection += (incidence.T * weights[start : start + chunk_size]) @ incidence
    return intersection.astype(np.int64)


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        min_roots = np.minimum(min_roots, roots)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
