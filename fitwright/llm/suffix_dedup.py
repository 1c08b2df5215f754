"""Byte-level substring deduplication across documents using suffix arrays.

One suffix array is built by two-stage sorting (Itoh and Tanaka, 1999) for each block of passages
grouped by `fitwright.llm.passages`. All occurrences of a substring fall in the same block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import (
    lengths_to_offsets,
    encode,
    first_occurrence_indices,
    list_sums,
    concat_ranges,
    run_offsets,
)
from fitwright.llm.passages import HOT_ANCHOR_THRESHOLD, SPANS_TYPE, RepeatSearch, Units
from fitwright.llm.tasks import Columns
from fitwright.llm.words import eight_byte_view, from_bytes, text_bytes

_N_BUCKETS = 256


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int | None = None,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove byte sequences that also occur in an earlier document.

    Returns one row per document: doc_id, n_bytes, spans, kept_bytes and text.

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` bytes that also
    occurs in a document with a smaller id. Matches are found in the original input and never cross
    document boundaries. `spans` are the maximal removed ranges (end-exclusive), and `kept_bytes` is
    the remainder. `text` decodes it, replacing partially removed characters with U+FFFD.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with the
    same id are not deduplicated against each other, so duplicate rows get the same result. Rows
    with a null id are dropped, other columns are ignored, and empty input yields empty output.
    `block_bytes` and `hot_anchor` only affect how the work is partitioned.
    """
    search = RepeatSearch(
        window=min_bytes,
        anchor=max(1, min_bytes // 2 - 1),
        within_document=False,
        units_of=_to_byte_units,
        match=partial(_flag_repeated_windows, min_bytes=min_bytes),
        cut=_remove_bytes,
        hot_anchor=hot_anchor,
    )
    deduped_docs = search.run(
        docs, f"n_bytes bigint, spans {SPANS_TYPE}, kept_bytes binary", block_bytes
    )
    return deduped_docs.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by the first `depth` bytes with zero padding.

    Only S-type suffixes (smaller than their successors) are sorted directly. They go at the end of
    their first byte's bucket. The rest are L-type (larger than their successors), so an ascending
    scan of the buckets reaches the successor first and can append the suffix to its own bucket.
    """
    offsets = run_offsets(data)
    run_values = data[offsets[:-1]]
    is_s_type = np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(offsets)
    )
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[np.argsort(prefixes[s_suffixes])]

    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=_N_BUCKETS))
    s_counts = np.bincount(data[s_suffixes], minlength=_N_BUCKETS)
    order = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        induced = successors[follows_l_type[successors]] - 1
        first_bytes = data[induced]
        bucket_counts = np.bincount(first_bytes, minlength=_N_BUCKETS)
        order[concat_ranges(next_free, bucket_counts)] = induced[
            np.argsort(first_bytes, stable=True)
        ]
        next_free[:] += bucket_counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce(order[scan_start:scan_end])
            scan_start = scan_end
        induce(order[scan_start : bucket_offsets[byte + 1]])
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix length with the previous, up to `depth`."""
    view = eight_byte_view(data, depth)
    lengths = np.zeros(len(order), np.int64)
    matching = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        diff_bits = view[order[matching] + offset] ^ view[order[matching - 1] + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[matching] += trailing_zeros >> 3
        matching = matching[diff_bits == 0]
    return np.minimum(lengths, depth)


def _flag_repeated_windows(
    passages: pa.Array, doc_ids: np.ndarray, n_windows: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag each window whose run of equal windows in the suffix array includes a smaller doc id."""
    unique_passages, codes = encode(passages)
    (data, offsets), first_indices = text_bytes(
        unique_passages
    ), first_occurrence_indices(codes)
    # A suffix whose window crosses into the next passage is not assigned to any document.
    suffix_doc_ids = np.full(len(data), np.iinfo(np.int64).max)
    suffix_doc_ids[concat_ranges(offsets[:-1], n_windows[first_indices])] = np.repeat(
        doc_ids[first_indices], n_windows[first_indices]
    )

    order = suffix_array(data, min_bytes)
    run_starts = np.flatnonzero(lcp_array(data, order, min_bytes) < min_bytes)
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids[order], run_starts)
    suffix_doc_ids[order] = np.repeat(
        min_doc_ids, np.diff(run_starts, append=len(order))
    )
    return suffix_doc_ids[concat_ranges(offsets[codes], n_windows)] < np.repeat(
        doc_ids, n_windows
    )


def _to_byte_units(texts: pa.Array) -> Units:
    data, offsets = text_bytes(texts)
    return Units(data, offsets, data)


def _remove_bytes(units: Units, is_removed: np.ndarray) -> Columns:
    keep_mask = ~is_removed
    deduped_bytes = from_bytes(
        units.data[keep_mask], lengths_to_offsets(list_sums(keep_mask, units.bounds))
    )
    return {
        "n_bytes": np.diff(units.bounds),
        "spans": units.spans(is_removed),
        "kept_bytes": deduped_bytes,
    }
