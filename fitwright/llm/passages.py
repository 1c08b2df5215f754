"""Co-locate identical windows of a corpus so that a task-local index can find duplicates.

A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer), so identical windows
have the same anchor. Consecutive windows that share an anchor form a *passage*. The search has
three stages:

1. Count anchors across the corpus. A passage with a unique anchor contains no duplicates.
2. Shard the remaining passages by anchor and compare their content with a matcher.
3. Send the duplicate windows back to their documents and remove them from the text.

Hashes are used only for partitioning. Matching compares the text itself, so removal is exact.
Each document block shuffles the text of identical passages only once. If an anchor is still a hot
key, its windows are partitioned individually by a hash of their full content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitwright.llm import arrays
from fitwright.llm.arrays import (
    lengths_to_offsets,
    mix64,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from fitwright.llm.blocks import (
    PacketFormat,
    assign_blocks,
    plan_blocks,
    sender_ids,
    shard_of,
)
from fitwright.llm.tasks import (
    Columns,
    Rows,
    column,
    select_id_and_text,
    map_group_pairs,
    map_groups,
    numbers,
)
from fitwright.llm.words import from_bytes

HOT_ANCHOR_THRESHOLD = 20_000
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MAX_WINDOWS = 32
# Sized so that the arrays for one step fit in the CPU cache.
_TILE_UNITS = 2**15
_BATCH_BYTES = 2**18

_ANCHORS = PacketFormat(anchor=np.int32, n=np.int32)
_SHARED_ANCHORS = PacketFormat(anchor=np.uint32, hot=np.bool_)
_PASSAGES = PacketFormat(
    lot=np.int16, doc_id=np.int64, start=np.int32, n=np.int8, text=bytes
)
_REPEATS = PacketFormat(start=np.int32, n=np.int8)


class Units(NamedTuple):
    """Documents split into the units that windows are measured in, delimited by `bounds`.

    Identical units have equal `values`. Unit i is `data[offsets[i]:offsets[i + 1]]`, or byte i of
    `data` if `offsets` is None.
    """

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None = None

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each range of units."""
        if self.offsets is not None:
            starts = self.offsets[starts]
            ends = self.offsets[ends]
        bounds = lengths_to_offsets(ends - starts)
        data = np.empty(bounds[-1], np.uint8)
        for batch in chunk_slices(bounds, _BATCH_BYTES):
            indices = concat_ranges(starts[batch], ends[batch] - starts[batch])
            data[bounds[batch.start] : bounds[batch.stop]] = self.data[indices]
        return from_bytes(data, bounds)

    def spans(self, is_marked: np.ndarray) -> pa.Array:
        """Return each document's maximal runs of marked units, as offsets from its start."""
        edges = np.union1d(run_offsets(is_marked), self.bounds)
        marked = np.flatnonzero(is_marked[edges[:-1]])
        bounds = np.searchsorted(edges[marked], self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(bounds))
        endpoints = [edges[marked] - doc_starts, edges[marked + 1] - doc_starts]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


class Passages(NamedTuple):
    """Runs of consecutive windows, each with a starting unit offset, window count and anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> "Passages":
        """Select passages by index array or boolean mask."""
        return Passages(*(values[selector] for values in self))

    @classmethod
    def joined(cls, parts: list["Passages"]) -> "Passages":
        """Concatenate the passages of all parts in order."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


@dataclass(frozen=True)
class RepeatSearch:
    """A distributed search for units covered by a duplicate window of `window` units.

    A window is a duplicate if it also occurs in a document with a smaller id or, with
    `within_document`, earlier in the same document. `anchor` is the length of the hashed n-grams.

    `match` takes the texts, document ids and window counts of passages in corpus order, and returns
    whether each window is a duplicate within those passages. `cut` takes the units and a mask of
    those to remove, and returns the output columns.
    """

    window: int
    anchor: int
    within_document: bool
    units_of: Callable[[pa.Array], Units]
    match: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    cut: Callable[[Units, np.ndarray], Columns]
    hot_anchor: int = HOT_ANCHOR_THRESHOLD

    def run(
        self, docs: DataFrame, schema: str, block_bytes: int | None = None
    ) -> DataFrame:
        """Return one row per document: doc_id and the `cut` columns declared in `schema`."""
        if self.window < 1:
            raise ValueError("a window needs at least one unit")
        texts = select_id_and_text(docs)
        n_blocks, _ = plan_blocks(texts, block_bytes)
        # All three stages use the same grouping, so Spark shuffles the documents only once.
        blocks = assign_blocks(texts, n_blocks)
        anchors = map_groups(
            blocks,
            "address",
            lambda block, rows: self._send_anchors(block, rows, n_blocks),
            _ANCHORS.schema,
        )
        shared_anchors = map_groups(
            anchors, "address", self._count_anchors, _SHARED_ANCHORS.schema
        )
        passages = map_group_pairs(
            blocks,
            shared_anchors,
            "address",
            lambda block, rows, packets: self._send_passages(
                block, rows, packets, n_blocks
            ),
            _PASSAGES.schema,
        )
        repeats = map_groups(passages, "address", self._match_passages, _REPEATS.schema)
        return map_group_pairs(
            blocks, repeats, "address", self._cut, f"doc_id bigint, {schema}"
        )

    def _open(self, rows: Rows) -> tuple[np.ndarray, Units]:
        """Return a block's document ids and units, sorted so every stage sees the same order."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return numbers(rows, "doc_id"), self.units_of(column(rows, "text"))

    def _passages(self, units: Units) -> Passages:
        tail_lengths = np.minimum(np.diff(units.bounds), self.window - 1)
        is_valid_start = np.ones(len(units.values), bool)
        is_valid_start[concat_ranges(units.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        parts = []
        for offset in range(0, max(len(is_valid_start), 1), _TILE_UNITS):
            values = units.values[offset : offset + _TILE_UNITS + self.window - 1]
            ngram_hashes = arrays.rolling_hash(values.astype(np.uint64), self.anchor)
            minimizers = arrays.rolling_min(ngram_hashes, self.window - self.anchor + 1)
            runs = run_offsets(
                minimizers, is_valid_start[offset : offset + len(minimizers)]
            )
            part = Passages(offset + runs[:-1], np.diff(runs), minimizers[runs[:-1]])
            parts.append(part.take(is_valid_start[part.starts]))
        # Single-unit windows leave no gap between documents, so a run could cross a boundary.
        return _split_passages(
            Passages.joined(parts), _MAX_WINDOWS if self.window > 1 else 1
        )

    def _send_anchors(self, block: int, rows: Rows, n_shards: int) -> Columns:
        _, units = self._open(rows)
        starts, n_windows, anchors = self._passages(units)
        if self.within_document:
            # Count every occurrence: a passage that repeats its own windows repeats its anchor.
            n_ngrams = n_windows + self.window - self.anchor
            ngram_hashes = arrays.rolling_hash(
                units.values.astype(np.uint64), self.anchor
            )
            ngram_hashes = ngram_hashes[concat_ranges(starts, n_ngrams)]
            anchors = ngram_hashes[ngram_hashes == np.repeat(anchors, n_ngrams)]
        else:
            doc_indices = arrays.parent_indices(
                np.searchsorted(starts, units.bounds)
            ).view(np.uint64)
            anchors = anchors[
                np.unique(mix64(anchors) + doc_indices, return_index=True)[1]
            ]
        keys, counts = np.unique(_short_keys(anchors, n_shards), return_counts=True)
        return _ANCHORS.pack(block, keys >> 32, anchor=keys.astype(np.int32), n=counts)

    def _count_anchors(self, shard: int, packets: Rows) -> Columns:
        anchors = _ANCHORS.unpack(packets, "anchor")
        _, codes = arrays.encode(anchors)
        totals = np.bincount(codes, _ANCHORS.unpack(packets, "n"))[codes]
        is_shared = totals > 1
        blocks = sender_ids(packets)
        is_hot = totals > self.hot_anchor
        return _SHARED_ANCHORS.pack(
            shard, blocks[is_shared], anchor=anchors[is_shared], hot=is_hot[is_shared]
        )

    def _send_passages(
        self, block: int, rows: Rows, packets: Rows, n_shards: int
    ) -> Columns:
        doc_ids, units = self._open(rows)
        passages, packets = self._passages(units), packets.sort_by("sender")
        shards = sender_ids(packets).astype(np.int64)
        shared_keys = shards << 32 | _SHARED_ANCHORS.unpack(packets, "anchor")
        matched, positions = arrays.lookup_sorted(
            shared_keys, _short_keys(passages.anchors, n_shards)
        )
        passages, is_hot = (
            passages.take(matched),
            _SHARED_ANCHORS.unpack(packets, "hot")[positions],
        )

        def read_passages(
            passages: Passages,
        ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
            ids = doc_ids[np.searchsorted(units.bounds, passages.starts, "right") - 1]
            ends = passages.starts + passages.n_windows + self.window - 1
            texts = units.excerpts(passages.starts, ends)
            return ids, texts, self._is_copy(texts, ids)

        ids, texts, is_duplicate = read_passages(passages)
        if (is_hot := is_hot & ~is_duplicate).any():
            hot_windows = self._single_windows(passages.take(is_hot), units)
            passages = Passages.joined([passages.take(~is_hot), hot_windows])
            order = np.argsort(passages.starts)
            was_duplicate = np.pad(is_duplicate[~is_hot], (0, len(hot_windows.starts)))[
                order
            ]
            ids, texts, is_duplicate = read_passages(passages := passages.take(order))
            is_duplicate |= was_duplicate
        # Known duplicates need no matching, so they can go to any shard without their text.
        keys = np.where(
            is_duplicate, block << 32, _short_keys(passages.anchors, n_shards)
        )
        return _PASSAGES.pack(
            block,
            keys >> 32,
            lot=keys.astype(np.int16),
            doc_id=ids,
            start=passages.starts,
            n=passages.n_windows,
            text=pc.if_else(is_duplicate, None, texts),
        )

    def _single_windows(self, passages: Passages, units: Units) -> Passages:
        starts = concat_ranges(passages.starts, passages.n_windows)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.window):
            hashes = hashes * arrays.GOLDEN_GAMMA + units.values[starts + offset]
        return Passages(starts, np.ones_like(starts), hashes)

    def _is_copy(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Flag exact duplicates of earlier passages. The input must be in corpus order."""
        _, codes = arrays.encode(texts)
        rank = np.arange(len(codes)) if self.within_document else doc_ids
        return rank > rank[arrays.first_occurrence_indices(codes)[codes]]

    def _match_passages(self, shard: int, packets: Rows) -> Columns:
        names = ("lot", "doc_id", "start", "text")
        buckets, doc_ids, starts, texts = (
            _PASSAGES.unpack(packets, name) for name in names
        )
        n_windows = _PASSAGES.unpack(packets, "n").astype(np.int64)
        is_duplicate = texts.is_null().to_numpy(zero_copy_only=False)
        order = np.flatnonzero(~is_duplicate)
        order = order[np.lexsort((starts[order], doc_ids[order]))]
        is_duplicate[order] = self._is_copy(texts.take(order), doc_ids[order])
        order = order[~is_duplicate[order]]

        window_bounds = lengths_to_offsets(n_windows)
        is_duplicate_window = np.repeat(is_duplicate, n_windows)
        bucket_order = np.argsort(buckets[order], stable=True)
        bucket_bounds = run_offsets(buckets[order[bucket_order]])
        byte_bounds = lengths_to_offsets(
            pc.binary_length(texts).take(order[bucket_order]).to_numpy()
        )
        for batch in chunk_slices(byte_bounds[bucket_bounds], _BATCH_BYTES):
            indices = order[
                np.sort(
                    bucket_order[bucket_bounds[batch.start] : bucket_bounds[batch.stop]]
                )
            ]
            matches = self.match(
                texts.take(indices), doc_ids[indices], n_windows[indices]
            )
            is_duplicate_window[
                concat_ranges(window_bounds[indices], n_windows[indices])
            ] = matches

        window_to_passage = np.repeat(np.arange(len(starts), dtype=np.int32), n_windows)
        runs = run_offsets(window_to_passage, is_duplicate_window)
        run_starts = runs[:-1][is_duplicate_window[runs[:-1]]]
        lengths = np.diff(runs)[is_duplicate_window[runs[:-1]]]
        indices = window_to_passage[run_starts]
        positions = starts[indices] + run_starts - window_bounds[indices]
        return _REPEATS.pack(
            shard, sender_ids(packets)[indices], start=positions, n=lengths
        )

    def _cut(self, _: int, rows: Rows, repeats: Rows) -> Columns:
        doc_ids, units = self._open(rows)
        starts = _REPEATS.unpack(repeats, "start").astype(np.int64)
        deltas = np.zeros(len(units.values) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + _REPEATS.unpack(repeats, "n") + self.window - 1] -= 1
        return {
            "doc_id": doc_ids,
            **self.cut(units, np.cumsum(deltas[:-1], dtype=np.int32) > 0),
        }


def _split_passages(passages: Passages, max_windows: int) -> Passages:
    """Split passages so that each has at most `max_windows` windows."""
    n_parts = -(-passages.n_windows // max_windows)
    starts, n_windows, anchors = (np.repeat(values, n_parts) for values in passages)
    offsets = concat_ranges(0, n_parts) * max_windows
    return Passages(
        starts + offsets, np.minimum(n_windows - offsets, max_windows), anchors
    )


def _short_keys(anchors: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each anchor's shard id and 32 hash bits into a key. Collisions only add minor work."""
    keys = mix64(anchors)
    return shard_of(keys, n_shards).astype(np.int64) << 32 | keys.astype(np.uint32)
