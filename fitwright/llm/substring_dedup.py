"""Word-level substring deduplication using relative Lempel-Ziv parsing.

`fitwright.llm.passages` groups passages that may share a long factor into one reference block.
Each block is indexed, and each passage is factorized greedily against the preceding text in that
block (Kuruppu, Puglisi and Zobel, 2010). No other block can contain a long factor of the passage,
so this is equivalent to factorizing every document against every block, without the quadratic cost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fitwright.llm.arrays import lengths_to_offsets, encode, list_sums, concat_ranges
from fitwright.llm.passages import HOT_ANCHOR_THRESHOLD, SPANS_TYPE, RepeatSearch, Units
from fitwright.llm.tasks import Columns
from fitwright.llm.words import Words, from_bytes, text_bytes


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    block_bytes: int | None = None,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove duplicate word sequences from documents.

    Returns one row per document: doc_id, n_words, n_removed, spans and text.

    A word is removed if it is part of a sequence of `min_words` words that also starts earlier,
    either in a document with a smaller id or in the same document. Words are compared without
    normalization, and matches are found in the original input. `spans` are the maximal removed
    ranges as end-exclusive word offsets, and `text` is the remaining words joined by single spaces.

    Null texts are treated as empty, and no words are removed from texts shorter than `min_words`.
    Rows with the same id are ordered by text, so a duplicate row counts as a later occurrence. Rows
    with a null id are dropped, other columns are ignored, and empty input yields empty output.
    `block_bytes` and `hot_anchor` only affect how the work is partitioned.
    """
    search = RepeatSearch(
        window=min_words,
        anchor=max(1, min_words // 3),
        within_document=True,
        units_of=_to_word_units,
        match=partial(_flag_repeated_windows, min_words=min_words),
        cut=_remove_words,
        hot_anchor=hot_anchor,
    )
    schema = f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return search.run(docs, schema, block_bytes)


class ReferenceBlock:
    """Word code sequences in corpus order, indexed for longest previous factor queries.

    Each sequence ends with a unique sentinel, so sequence i occupies `starts[i]:ends[i]` and no match
    extends past its end. In suffix order, a suffix's longest previous match is the nearest
    neighbour on either side that starts earlier (Kärkkäinen, Kempa and Puglisi, 2013).
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        sequence_ids = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        self.starts = offsets[:-1] + sequence_ids
        self.ends = offsets[1:] + sequence_ids
        terminated = np.insert(codes, offsets[1:], codes.max() + 1 + sequence_ids)
        depth = int(lengths.max()) + 1
        padded = np.pad(terminated, (0, depth)).astype(
            np.min_scalar_type(terminated.max())
        )
        self._suffixes = sliding_window_view(padded, depth)

        sort_keys = np.ndarray(
            len(terminated), f"S{depth * padded.itemsize}", padded, 0, padded.strides
        )
        order = concat_ranges(self.starts, lengths)
        order = order[np.argsort(sort_keys[order])]
        # If no neighbour starts earlier, fall back to a sentinel, which never matches a word.
        self._sources = np.empty((2, len(terminated)), np.int64)
        for sources, positions in zip(self._sources, (order, order[::-1]), strict=True):
            sources[positions] = np.append(positions, self.ends[0])[
                _previous_smaller(positions)
            ]

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest previous factor at each position."""
        is_mismatch = (
            self._suffixes[self._sources[:, positions]] != self._suffixes[positions]
        )
        return is_mismatch.argmax(axis=2).max(axis=0)

    def factor(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all sequences into factor starts and lengths. Unseen words have length 0."""
        cursors = self.starts
        ends = self.ends
        starts = []
        lengths = []
        while len(cursors):
            starts.append(cursors)
            lengths.append(self.longest_matches(cursors))
            cursors = cursors + np.maximum(lengths[-1], 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        starts = np.concatenate(starts)
        lengths = np.concatenate(lengths)
        order = np.argsort(starts)
        return starts[order], lengths[order]

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return the start positions of `width`-word windows that have an earlier occurrence.

        Most lie inside a long factor. The rest cross exactly one boundary, because a greedy factor
        that starts inside such a window reaches its end. Those few candidates are checked directly.
        """
        starts, lengths = self.factor()
        contained = concat_ranges(starts, np.maximum(lengths - width + 1, 0))
        boundaries = starts[1:]
        min_starts = np.maximum(starts[:-1], boundaries - width + 1)
        max_starts = np.minimum(boundaries - 1, boundaries + lengths[1:] - width)
        is_adjacent = starts[:-1] + lengths[:-1] == boundaries
        candidates = concat_ranges(
            min_starts, np.maximum(max_starts - min_starts + 1, 0) * is_adjacent
        )
        return np.concatenate(
            [contained, candidates[self.longest_matches(candidates) >= width]]
        )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value, or -1, by pointer jumping."""
    nearest = np.arange(len(values)) - 1
    padded = np.append(values, -1)
    unresolved = np.arange(len(values))
    while len(
        unresolved := unresolved[padded[nearest[unresolved]] > values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest


def _flag_repeated_windows(
    passages: pa.Array, _: np.ndarray, n_windows: np.ndarray, min_words: int
) -> np.ndarray:
    data, _ = text_bytes(passages)
    _, codes = encode(
        from_bytes(data, np.append(0, np.flatnonzero(data == ord(" ")) + 1))
    )
    block = ReferenceBlock(codes, lengths_to_offsets(n_windows + min_words - 1))
    is_repeated = np.zeros(block.ends[-1], bool)
    is_repeated[block.repeated_windows(min_words)] = True
    return is_repeated[concat_ranges(block.starts, n_windows)]


def _to_word_units(texts: pa.Array) -> Units:
    words = Words.split(texts)
    return Units(words.hashes(), words.bounds, *words.single_spaced())


def _remove_words(units: Units, is_removed: np.ndarray) -> Columns:
    byte_lengths = np.diff(units.offsets)
    deduped_offsets = lengths_to_offsets(
        list_sums(byte_lengths * ~is_removed, units.bounds)
    )
    deduped_bytes = from_bytes(
        units.data[np.repeat(~is_removed, byte_lengths)], deduped_offsets
    )
    return {
        "n_words": np.diff(units.bounds),
        "n_removed": list_sums(is_removed, units.bounds),
        "spans": units.spans(is_removed),
        "text": pc.ascii_rtrim(deduped_bytes.view(pa.large_string()), " "),
    }
