"""Benchmark contamination detection that tolerates small edits.

Each item-length sliding window is fingerprinted with SimHash (Charikar, 2002). Multi-index hashing
retrieves all candidate items within a Hamming radius (Norouzi, Punjani and Fleet, 2012), and the
candidates are verified by weighted Dice similarity over the full shingle sets (shared weight
divided by mean weight). Matching ignores case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    mix64,
    parent_indices,
    chunk_slices,
    concat_ranges,
    rolling_hash,
    run_offsets,
)
from fitwright.llm.simhash import HammingIndex, simhash
from fitwright.llm.tasks import (
    Columns,
    Rows,
    column,
    select_id_and_text,
    map_texts,
    numbers,
    checkpoint_to_storage,
)
from fitwright.llm.words import Words, extend_ngram_hashes

# Per-item index overhead, expressed as an equivalent number of text bytes.
_ITEM_BYTES = 100
_WINDOW_BATCH_SIZE = 2**13
_SHINGLE_BATCH_SIZE = 2**18


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 13,
    slice_bytes: int = 4 * 2**20,
    slices_per_scan: int = 4,
) -> DataFrame:
    """Return the best matching window for each (document, benchmark item) pair.

    Output columns: doc_id, item_id, first_word, n_words and similarity.

    A window matches if its fingerprint is within Hamming distance `radius` of the item's and their
    similarity is at least `threshold`. Shingles are IDF-weighted across items so that common
    phrases are not reported as leaks. Windows with too few benchmark shingles to reach the
    threshold are pruned before hashing, with no loss of recall. Ties go to the earliest window.
    The defaults tolerate about one changed word in thirty; shorter shingles tolerate more.

    `benchmark` (item_id, text) is indexed and broadcast in slices of about `slice_bytes`. Each scan
    of the documents searches `slices_per_scan` slices. Documents are never shuffled.

    Null texts are treated as empty. Items shorter than `shingle_words` words have no shingles and
    are ignored. Items are deduplicated, and a null item_id is passed through. Duplicate documents
    produce identical rows, and documents with a null id are dropped. Extra columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or min(shingle_words, slice_bytes, slices_per_scan) < 1:
        raise ValueError("expected a threshold in (0, 1] and sizes of at least 1")
    items = benchmark.select("item_id", F.col("text").cast("string")).filter(
        "text is not null"
    )
    items = checkpoint_to_storage(items.distinct())
    n_items, n_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ITEM_BYTES)
    ).first()
    n_slices = 1 + (n_bytes or 0) // slice_bytes
    items = items.withColumn(
        "slice", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices))
    )
    extract_shingles = partial(_list_shingles, width=shingle_words)
    shingles = map_texts(items, extract_shingles, "slice bigint, shingle bigint")
    shingles = shingles.groupBy("shingle").agg(
        F.log1p(n_items / F.count("*")).alias("weight"),
        F.collect_set("slice").alias("slices"),
    )
    shingles = checkpoint_to_storage(shingles)
    indexes = []
    for slice_id in range(n_slices):
        index = BenchmarkIndex.build(
            items.filter(F.col("slice") == slice_id).toArrow(),
            shingles.filter(F.array_contains("slices", slice_id))
            .drop("slices")
            .toArrow(),
            unseen_weight=float(np.log1p(n_items)),
            width=shingle_words,
            radius=radius,
        )
        indexes.append(docs.sparkSession.sparkContext.broadcast(vars(index)))

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {id_type}, first_word bigint, n_words int, similarity double"
    index_batches = (
        indexes[i : i + slices_per_scan] for i in range(0, n_slices, slices_per_scan)
    )
    search_fns = (
        partial(_search_indexes, batch, shingle_words, threshold)
        for batch in index_batches
    )
    return reduce(
        DataFrame.union,
        (map_texts(select_id_and_text(docs), fn, schema) for fn in search_fns),
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns one row per document with doc_id, contaminated, n_items and the maximum similarity
    (0 if nothing matches). See `find_leaks` for the options and for null and duplicate handling.
    """
    summary = find_leaks(docs, benchmark, **options).groupBy("doc_id")
    summary = summary.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    flagged = (
        select_id_and_text(docs)
        .select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0)
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "similarity")


class ShingledTexts:
    """A batch of texts as normalized words, with the hash of the shingle starting at each word."""

    def __init__(self, texts: pa.Array, width: int):
        words = Words.folded(texts)
        self.bounds, self._width = words.bounds, width
        self._hashes = words.hashes()
        self._lengths = words.ends - words.starts
        self.shingles = mix64(rolling_hash(self._hashes, width))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each word range. Short words are common, so they weigh less."""
        return simhash(self._hashes, np.minimum(self._lengths, 5), starts, ends)

    def shingle_sets(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each word range, and each shingle's range index."""
        counts = np.maximum(ends - starts - self._width + 1, 0)
        shingles = self.shingles[concat_ranges(starts, counts)]
        range_idx = parent_indices(lengths_to_offsets(counts))
        first_idx = np.sort(
            np.unique(_shingle_owner_keys(shingles, range_idx), return_index=True)[1]
        )
        return shingles[first_idx], range_idx[first_idx]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index over one benchmark slice, stored as plain arrays so it can be broadcast."""

    width: int
    item_ids: pa.Array
    item_weights: np.ndarray
    sizes: np.ndarray
    least_weights: np.ndarray
    shingles: np.ndarray
    shingle_weights: np.ndarray
    unseen_weight: float
    memberships: np.ndarray
    fingerprints: tuple

    @classmethod
    def build(
        cls, items: Rows, weights: Rows, unseen_weight: float, width: int, radius: int
    ) -> "BenchmarkIndex":
        """Index (item_id, text) rows, given (shingle, weight) rows covering all their shingles."""
        vocab = numbers(weights, "shingle").view(np.uint64)
        order = np.argsort(vocab)
        vocab = vocab[order]
        vocab_weights = numbers(weights, "weight")[order]
        texts = ShingledTexts(column(items, "text"), width)
        valid_idx = np.flatnonzero(np.diff(texts.bounds) >= width)
        starts = texts.bounds[valid_idx]
        ends = texts.bounds[valid_idx + 1]
        shingles, item_idx = texts.shingle_sets(starts, ends)
        item_weights = np.bincount(
            item_idx, vocab_weights[np.searchsorted(vocab, shingles)]
        )
        sizes, size_idx = np.unique(ends - starts, return_inverse=True)
        min_weights = np.full(len(sizes), np.inf)
        np.minimum.at(min_weights, size_idx, item_weights)
        return cls(
            width=width,
            item_ids=column(items, "item_id").take(valid_idx),
            item_weights=item_weights,
            sizes=sizes,
            least_weights=min_weights,
            shingles=vocab,
            shingle_weights=vocab_weights,
            unseen_weight=unseen_weight,
            memberships=np.sort(_shingle_owner_keys(shingles, item_idx)),
            fingerprints=tuple(
                HammingIndex.build(
                    texts.fingerprints(starts, ends), ends - starts, radius
                )
            ),
        )

    def search(
        self, texts: ShingledTexts, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of verified matches as (text_idx, item_idx, starts, ends, similarity)."""
        index = HammingIndex(*self.fingerprints)
        for text_idx, starts, ends, sizes in self._windows(texts, threshold):
            window_idx, item_idx = index.neighbours(
                texts.fingerprints(starts, ends), sizes
            )
            for batch in chunk_slices(
                lengths_to_offsets(sizes[window_idx]), _SHINGLE_BATCH_SIZE
            ):
                candidates = window_idx[batch]
                similarity = self._similarity(
                    texts, starts[candidates], ends[candidates], item_idx[batch]
                )
                scored = (
                    text_idx[candidates],
                    item_idx[batch],
                    starts[candidates],
                    ends[candidates],
                    similarity,
                )
                yield _select_best_matches(
                    *(values[similarity >= threshold] for values in scored)
                )

    def _windows(
        self, texts: ShingledTexts, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield item-length windows with enough benchmark shingle weight, clipped to their text."""
        hits, vocab_idx = lookup_sorted(self.shingles, texts.shingles)
        cum_weights = np.append(0, np.cumsum(self.shingle_weights[vocab_idx]))
        hit_ends = np.append(hits + self.width, np.iinfo(np.int64).max)
        min_starts = np.roll(hits, 1) + 1
        first_hit_idx = run_offsets(np.searchsorted(texts.bounds, hits, "right"))[:-1]
        min_starts[first_hit_idx] = -self.sizes.max(initial=0)
        # Minimum fraction of an item's weight a window needs, even if it has no other shingles.
        min_overlap = threshold / (2 - threshold) * (1 - 1e-6)
        start_ranges = []
        for size, min_weight in zip(self.sizes, self.least_weights, strict=True):
            # Given its first hit, a window must extend through `last_hit_idx` to have enough weight.
            last_hit_idx = (
                np.searchsorted(
                    cum_weights, cum_weights[:-1] + min_overlap * min_weight
                )
                - 1
            )
            counts = hits + 1 - np.maximum(hit_ends[last_hit_idx] - size, min_starts)
            start_ranges.append(
                np.array([hits, counts, np.full_like(hits, size)])[:, counts > 0]
            )
        first_hits, counts, sizes = np.concatenate(
            [np.zeros((3, 0), np.int64), *start_ranges], axis=1
        )
        for batch in chunk_slices(lengths_to_offsets(counts), _WINDOW_BATCH_SIZE):
            text_idx = np.searchsorted(texts.bounds, first_hits[batch], "right") - 1
            text_idx, window_sizes = np.repeat(
                [text_idx, sizes[batch]], counts[batch], axis=1
            )
            starts = concat_ranges(first_hits[batch] - counts[batch] + 1, counts[batch])
            ends = np.minimum(starts + window_sizes, texts.bounds[text_idx + 1])
            yield text_idx, np.maximum(
                starts, texts.bounds[text_idx]
            ), ends, window_sizes

    def _similarity(
        self,
        texts: ShingledTexts,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        shingles, window_idx = texts.shingle_sets(starts, ends)
        weights = np.full(len(shingles), self.unseen_weight)
        hits, vocab_idx = lookup_sorted(self.shingles, shingles)
        weights[hits] = self.shingle_weights[vocab_idx]
        shared_idx, _ = lookup_sorted(
            self.memberships, _shingle_owner_keys(shingles, items[window_idx])
        )
        shared_weight = np.bincount(
            window_idx[shared_idx], weights[shared_idx], len(items)
        )
        total_weight = (
            np.bincount(window_idx, weights, len(items)) + self.item_weights[items]
        )
        return np.round(2 * shared_weight / total_weight, 12)


def _shingle_owner_keys(shingles: np.ndarray, owner_idx: np.ndarray) -> np.ndarray:
    return extend_ngram_hashes(shingles, owner_idx.astype(np.uint64))


def _select_best_matches(*matches: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep the best `BenchmarkIndex.search` match for each (text, item) pair."""
    text_idx, item_idx, starts, ends, similarity = matches
    order = np.lexsort((ends, starts, -similarity, item_idx, text_idx))
    best_idx = order[run_offsets(text_idx[order], item_idx[order])[:-1]]
    return tuple(values[best_idx] for values in matches)


def _list_shingles(items: Rows, width: int) -> Columns:
    texts = ShingledTexts(items["text"], width)
    shingles, item_idx = texts.shingle_sets(texts.bounds[:-1], texts.bounds[1:])
    return {"slice": numbers(items, "slice")[item_idx], "shingle": shingles}


def _search_indexes(
    indexes: list[Broadcast], width: int, threshold: float, rows: Rows
) -> Columns:
    texts = ShingledTexts(rows["text"], width)
    matches = []
    item_ids = []
    for broadcast_index in indexes:
        index = BenchmarkIndex(**broadcast_index.value)
        column_chunks = zip(
            np.zeros((5, 0), np.int64), *index.search(texts, threshold), strict=True
        )
        text_idx, item_idx, *window_columns = _select_best_matches(
            *map(np.concatenate, column_chunks)
        )
        matches.append((text_idx, *window_columns))
        item_ids.append(index.item_ids.take(item_idx))
    text_idx, starts, ends, similarity = map(np.concatenate, zip(*matches, strict=True))
    return {
        "doc_id": rows["doc_id"].take(text_idx),
        "item_id": pa.concat_arrays(item_ids),
        "first_word": starts - texts.bounds[text_idx],
        "n_words": ends - starts,
        "similarity": similarity,
    }
