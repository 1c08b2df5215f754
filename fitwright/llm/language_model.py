"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

Counts are quantized on a geometric scale. An n-gram at level q is inserted q times, once per level,
and a lookup probes successive levels until one misses. Most n-grams are rare, so the average cost
is little more than one entry each, and no n-gram is pruned.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lookup_sorted,
    list_sums,
    mix64,
    concat_ranges,
)
from fitwright.llm.blocks import (
    MODEL_BROADCAST_BYTES,
    Finalizer,
    PacketFormat,
    Probe,
    ShardedModel,
    plan_blocks,
    shard_of,
)
from fitwright.llm.tasks import (
    Columns,
    Rows,
    column,
    flatten_array_column,
    select_id_and_text,
    map_groups,
    map_texts,
    numbers,
    checkpoint_to_storage,
)
from fitwright.llm.words import (
    ASCII_LOWER,
    END_TOKEN,
    Tokens,
    Words,
    extend_ngram_hashes,
)

_BITS_PER_PROBE = 5
_COUNTS = PacketFormat(key=np.uint64, n=np.int32, is_word=np.bool_)
# Nearly all words are rare enough for their exact count to fit in one byte.
_SHARD_SCHEMA = """address int, n_bytes bigint, n_tokens bigint, n_distinct bigint, filter array<bigint>,
    rare_word array<bigint>, rare_count array<tinyint>,
    common_word array<bigint>, common_count array<bigint>"""
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Encodes quantized counts in a blocked Bloom filter, with each entry in one 64-bit cell.

    Counts are never underestimated beyond the quantization error. At 12 bits per entry, about 1% of
    probes are false positives, each of which raises the estimate by one level.
    """

    base: float = 2.0
    bits_per_entry: int = 12

    def steps(self) -> np.ndarray:
        """Return each quantization level's minimum count: 0, 1, then powers of `base` rounded up."""
        if self.base <= 1:
            raise ValueError("the base of the scale must be above 1")
        powers = self.base ** np.arange(np.ceil(64 / np.log2(self.base)) + 1)
        return np.unique(np.append(np.ceil(powers), 0))

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized to fit the given counts and return its cells."""
        levels = np.searchsorted(self.steps(), counts, "right") - 1
        cells = np.zeros(1 + int(levels.sum()) * self.bits_per_entry // 64, np.uint64)
        entries = (
            np.repeat(keys, levels)
            + concat_ranges(1, levels).view(np.uint64) * GOLDEN_GAMMA
        )
        np.bitwise_or.at(cells, *_cell_and_bits(entries, len(cells)))
        return cells

    def read(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Estimate each key's count from its filter, `cells[offset:offset + size]`."""
        return self.estimates(self.levels(cells, offsets, sizes, keys))

    def levels(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Like `read`, but return each key's level: the number of consecutive successful probes."""
        thresholds = self.steps()
        levels = np.zeros(len(keys), np.int64)
        active_idx = np.flatnonzero(sizes)
        for level in range(1, len(thresholds) - 1):
            entries = keys[active_idx] + level * GOLDEN_GAMMA % 2**64
            cell_idx, masks = _cell_and_bits(entries, sizes[active_idx].view(np.uint64))
            active_idx = active_idx[
                cells[offsets[active_idx] + cell_idx] & masks == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels

    def estimates(self, levels: np.ndarray) -> np.ndarray:
        """Dequantize each level to the midpoint of its count range."""
        thresholds = self.steps()
        return ((thresholds[:-1] + thresholds[1:] - 1) / 2)[levels]


@dataclass(frozen=True)
class BloomLanguageModel:
    """Language model with quantized counts of all n-grams up to `order` and exact unigram counts.

    Texts are tokenized into ASCII-lowercased words followed by one end token.
    """

    counts: ShardedModel
    coding: LogFrequencyFilter
    order: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        coding: LogFrequencyFilter = LogFrequencyFilter(),
    ) -> "BloomLanguageModel":
        """Fit the model by counting n-grams in all documents, sizing each shard's filter to fit.

        Null texts are treated as empty, and duplicate rows are each counted. Rows with a null id
        and extra columns are ignored. With empty input, the vocabulary contains only the unknown
        token and every text scores 0.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        texts = select_id_and_text(docs)
        n_shards, block_bytes = plan_blocks(texts)
        pack_counts = partial(_pack_ngram_counts, order=order, n_shards=n_shards)
        partial_counts = map_texts(
            texts.select("text"), pack_counts, _COUNTS.schema, chunk_bytes=block_bytes
        )
        shards = checkpoint_to_storage(
            map_groups(
                partial_counts, "address", partial(_build_shard, coding), _SHARD_SCHEMA
            )
        )
        totals = shards.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
        load_shards = partial(_load_shards, coding, n_shards)
        counts = ShardedModel(shards, n_shards, (np.int32, np.int64), load_shards)
        return cls(counts, coding, order, totals[0] or 0, totals[1] or 0)

    def score(
        self,
        docs: DataFrame,
        smoothing: float = 20.0,
        broadcast_bytes: int = MODEL_BROADCAST_BYTES,
    ) -> DataFrame:
        """Score each document, returning doc_id, n_tokens, n_known, base_score and score.

        `score` is the log10 probability of the whole text, using only the filter's counts. A
        context with count c is interpolated with the next lower order, which has weight
        `smoothing * sqrt(c)`. `base_score` is a baseline from exact unigram counts with add-one
        smoothing.

        The filter is broadcast if its size is at most `broadcast_bytes`; see `ShardedModel`. A null
        or empty text is scored as a single end token. Duplicate rows get the same scores, and rows
        with a null id are dropped. Extra columns are ignored, and empty input returns an empty
        DataFrame.
        """
        n_outcomes = self.n_tokens + self.n_distinct + 1
        prepare = partial(
            _prepare_scoring, self.coding, self.order, smoothing, n_outcomes
        )
        return self.counts.apply(
            select_id_and_text(docs), prepare, _SCORES_SCHEMA, broadcast_bytes
        )


def _cell_and_bits(entries: np.ndarray, n_cells) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(entries)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks


def _hash_ngrams(
    rows: Rows, order: int
) -> tuple[Tokens, list[np.ndarray], list[np.ndarray]]:
    """Return the tokens and, per order, the n-gram hashes ending at each token and a validity mask.

    An n-gram is valid if it fits within its text. Each text is left-padded with an end token, so
    even its first token has one token of context.
    """
    tokens = Tokens.of(Words.split(column(rows, "text"), ASCII_LOWER))
    positions = concat_ranges(0, tokens.counts)
    ngrams = [tokens.hashes]
    for _ in range(order - 1):
        ngrams.append(
            extend_ngram_hashes(tokens.previous(ngrams[-1], END_TOKEN), tokens.hashes)
        )
    return tokens, ngrams, [positions + 1 >= n_context for n_context in range(order)]


def _pack_ngram_counts(rows: Rows, order: int, n_shards: int) -> Columns:
    _, ngrams, valid_masks = _hash_ngrams(rows, order)
    counts_by_order = [
        np.unique(ngrams[n][valid_masks[n]], return_counts=True) for n in range(order)
    ]
    keys, counts = map(np.concatenate, zip(*counts_by_order, strict=True))
    is_word = np.arange(len(keys)) < len(counts_by_order[0][0])
    return _COUNTS.pack(
        0, shard_of(keys, n_shards), key=keys, n=counts, is_word=is_word
    )


def _build_shard(coding: LogFrequencyFilter, shard: int, parcels: Rows) -> Columns:
    keys, key_idx = np.unique(_COUNTS.unpack(parcels, "key"), return_inverse=True)
    counts = np.bincount(key_idx, _COUNTS.unpack(parcels, "n")).astype(np.int64)
    word_idx = np.unique(key_idx[_COUNTS.unpack(parcels, "is_word")])
    is_rare = counts[word_idx] <= np.iinfo(np.int8).max
    rare_idx = word_idx[is_rare]
    common_idx = word_idx[~is_rare]
    cells = coding.build(keys, counts)
    return {
        "address": [shard],
        "n_bytes": [cells.nbytes + 9 * len(rare_idx) + 16 * len(common_idx)],
        "n_tokens": [counts[word_idx].sum()],
        "n_distinct": [len(word_idx)],
        "filter": [cells.view(np.int64)],
        "rare_word": [keys[rare_idx].view(np.int64)],
        "rare_count": [counts[rare_idx].astype(np.int8)],
        "common_word": [keys[common_idx].view(np.int64)],
        "common_count": [counts[common_idx]],
    }


def _load_shards(coding: LogFrequencyFilter, n_shards: int, shards: Rows) -> Probe:
    sizes = np.zeros(n_shards, np.int64)
    sizes[numbers(shards, "address")] = pc.list_value_length(
        shards["filter"]
    ).to_numpy()
    offsets = lengths_to_offsets(sizes)
    cells = flatten_array_column(shards, "filter").view(np.uint64)
    unigram_tables = [
        (
            flatten_array_column(shards, f"{kind}_word").view(np.uint64),
            flatten_array_column(shards, f"{kind}_count"),
        )
        for kind in ("rare", "common")
    ]

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        """Return each key's quantization level and, for unigrams, its exact count."""
        shard_ids = shard_of(keys, n_shards)
        counts = np.zeros((len(keys), 2), np.int64)
        counts[:, 0] = coding.levels(cells, offsets[shard_ids], sizes[shard_ids], keys)
        for words, word_counts in unigram_tables:
            hits, word_idx = lookup_sorted(words, keys)
            counts[hits, 1] = word_counts[word_idx]
        return counts

    return lookup_counts


def _prepare_scoring(
    coding: LogFrequencyFilter,
    order: int,
    smoothing: float,
    n_outcomes: int,
    rows: Rows,
) -> tuple[np.ndarray, Finalizer]:
    tokens, ngrams, valid_masks = _hash_ngrams(rows, order)

    def compute_scores(lookup_results: np.ndarray) -> Columns:
        estimates = coding.estimates(lookup_results[:, 0]).reshape(order, -1)
        exact_counts = lookup_results[: len(tokens.hashes), 1]
        counts, n_texts = estimates[0], estimates[0, -1]
        probabilities = np.minimum((counts + 1) / n_outcomes, 1)
        for n in range(1, order):
            context_counts = tokens.previous(counts, n_texts) * valid_masks[n]
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its count
            # corrects most false positives.
            counts = np.minimum(estimates[n], np.minimum(context_counts, counts))
            prior_weight = smoothing * np.sqrt(np.maximum(context_counts, 1))
            probabilities = (counts + prior_weight * probabilities) / (
                context_counts + prior_weight
            )
        return {
            "doc_id": rows["doc_id"],
            "n_tokens": tokens.counts,
            "n_known": list_sums(exact_counts > 0, tokens.bounds),
            "base_score": list_sums(
                np.log10((exact_counts + 1) / n_outcomes), tokens.bounds
            ),
            "score": list_sums(np.log10(probabilities), tokens.bounds),
        }

    return np.concatenate(ngrams), compute_scores
