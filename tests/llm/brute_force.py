"""Naive reference implementations that process (doc_id, text) pairs one document at a time."""

import math
import re
import string
from collections import Counter
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END_TOKEN = " end "


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text: str | None) -> list[str]:
    return [word.translate(ASCII_LOWERCASE_TABLE) for word in split_words(text)] + [
        END_TOKEN
    ]


def get_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize(text)[:-1]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def components(docs, width: int, threshold_pct: int = 80) -> dict[int, int]:
    """Map each document to its connected component's minimum ID by all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in docs}
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    doc_freq = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    def is_candidate(shingles) -> bool:
        return shingles and 100 * sum(
            doc_freq[s] > 1 for s in shingles
        ) >= threshold_pct * len(shingles)

    for a, b in combinations(
        [doc_id for doc_id in shingle_sets if is_candidate(shingle_sets[doc_id])], 2
    ):
        small, large = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        overlap = (
            len(small & large) if 100 * len(small) >= threshold_pct * len(large) else 0
        )
        if 100 * overlap >= threshold_pct * (len(small) + len(large) - overlap):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def mark_duplicate_units(
    sequences: dict, width: int, within_document: bool
) -> dict[int, list[bool]]:
    """Return a mask per document ID of the bytes or words covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        windows = [
            units[start : start + width] for start in range(len(units) - width + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + width] = [True] * width
            if within_document:
                seen.add(window)
        seen.update(windows)
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\x01+", bytes(mask))]


def without_repeated_bytes(docs, width: int) -> dict[int, tuple[bytes, list]]:
    texts = {doc_id: (text or "").encode() for doc_id, text in docs}
    results = {}
    for doc_id, mask in mark_duplicate_units(
        texts, width, within_document=False
    ).items():
        deduped_bytes = (
            byte for byte, is_dup in zip(texts[doc_id], mask, strict=True) if not is_dup
        )
        results[doc_id] = (bytes(deduped_bytes), mask_to_spans(mask))
    return results


def without_repeated_words(docs, width: int) -> dict[int, tuple[str, list]]:
    texts = {doc_id: tuple(split_words(text)) for doc_id, text in docs}
    results = {}
    for doc_id, mask in mark_duplicate_units(
        texts, width, within_document=True
    ).items():
        deduped_words = (
            word for word, is_dup in zip(texts[doc_id], mask, strict=True) if not is_dup
        )
        results[doc_id] = (" ".join(deduped_words), mask_to_spans(mask))
    return results


def score_with_add_one_smoothing(train_docs, docs) -> dict[int, tuple[int, int, float]]:
    """Score documents with an add-one smoothed unigram model.

    Returns (token count, in-vocabulary token count, log10 probability) for each document ID.
    """
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, text in docs
    }
