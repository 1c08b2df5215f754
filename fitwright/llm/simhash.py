"""64-bit SimHash fingerprints of overlapping windows, and exact search by Hamming distance."""

from typing import NamedTuple

import numpy as np

from fitwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    chunk_slices,
    concat_ranges,
)

_CANDIDATE_BATCH_SIZE = 2**20


def simhash(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each range of feature hashes by a weighted majority vote per bit.

    Prefix sums over the features covered by any range make the cost per range independent of length.
    """
    n_offsets = len(features) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_offsets)
        - np.bincount(ends, minlength=n_offsets)
    )
    covered = np.flatnonzero(coverage)
    bits = np.unpackbits(features[covered].view(np.uint8)).reshape(-1, 64).view(np.int8)
    prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.multiply(
        2 * bits - 1, weights[covered, None].astype(np.int32), out=prefix_sums[1:]
    )
    np.cumsum(prefix_sums, axis=0, out=prefix_sums)
    is_set = (
        prefix_sums[np.searchsorted(covered, ends)]
        > prefix_sums[np.searchsorted(covered, starts)]
    )
    return np.packbits(is_set).view(np.uint64)


class HammingIndex(NamedTuple):
    """An index of grouped fingerprints that finds every match within `radius` bits of a query.

    The bits are split into `radius // 2 + 1` blocks. Two fingerprints within the radius then differ
    by at most one bit in some block, so each block is indexed unchanged and with each bit flipped.
    """

    radius: int
    fingerprints: np.ndarray
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> "HammingIndex":
        """Build an index in which each fingerprint only matches queries from the same group."""
        if not 0 <= radius <= 64:
            raise ValueError("the radius must be from 0 to 64 bits")
        keys = [
            _block_keys(fingerprints ^ flip_mask, groups, block)
            for block in _blocks(radius)
            for flip_mask in [0, *(1 << bit for bit in block)]
        ]
        entries = np.tile(np.arange(len(fingerprints), dtype=np.int32), len(keys))
        order = np.argsort(keys := np.concatenate(keys))
        return cls(radius, fingerprints, keys[order], entries[order])

    def neighbours(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all same-group pairs within the radius."""
        keys = np.concatenate(
            [_block_keys(queries, groups, block) for block in _blocks(self.radius)]
        )
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - starts
        pairs = [np.zeros(0, np.int64)]
        for chunk in chunk_slices(lengths_to_offsets(counts), _CANDIDATE_BATCH_SIZE):
            query_indices = (
                chunk.start + parent_indices(lengths_to_offsets(counts[chunk]))
            ) % len(queries)
            entries = self.entries[concat_ranges(starts[chunk], counts[chunk])]
            in_radius = (
                np.bitwise_count(queries[query_indices] ^ self.fingerprints[entries])
                <= self.radius
            )
            pairs.append(query_indices[in_radius] << 32 | entries[in_radius])
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)


def _blocks(radius: int) -> list[range]:
    n_blocks = radius // 2 + 1
    return [
        range(64 * i // n_blocks, 64 * (i + 1) // n_blocks) for i in range(n_blocks)
    ]


def _block_keys(
    fingerprints: np.ndarray, groups: np.ndarray, block: range
) -> np.ndarray:
    bits = fingerprints >> block.start & 2 ** len(block) - 1
    return bits * GOLDEN_GAMMA + mix64((groups * 64 + block.start).astype(np.uint64))
