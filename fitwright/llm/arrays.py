"""Small vectorized building blocks for the code that runs inside tasks.

A list of lists is held as one flat array and its `bounds`: list i is `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that all their bits look random."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_uint64(count: int, seed: int = 0) -> np.ndarray:
    """Fixed pseudo-random 64-bit numbers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + seed % 2**64)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every `width` consecutive unsigned 64-bit values."""
    if width == 1:
        return values
    half = width // 2
    halves = rolling_hash(values, half)
    hashes = halves[:-half] * pow(GOLDEN_GAMMA, half, 2**64) + halves[half:]
    return hashes[:-1] * GOLDEN_GAMMA + values[width - 1 :] if width % 2 else hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one. Booleans are counted."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def chunk_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive lists, as many at a time as have `size` elements, and at least one."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield slice(first, end)
        first = end


def encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of first appearance, and each value's place among them."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Where each code of `encode` first appears."""
    return run_offsets(np.maximum.accumulate(codes))[:-1]


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of `keys` occur among `sorted_keys`, and at which places."""
    places = np.searchsorted(sorted_keys, keys)
    inside = np.flatnonzero(places < len(sorted_keys))
    found = inside[sorted_keys[places[inside]] == keys[inside]]
    return found, places[found]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -values))
