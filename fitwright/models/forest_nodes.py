"""NumPy routines for random forest training and prediction within a single task.

A node id is the tree index followed by `PATH_BITS` bits: a leading one, then one bit per level.
All sampling uses hashes of rows and nodes, so a tree is the same wherever its nodes are split.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, exp, factorial, sqrt

import numpy as np

from fitwright.models.bins import Bins
from fitwright.models.splits import GAIN_TOLERANCE

IMPURITIES = ("gini", "entropy")
PATH_BITS = 32
LEAF = -1
_WEIGHT_BITS = 4
_POISSON_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(n) for n in range(2**_WEIGHT_BITS - 1)]) * 2.0**64
)

# Maps internal node ids to (feature, threshold bin). Bins at or below the threshold go left.
Splits = Mapping[int, tuple[int, int]]


def root_of(tree: int) -> int:
    """Return the id of a tree's root node."""
    return tree << PATH_BITS | 1


def left_child(node):
    """Return the id of the left child. The right child's id is one greater."""
    return node + node % 2**PATH_BITS


def depth_of(node: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return (node % 2**PATH_BITS).bit_length() - 1


@dataclass(frozen=True)
class TreeRules:
    """Row sampling, feature sampling and split selection shared by the trees of a forest."""

    bins: Bins
    n_classes: int
    n_trees: int
    impurity: str
    max_depth: int
    seed: int

    @property
    def n_drawn(self) -> int:
        """The number of candidate features sampled per node."""
        return ceil(sqrt(self.bins.width))

    def bootstrap(self, tree: int, row_numbers: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight for a tree, sampled from Poisson(1)."""
        hashes = self._hash(row_numbers, root_of(tree))
        return _POISSON_THRESHOLDS.searchsorted(hashes).astype(np.uint8)

    def descend(
        self, splits: Splits, tree: int, codes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows through `splits`, yielding (node, rows) per leaf reached, by ascending id."""
        queue = deque([(root_of(tree), rows)])
        while queue:
            node, rows = queue.popleft()
            if len(rows) and node in splits:
                feature, split_bin = splits[node]
                goes_left = self.bins.read(codes, rows, feature) <= split_bin
                queue.append((left_child(node), rows.compress(goes_left)))
                queue.append((left_child(node) + 1, rows.compress(~goes_left)))
            elif len(rows):
                yield node, rows

    def histogram(
        self, nodes, node_idx, codes, rows, labels, weights
    ) -> tuple[np.ndarray, ...]:
        """Build a sparse histogram over node, sampled feature, bin and class.

        `node_idx` maps each of `rows` to its index in `nodes`. Returns the keys of the non-empty
        histogram cells and the total weight of each.
        """
        bins = self.bins.read(codes, rows, self._drawn(nodes).take(node_idx, axis=1))
        feature_stride = self.bins.n_bins * self.n_classes
        base_keys = node_idx * (self.n_drawn * feature_stride) + labels[rows]
        # Pack the weight into the low bits to allow a direct sort, which is far faster than argsort.
        entries = bins * (self.n_classes << _WEIGHT_BITS)
        entries += base_keys << _WEIGHT_BITS | weights[rows]
        entries += np.arange(self.n_drawn)[:, None] * feature_stride << _WEIGHT_BITS
        entries = np.sort(entries, axis=None)
        keys = entries >> _WEIGHT_BITS
        starts = np.flatnonzero(_is_first(keys))
        return keys[starts], np.add.reduceat(entries & 2**_WEIGHT_BITS - 1, starts)

    def choose(self, nodes, keys, weights) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, threshold bin and child class counts from a `histogram`.

        Ties in gain are broken by feature sampling order, then by the lower bin. If no split has
        any gain, the feature is `LEAF` and all rows are counted on the right.
        """
        bin_keys, labels = np.divmod(keys, self.n_classes)
        is_new_bin = _is_first(bin_keys)
        group_ids, bins = np.divmod(bin_keys[is_new_bin], self.bins.n_bins)
        cum_counts = np.zeros((self.n_classes, len(group_ids) + 1), np.int64)
        cum_counts[labels, is_new_bin.cumsum()] = weights
        cum_counts = cum_counts.cumsum(axis=1)
        base_counts = cum_counts.take(
            np.append(np.flatnonzero(_is_first(group_ids)), len(group_ids)), axis=1
        )
        totals = np.diff(base_counts)[:, :: self.n_drawn]

        candidates = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        node_idx, slots = np.divmod(group_ids[candidates], self.n_drawn)
        left = cum_counts.take(candidates + 1, axis=1) - base_counts.take(
            group_ids[candidates], axis=1
        )
        child_impurity = self._disorder(left) + self._disorder(
            totals.take(node_idx, axis=1) - left
        )
        gains = (self._disorder(totals)[node_idx] - child_impurity) / totals.sum(
            axis=0
        )[node_idx]
        best_gains = np.zeros(len(nodes))
        np.maximum.at(best_gains, node_idx, gains)
        tied = np.flatnonzero(
            (gains >= best_gains[node_idx] - GAIN_TOLERANCE) & (gains > GAIN_TOLERANCE)
        )
        best_idx = tied[_is_first(node_idx[tied])]

        split_node_idx = node_idx[best_idx]
        features, split_bins = np.full((2, len(nodes)), LEAF)
        features[split_node_idx] = self._drawn(nodes)[slots[best_idx], split_node_idx]
        split_bins[split_node_idx] = bins[candidates[best_idx]]
        left_counts = np.zeros_like(totals)
        left_counts[:, split_node_idx] = left[:, best_idx]
        return (
            features,
            split_bins,
            np.stack([left_counts.T, (totals - left_counts).T], axis=1),
        )

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        """Return whether nodes with these class counts are impure and shallower than `max_depth`."""
        return (np.count_nonzero(counts, axis=-1) > 1) & (depth < self.max_depth)

    def grow(
        self, node: int, codes, labels, weights
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Grow a node's full subtree and return the depth reached, splits and leaf class counts.

        Splits are (feature, threshold bin) pairs, one per node, in breadth-first order.
        """
        nodes = np.array([node])
        rows = np.arange(len(labels))
        counts = np.bincount(labels, weights, self.n_classes).astype(np.int64)[None]
        node_idx = np.zeros_like(rows)
        splits = []
        leaf_counts = []
        while len(nodes):
            depth = depth_of(int(nodes[0]))
            can_split = self.may_split(counts, depth)
            features, split_bins = level_splits = np.full((2, len(nodes)), LEAF)
            child_counts = np.zeros((len(nodes), 2, self.n_classes), np.int64)
            if can_split.any():
                rows, node_idx = _filter_rows(can_split, rows, node_idx)
                active_nodes = nodes[can_split]
                active_idx = (can_split.cumsum() - 1)[node_idx]
                hist = self.histogram(
                    active_nodes, active_idx, codes, rows, labels, weights
                )
                features[can_split], split_bins[can_split], child_counts[can_split] = (
                    self.choose(active_nodes, *hist)
                )
            is_split = features != LEAF
            splits.append(level_splits.T)
            leaf_counts.append(counts[~is_split])
            rows, node_idx = _filter_rows(is_split, rows, node_idx)
            goes_right = (
                self.bins.read(codes, rows, features[node_idx]) > split_bins[node_idx]
            )
            node_idx = (2 * is_split.cumsum() - 2)[node_idx] + goes_right
            nodes = (left_child(nodes[is_split, None]) + [0, 1]).ravel()
            counts = child_counts[is_split].reshape(-1, self.n_classes)
        return (
            depth,
            np.concatenate(splits, dtype=np.int32),
            np.concatenate(leaf_counts),
        )

    def vote(
        self, splits: np.ndarray, counts: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches in a subtree."""
        features, split_bins = splits.T.astype(np.int64, order="C")
        is_split = features != LEAF
        n_splits = is_split.cumsum()
        row_nodes = np.zeros(len(codes), np.int64)
        rows, node_idx = _filter_rows(is_split, np.arange(len(codes)), row_nodes)
        while len(rows):
            goes_left = (
                self.bins.read(codes, rows, features[node_idx]) <= split_bins[node_idx]
            )
            row_nodes[rows] = node_idx = 2 * n_splits[node_idx] - goes_left
            rows, node_idx = _filter_rows(is_split, rows, node_idx)
        probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return probabilities.astype(np.float32).take(
            row_nodes - n_splits[row_nodes], axis=0
        )

    def _drawn(self, nodes: np.ndarray) -> np.ndarray:
        """Sample features without replacement using Floyd's algorithm, one column per node."""
        sampled = np.empty((self.n_drawn, len(nodes)), np.int64)
        for slot, max_idx in enumerate(
            range(self.bins.width - self.n_drawn, self.bins.width)
        ):
            candidates = (self._hash(nodes, -1 - slot) % (max_idx + 1)).astype(np.int64)
            sampled[slot] = np.where(
                (sampled[:slot] == candidates).any(axis=0), max_idx, candidates
            )
        return sampled

    def _disorder(self, counts: np.ndarray) -> np.ndarray:
        """Compute the impurity of each column of class counts, weighted by its total."""
        totals = counts.sum(axis=0)
        if self.impurity == "gini":
            return totals - np.square(counts, dtype=np.float64).sum(axis=0) / totals
        return (counts * np.log2(totals / np.maximum(counts, 1))).sum(axis=0)

    def _hash(self, values: np.ndarray, stream: int) -> np.ndarray:
        salt = _mix64(_mix64(np.array([self.seed % 2**64], np.uint64)) + stream % 2**64)
        return _mix64(values.astype(np.uint64) * 0x9E3779B97F4A7C15 + salt)


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014)."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _is_first(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _filter_rows(node_mask: np.ndarray, rows: np.ndarray, node_idx: np.ndarray):
    selected_idx = np.flatnonzero(node_mask[node_idx])
    return rows[selected_idx], node_idx[selected_idx]
