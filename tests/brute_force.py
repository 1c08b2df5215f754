"""Naive, unbatched reference implementations of the networks and decision tree, without Spark."""

from collections import Counter
from itertools import pairwise
from math import cos, log2, sin, sqrt

import numpy as np


def probabilities(logits):
    exp_logits = np.exp(logits - np.max(logits))
    return exp_logits / exp_logits.sum()


def linear(weights, name, vector):
    return weights[f"{name}.weight"] @ vector + weights[f"{name}.bias"]


def _windows(maps, size, stride, padding_value):
    padded = np.pad(maps, ((0, 0), (1, 1), (1, 1)), constant_values=padding_value)
    starts = range(0, padded.shape[1] - size + 1, stride)
    return [[padded[:, r : r + size, c : c + size] for c in starts] for r in starts]


def _convolve(maps, kernel, stride):
    rows = _windows(maps, kernel.shape[-1], stride, 0)
    sums = [[(kernel * window).sum(axis=(1, 2, 3)) for window in row] for row in rows]
    return np.transpose(sums, (2, 0, 1))


def _pool(maps):
    rows = _windows(maps, 4, 2, -np.inf)
    return np.transpose(
        [[window.max(axis=(1, 2)) for window in row] for row in rows], (2, 0, 1)
    )


def _to_feature_maps(pixels):
    return np.array(pixels, dtype=float).reshape(28, 28, 3).transpose(2, 0, 1)


def pooled_features(weights, pixels):
    maps = _to_feature_maps(pixels)
    for n in (1, 2):
        params = ("gamma", "beta", "mean", "var")
        gamma, beta, mean, var = (
            weights[f"norm{n}.{param}"][:, None, None] for param in params
        )
        maps = _convolve(maps, weights[f"conv{n}.kernel"], 1)
        maps = _pool(np.maximum(gamma * (maps - mean) / np.sqrt(var + 1e-5) + beta, 0))
    return _convolve(maps, weights["conv3.kernel"], 1).ravel()


def strided_features(weights, pixels):
    maps = _to_feature_maps(pixels)
    for n, stride in ((1, 1), (2, 2), (3, 2)):
        maps = np.maximum(_convolve(maps, weights[f"conv{n}.kernel"], stride), 0)
    return maps.ravel()


def image_probabilities(weights, pixels):
    extract_features = pooled_features if "norm1.gamma" in weights else strided_features
    return probabilities(linear(weights, "head", extract_features(weights, pixels)))


def transformer(weights, token_ids, n_layers=8):
    """Return per-position token probabilities and attention weights by (layer, query, key)."""

    def layer_norm(name, vector):
        normalized = (vector - vector.mean()) / sqrt(vector.var() + 1e-5)
        return weights[f"{name}.gamma"] * normalized + weights[f"{name}.beta"]

    embeddings = weights["embed.word"]
    d_model = embeddings.shape[1]
    frequencies = [10000 ** (-index / d_model) for index in range(0, d_model, 2)]
    states = [
        embeddings[token_id]
        + [fn(pos * freq) for freq in frequencies for fn in (sin, cos)]
        for pos, token_id in enumerate(token_ids)
    ]
    attention = {}
    for layer in range(n_layers):
        name = f"layer{layer}"
        keys = np.array([linear(weights, f"{name}.key", state) for state in states])
        values = np.array([linear(weights, f"{name}.value", state) for state in states])
        for pos, state in enumerate(states):
            query = linear(weights, f"{name}.query", state)
            attn_weights = probabilities(keys[: pos + 1] @ query / sqrt(d_model))
            attention |= {
                (layer, pos, key): weight for key, weight in enumerate(attn_weights)
            }
            attn_output = layer_norm(
                f"{name}.norm1", state + attn_weights @ values[: pos + 1]
            )
            hidden = np.maximum(linear(weights, f"{name}.ff1", attn_output), 0)
            states[pos] = layer_norm(
                f"{name}.norm2", attn_output + linear(weights, f"{name}.ff2", hidden)
            )
    return [
        probabilities(embeddings @ linear(weights, "head", state)) for state in states
    ], attention


def entropy(labels):
    return -sum(
        n / len(labels) * log2(n / len(labels)) for n in Counter(labels).values()
    )


def tree_nodes(samples, path="T"):
    """Fit a tree to (features, label) pairs, yielding (path, feature index, threshold, size)."""
    labels = [label for _, label in samples]
    if len(set(labels)) == 1 or len({features for features, _ in samples}) == 1:
        yield path, None, None, len(samples)
        return
    splits = []
    for feature_idx in range(len(samples[0][0])):
        for low, high in pairwise(
            sorted({features[feature_idx] for features, _ in samples})
        ):
            left = [sample for sample in samples if sample[0][feature_idx] <= low]
            right = [sample for sample in samples if sample[0][feature_idx] > low]
            weighted_entropy = sum(
                len(child) * entropy([label for _, label in child])
                for child in (left, right)
            )
            gain = entropy(labels) - weighted_entropy / len(samples)
            splits.append((gain, feature_idx, (low + high) / 2, left, right))
    best_gain = max(split[0] for split in splits)
    _, feature_idx, threshold, left, right = next(
        s for s in splits if s[0] >= best_gain - 1e-12
    )
    yield path, feature_idx, threshold, len(samples)
    yield from tree_nodes(left, path + "L")
    yield from tree_nodes(right, path + "R")
