"""Two small convolutional image classifiers over unscaled `pixels`.

Activations have shape (channels, height, width, batch). With so few channels, putting the batch
axis last gives NumPy long contiguous blocks to vectorize over.
"""

from abc import abstractmethod
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitwright.networks.base import (
    Network,
    Pass,
    Weights,
    cross_entropy,
    init_linear,
    pack_batch_metrics,
    init_uniform,
)
from fitwright.operators.arrow_tasks import Arrays
from fitwright.operators.images import VARIANCE_FLOOR, ImageShape

NORM_MOMENTUM = 0.1


@dataclass(frozen=True)
class ImageClassifier(Network):
    """Three convolutional layers that downsample height and width by 4, then a dense `head`.

    The loss is class-weighted cross-entropy divided by the number of classes.
    """

    shape: ImageShape
    n_classes: int
    class_weights: tuple[float, ...] | None = None

    input_columns = ("pixels",)
    label_columns = ("label",)
    scoring_rows = 128
    # (output channels, kernel size, initialization gain) for each convolution.
    convolutions = ()

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        weights, n_in = {}, self.shape.channels
        for layer, (n_out, size, gain) in enumerate(self.convolutions, start=1):
            weights[f"conv{layer}.kernel"] = init_uniform(
                rng, (n_out, n_in, size, size), gain
            )
            n_in = n_out
        n_features = n_in * (self.shape.height // 4) * (self.shape.width // 4)
        # Zero-initialize the head so training starts from uniform probabilities, not random logits.
        return weights | init_linear(rng, "head", n_features, self.n_classes, gain=0.0)

    def features(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        """Return the head's input for each image, flattened in (channel, row, column) order."""
        images = batch["pixels"].reshape(-1, *self.shape).transpose(3, 1, 2, 0)
        maps = self._encode(
            ctx, np.ascontiguousarray(images, ctx.weights["conv1.kernel"].dtype)
        )
        ctx.on_way_back(lambda grad: grad.T.reshape(maps.shape))
        return maps.reshape(-1, maps.shape[-1]).T

    def outputs(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        """Return one row of class logits per image."""
        return ctx.linear("head", self.features(ctx, batch))

    def assess(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        logits = self.outputs(ctx, batch)
        labels = batch["label"]
        class_weights = np.array(
            self.class_weights or [1] * self.n_classes, logits.dtype
        )
        sample_weights = class_weights[labels] / self.n_classes
        losses, grad = cross_entropy(logits, labels)
        ctx.go_back(grad * (sample_weights[:, None] / len(labels)))
        return pack_batch_metrics(
            losses * sample_weights, (logits.argmax(axis=1) == labels).sum()
        )

    @abstractmethod
    def _encode(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        """Apply the layers before the head and return their feature maps."""


class PooledClassifier(ImageClassifier):
    """Classifier that downsamples with max pooling after batch normalization."""

    # Batch norm cancels the scale of the preceding kernel, so a small gain just raises its
    # effective learning rate. The large gain on the last kernel does the same for the head.
    convolutions = ((5, 3, 0.25), (9, 3, 0.25), (9, 3, 6.0))

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        initial_values = {"gamma": 1.0, "beta": 0.0, "mean": 0.0, "var": 1.0}
        return super().initial_weights(rng) | {
            f"norm{layer}.{param}": np.full(n_channels, value)
            for layer, (n_channels, *_) in enumerate(self.convolutions[:2], start=1)
            for param, value in initial_values.items()
        }

    def _encode(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        for layer in (1, 2):
            x = _batch_norm(
                ctx, f"norm{layer}", _convolve(ctx, f"conv{layer}", x, stride=1)
            )
            # Max pooling commutes with ReLU, so pool first to run ReLU on a quarter of the values.
            x = ctx.relu(_max_pool(ctx, x))
        return _convolve(ctx, "conv3", x, stride=1)


class StridedClassifier(ImageClassifier):
    """Classifier that downsamples with strided convolutions."""

    convolutions = ((5, 3, 1.0), (5, 4, 1.0), (10, 4, 1.0))

    def _encode(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        for layer, stride in enumerate((1, 2, 2), start=1):
            x = ctx.relu(_convolve(ctx, f"conv{layer}", x, stride))
        return x


def _convolve(ctx: Pass, name: str, x: np.ndarray, stride: int) -> np.ndarray:
    """Apply a 3x3 cross-correlation (4x4 for stride 2) with zero padding of 1 and no bias.

    Each output position is a separate matrix product, small enough to stay in the CPU cache.
    """
    kernel = ctx.weights[f"{name}.kernel"]
    n_out, n_in, size, _ = kernel.shape
    _, height, width, n_images = x.shape
    patches = _extract_patches(x, size, stride)
    is_first_layer = not ctx.way_back

    def backward(grad):
        if grad.strides[-1] != grad.itemsize:
            grad = np.ascontiguousarray(grad)
        dkernel = (grad.transpose(1, 2, 0, 3) @ patches.mT).sum(axis=(0, 1))
        ctx.gradients[f"{name}.kernel"] += dkernel.reshape(
            n_out, size, size, n_in
        ).swapaxes(1, 3)
        if is_first_layer:
            return None
        # Correlate the gradient with the flipped kernel, using one sub-kernel per stride phase.
        n_taps = size // stride
        flipped = kernel.reshape(n_out, n_in, n_taps, stride, n_taps, stride)[
            :, :, ::-1, :, ::-1
        ]
        phases = flipped.transpose(3, 5, 1, 4, 2, 0).reshape(
            stride, 1, stride * n_in, -1
        )
        dx = phases @ _extract_patches(grad, n_taps, 1)[:, None]
        dx = dx.reshape(stride * len(dx), -1, n_in, n_images).transpose(2, 0, 1, 3)
        return dx[:, stride - 1 :, stride - 1 :][:, :height, :width]

    ctx.on_way_back(backward)
    return (kernel.swapaxes(1, 3).reshape(n_out, -1) @ patches).transpose(2, 0, 1, 3)


def _extract_patches(x: np.ndarray, size: int, stride: int) -> np.ndarray:
    """Return an im2col matrix for each output row and column.

    Each matrix has one row per (window column, window row, channel) and one column per image.
    Windows in the same output row overlap in memory, so values are copied only once per row.
    """
    n_channels, height, width, n_images = x.shape
    n_rows = (height + 2 - size) // stride + 1
    strips = np.empty((n_rows, width + 2, size, n_channels, n_images), x.dtype)
    strips[:, 0] = strips[:, -1] = strips[0, :, 0] = strips[-1, :, -1] = 0
    for offset in range(size):
        start = int(offset == 0)
        rows = x.transpose(1, 2, 0, 3)[start * stride + offset - 1 :: stride][
            : n_rows - start
        ]
        strips[start : start + len(rows), 1:-1, offset] = rows
    windows = sliding_window_view(strips, size, axis=1)[:, ::stride].transpose(
        0, 1, 5, 2, 3, 4
    )
    return windows.reshape(*windows.shape[:2], -1, n_images)


def _batch_norm(ctx: Pass, name: str, x: np.ndarray) -> np.ndarray:
    """Normalize each channel with batch statistics in training and running statistics otherwise."""
    params = ("gamma", "beta", "mean", "var")
    gamma, beta, running_mean, running_var = (
        ctx.weights[f"{name}.{p}"][:, None] for p in params
    )
    shape, centred, variance = x.shape, x.copy().reshape(len(x), -1), running_var
    mean = centred.mean(axis=1, keepdims=True) if ctx.learning else running_mean
    centred -= mean
    if ctx.learning:
        variance = np.vecdot(centred, centred)[:, None] / centred.shape[1]
        running_mean += NORM_MOMENTUM * (mean - running_mean)
        running_var += NORM_MOMENTUM * (variance - running_var)
    inv_std = 1 / np.sqrt(variance + VARIANCE_FLOOR)

    def backward(grad):
        grad = grad.reshape(centred.shape)
        dbeta = grad.sum(axis=1, keepdims=True)
        dgamma = np.vecdot(grad, centred)[:, None] * inv_std
        ctx.gradients[f"{name}.gamma"] += dgamma[:, 0]
        ctx.gradients[f"{name}.beta"] += dbeta[:, 0]
        dx = np.multiply(centred, -dgamma * inv_std / centred.shape[1], out=centred)
        dx += grad
        dx -= dbeta / centred.shape[1]
        dx *= gamma * inv_std
        return dx.reshape(shape)

    ctx.on_way_back(backward)
    y = centred * (gamma * inv_std)
    y += beta
    return y.reshape(shape)


def _max_pool(ctx: Pass, x: np.ndarray) -> np.ndarray:
    """Apply 4x4 max pooling with stride 2, one channel at a time to stay in the CPU cache."""
    branches = [ctx.branch() for _ in x]
    ctx.on_way_back(lambda grad: np.stack(list(map(Pass.go_back, branches, grad))))
    return np.stack(
        [_max_pool_axis(b, _max_pool_axis(b, ch, 0), 1) for b, ch in zip(branches, x)]
    )


def _max_pool_axis(ctx: Pass, x: np.ndarray, axis: int) -> np.ndarray:
    """Max-pool along one axis with window 4, stride 2 and padding 1. Padding is never selected.

    Each window is split into two pairs, and adjacent windows share a pair. On ties, only the first
    maximum receives the gradient.
    """
    x = x.swapaxes(0, axis)
    left = x[1:-1:2]
    right = x[2::2]
    n_windows = len(x) // 2
    inner = slice(1, len(right) + 1)
    last = 2 * n_windows - 1
    pair_max = np.empty_like(x[: n_windows + 1])
    pair_max[0], pair_max[-1] = x[0], x[last]
    np.maximum(left, right, out=pair_max[inner])
    if ctx.learning:
        left_is_max = left >= right
        left_pair_is_max = pair_max[:-1] >= pair_max[1:]

    def backward(grad):
        grad = grad.swapaxes(0, axis)
        dpairs = np.zeros_like(pair_max)
        dx = np.empty_like(x)
        np.multiply(grad, left_pair_is_max, out=dpairs[:-1])
        dpairs[1:] += grad - dpairs[:-1]
        dx[0], dx[last] = dpairs[0], dpairs[-1]
        np.multiply(dpairs[inner], left_is_max, out=dx[1:-1:2])
        np.subtract(dpairs[inner], dx[1:-1:2], out=dx[2::2])
        return dx.swapaxes(0, axis)

    ctx.on_way_back(backward)
    return np.maximum(pair_max[:-1], pair_max[1:]).swapaxes(0, axis)
