"""What the training and scoring jobs need to know about a network."""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fitwright.operators.arrow_tasks import Arrays, to_matrix

Weights = dict[str, np.ndarray]

# The gain of `uniform_start` that keeps the variance of a ReLU layer's input (He et al., 2015).
HE_GAIN = 6**0.5


class Pass:
    """One mini-batch on its way through a network.

    When `gradients` is given the network is learning, and each layer leaves behind a step that
    turns the gradient of its output into those of its weights and of its input.
    """

    def __init__(
        self,
        weights: Weights,
        gradients: Weights | None = None,
        rng: np.random.Generator | None = None,
    ):
        self.weights = weights
        self.gradients = gradients
        self.rng = rng
        self.learning = gradients is not None
        self.way_back: list[Callable] = []

    def branch(self) -> "Pass":
        """A side path over the same weights, with a way back of its own."""
        return Pass(self.weights, self.gradients, self.rng)

    def on_way_back(self, step: Callable) -> None:
        """Remember a layer's gradient step, if learning."""
        if self.learning:
            self.way_back.append(step)

    def go_back(self, slope: np.ndarray) -> np.ndarray:
        """Add to `gradients`, given the slope of the loss at the last output."""
        while self.way_back:
            slope = self.way_back.pop()(slope)
        return slope

    def linear(self, name: str, x: np.ndarray) -> np.ndarray:
        """A dense layer on a matrix with one row per sample."""
        weight = self.weights[f"{name}.weight"]

        def back(slope):
            self.gradients[f"{name}.weight"] += slope.T @ x
            self.gradients[f"{name}.bias"] += slope.sum(axis=0)
            return slope @ weight

        self.on_way_back(back)
        y = x @ weight.T
        y += self.weights[f"{name}.bias"]
        return y

    def relu(self, x: np.ndarray) -> np.ndarray:
        """Zero for negative values."""
        self.on_way_back(lambda slope: slope * (x > 0))
        return np.maximum(x, 0)

    def log_softmax(self, x: np.ndarray) -> np.ndarray:
        """Log-softmax as an activation between layers."""
        y = log_softmax(x)
        self.on_way_back(
            lambda slope: slope - np.exp(y) * slope.sum(axis=1, keepdims=True)
        )
        return y


class Network(ABC):
    """An architecture and its loss. It holds no weights, so it is cheap to send to tasks."""

    input_columns: tuple[str, ...]
    label_columns: tuple[str, ...]
    # How many rows to score at once: enough to vectorize, few enough to stay in the CPU's cache.
    scoring_rows: int

    @abstractmethod
    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Fresh weights by tensor name."""

    @abstractmethod
    def assess(self, trip: Pass, batch: Arrays) -> np.ndarray:
        """Run a labelled mini-batch, go back through it if learning, and return its `tally`."""

    def arrays(self, chunk: pa.RecordBatch) -> Arrays:
        """The network's columns of an Arrow batch, as arrays with one entry per row."""
        return {
            name: (
                to_matrix(column)
                if pa.types.is_nested(column.type)
                else column.to_numpy()
            )
            for name, column in zip(chunk.schema.names, chunk.columns)
            if name in self.input_columns + self.label_columns
        }


def pack_batch_metrics(
    losses: np.ndarray, n_correct: float = np.nan, confusion=()
) -> np.ndarray:
    """Sums that add up over batches: samples, loss, correct predictions and confusion cells."""
    return np.array([len(losses), losses.sum(dtype=np.float64), n_correct, *confusion])


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Log-probabilities along the last axis, finite for huge scores."""
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    result = scores - scores.max(axis=-1, keepdims=True)
    np.exp(result, out=result)
    result /= result.sum(axis=-1, keepdims=True)
    return result


def cross_entropy(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's -ln p(label), and its slope at the row's scores."""
    rows = np.arange(len(labels))
    slope = scores - scores.max(axis=1, keepdims=True)
    own_scores = slope[rows, labels]
    np.exp(slope, out=slope)
    totals = slope.sum(axis=1)
    slope *= 1 / totals[:, None]
    slope[rows, labels] -= 1
    return np.log(totals) - own_scores, slope


def init_uniform(
    rng: np.random.Generator, shape: tuple[int, ...], gain: float
) -> np.ndarray:
    """Random weights within gain / sqrt(inputs per output) of zero."""
    bound = gain / np.sqrt(np.prod(shape[1:]))
    return rng.uniform(-bound, bound, shape)


def init_linear(
    rng: np.random.Generator, name: str, n_in: int, n_out: int, gain: float = 1.0
) -> Weights:
    """The tensors of a fresh dense layer."""
    weight = init_uniform(rng, (n_out, n_in), gain)
    return {f"{name}.weight": weight, f"{name}.bias": np.zeros(n_out)}
