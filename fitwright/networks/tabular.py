"""Dense networks over standardized numeric features (`numbers`) and embedded category `codes`."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fitwright.networks.base import (
    HE_GAIN,
    Network,
    Pass,
    Weights,
    cross_entropy,
    init_linear,
    pack_batch_metrics,
)
from fitwright.operators.arrow_tasks import Arrays


@dataclass(frozen=True)
class TabularNetwork(Network):
    """Multilayer perceptron with categorical embeddings.

    `categories` maps each categorical feature, in input order, to its cardinality.
    """

    n_numbers: int
    categories: Mapping[str, int]
    n_outputs: int
    hidden: tuple[int, ...]
    embedding_width: int = 8

    input_columns = ("numbers", "codes")
    scoring_rows = 1024
    start_gain = 1.0

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        weights = {
            f"embed.{name}": rng.normal(0, 0.1, (size, self.embedding_width))
            for name, size in self.categories.items()
        }
        n_inputs = self.n_numbers + self.embedding_width * len(self.categories)
        for layer, sizes in enumerate(
            pairwise([n_inputs, *self.hidden, self.n_outputs]), start=1
        ):
            weights |= init_linear(rng, f"linear{layer}", *sizes, self.start_gain)
        return weights

    def outputs(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        """Run the forward pass and return one row of outputs per sample."""
        x = self._embed(ctx, batch)
        for layer in range(1, len(self.hidden) + 1):
            x = self._activate(ctx, ctx.linear(f"linear{layer}", x))
        return ctx.linear(f"linear{len(self.hidden) + 1}", x)

    @abstractmethod
    def _activate(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        """Apply the hidden-layer activation function."""

    def _embed(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        lookups = list(
            zip((f"embed.{name}" for name in self.categories), batch["codes"].T)
        )

        def backward(grad):
            embed_grads = grad[:, self.n_numbers :].reshape(
                len(grad), -1, self.embedding_width
            )
            for index, (name, codes) in enumerate(lookups):
                np.add.at(ctx.gradients[name], codes, embed_grads[:, index])

        ctx.on_way_back(backward)
        features = [
            batch["numbers"],
            *(ctx.weights[name][codes] for name, codes in lookups),
        ]
        return np.concatenate(
            features, axis=1, dtype=ctx.weights["linear1.weight"].dtype
        )


@dataclass(frozen=True)
class EmbeddingRegressor(TabularNetwork):
    """Regressor with ReLU activations, trained on standardized `targets` with Huber loss."""

    hidden: tuple[int, ...] = (200, 100)
    delta: float = 1.0

    label_columns = ("targets",)

    def assess(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        outputs = self.outputs(ctx, batch)
        errors = outputs - batch["targets"].astype(outputs.dtype)
        clipped = errors.clip(-self.delta, self.delta)
        ctx.go_back(clipped / errors.size)
        return pack_batch_metrics((clipped * (errors - clipped / 2)).mean(axis=1))

    def _activate(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        return ctx.relu(x)


@dataclass(frozen=True)
class EmbeddingClassifier(TabularNetwork):
    """Classifier with log-softmax activations, trained on `label` with unweighted cross-entropy."""

    hidden: tuple[int, ...] = (20, 10)

    label_columns = ("label",)
    # Plain gradient descent makes little progress with a smaller initialization gain.
    start_gain = HE_GAIN

    def assess(self, ctx: Pass, batch: Arrays) -> np.ndarray:
        logits = self.outputs(ctx, batch)
        labels = batch["label"]
        losses, grad = cross_entropy(logits, labels)
        ctx.go_back(grad / len(labels))
        predicted = logits.argmax(axis=1)
        confusion = np.bincount(
            labels * self.n_outputs + predicted, minlength=self.n_outputs**2
        )
        return pack_batch_metrics(losses, (predicted == labels).sum(), confusion)

    def _activate(self, ctx: Pass, x: np.ndarray) -> np.ndarray:
        return ctx.log_softmax(x)
