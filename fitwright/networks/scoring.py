"""Applying networks to tables.

Weights are broadcast after a size check and rows stay in their partitions, so scoring shuffles
nothing and accepts streams. Arithmetic is in double precision, and no row depends on another.
Every function returns the `keep` columns beside its results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.networks.base import Network, Pass, Weights, softmax
from fitwright.networks.convolutional import ImageClassifier
from fitwright.networks.tabular import TabularNetwork
from fitwright.networks.transformer import Steps, Transformer
from fitwright.operators.arrow_tasks import SOURCE_ROW_COLUMN, Arrays, map_chunks
from fitwright.sources.weights import check_model_size

# Sentences are grouped by length among this many rows.
COMPLETION_ROWS = 1024


def network_outputs(
    df: DataFrame,
    network: TabularNetwork | ImageClassifier,
    weights: Weights,
    keep: Sequence[str],
) -> DataFrame:
    """`outputs`: the values of the last layer."""

    def compute(trip: Pass, batch: Arrays) -> Arrays:
        return {"outputs": network.outputs(trip, batch)}

    return _run_inference(df, network, weights, compute, keep, "outputs array<double>")


def classify(
    df: DataFrame,
    network: TabularNetwork | ImageClassifier,
    weights: Weights,
    keep: Sequence[str],
    labelled: bool = False,
) -> DataFrame:
    """`predicted_code`, the first class of highest score, and its `probability`.

    For `labelled` rows, `true_probability`, that of the class in `label`, is given instead.
    """
    compute = partial(_predict_classes, network, labelled)
    outputs = f"predicted_code int, {'true_probability' if labelled else 'probability'} double"
    return _run_inference(df, network, weights, compute, keep, outputs, labelled)


def classify_with_each(
    labelled: DataFrame,
    models: Mapping[str, tuple[ImageClassifier, Weights]],
    keep: Sequence[str],
) -> DataFrame:
    """Like `classify` with a row per `model_name`, in one scan of the input that all share."""
    shared = {
        name: _broadcast(labelled, weights) for name, (_, weights) in models.items()
    }
    networks = {name: network for name, (network, _) in models.items()}
    first = next(iter(networks.values()))

    def compute(chunk) -> Iterator[Arrays]:
        for name, network in networks.items():
            classes = _predict_classes(
                network, True, Pass(shared[name].value), network.arrays(chunk)
            )
            yield {"model_name": np.full(len(chunk), name), **classes}

    inputs = first.input_columns + first.label_columns
    outputs = "model_name string, predicted_code int, true_probability double"
    return map_chunks(labelled, compute, inputs, keep, outputs, first.scoring_rows)


def image_features(
    images: DataFrame, network: ImageClassifier, weights: Weights, keep: Sequence[str]
) -> DataFrame:
    """`features`: what the layers before the head make of each image."""

    def compute(trip: Pass, batch: Arrays) -> Arrays:
        return {"features": network.features(trip, batch)}

    return _run_inference(
        images, network, weights, compute, keep, "features array<double>"
    )


def score_next_tokens(
    sentences: DataFrame, network: Transformer, weights: Weights, keep: Sequence[str]
) -> DataFrame:
    """One row per input position: pos, target_code, target_probability and predicted_code.

    The scores of the whole vocabulary never leave the task.
    """

    def compute(trip: Pass, batch: Arrays) -> Arrays:
        steps = Steps(batch["tokens"])
        losses, predicted = network.next_words(trip, steps)
        return {
            SOURCE_ROW_COLUMN: steps.sentence,
            "pos": steps.pos,
            "target_code": steps.target_code,
            "target_probability": np.exp(-losses),
            "predicted_code": predicted,
        }

    outputs = (
        "pos int, target_code bigint, target_probability double, predicted_code bigint"
    )
    return _run_inference(sentences, network, weights, compute, keep, outputs)


def attention_table(
    sentences: DataFrame,
    network: Transformer,
    weights: Weights,
    keep: Sequence[str],
    layers: Sequence[int] | None = None,
) -> DataFrame:
    """Rows of layer_no, query_pos, key_pos and attention; by default the first and last block's.

    They leave a task in pieces, so its memory does not grow with the square of a sentence's length.
    """
    layers = sorted(set(layers or (0, network.n_layers - 1)))

    def compute(trip: Pass, batch: Arrays) -> Iterator[Arrays]:
        steps = Steps(batch["tokens"])
        for layer, queries, keys, attention in network.attention(trip, steps, layers):
            yield {
                SOURCE_ROW_COLUMN: steps.sentence[queries],
                "layer_no": np.full(len(queries), layer),
                "query_pos": steps.pos[queries],
                "key_pos": steps.pos[keys],
                "attention": attention,
            }

    outputs = "layer_no int, query_pos int, key_pos int, attention double"
    return _run_inference(sentences, network, weights, compute, keep, outputs)


def complete_sentences(
    sentences: DataFrame,
    network: Transformer,
    weights: Weights,
    keep: Sequence[str],
    length: int,
) -> DataFrame:
    """`new_tokens` that fill each sentence up to `length`, and the sum of their `log_probability`.

    Each new word is the likeliest after all earlier ones. Sentences need at least one token.
    """

    def compute(trip: Pass, batch: Arrays) -> Arrays:
        filled, log_probability = network.complete(trip, batch["tokens"], length)
        n_given = np.array([len(tokens) for tokens in batch["tokens"]])
        return {
            "filled": filled,
            "n_given": n_given,
            "log_probability": log_probability,
        }

    outputs = "filled array<bigint>, n_given int, log_probability double"
    # Completion multiplies small matrices, which is faster with weights laid out by column.
    dense = {
        name: np.asfortranarray(weights[name])
        for name in weights
        if name.endswith(".weight")
    }
    batched = replace(network, scoring_rows=COMPLETION_ROWS)
    completed = _run_inference(
        sentences, batched, weights | dense, compute, keep, outputs
    )
    new_tokens = F.slice("filled", F.col("n_given") + 1, length).alias("new_tokens")
    return completed.select(*keep, new_tokens, "log_probability")


def _predict_classes(
    network: Network, labelled: bool, trip: Pass, batch: Arrays
) -> Arrays:
    scores = network.outputs(trip, batch)
    predicted = scores.argmax(axis=1)
    name, shown = (
        ("true_probability", batch["label"]) if labelled else ("probability", predicted)
    )
    return {
        "predicted_code": predicted,
        name: softmax(scores)[np.arange(len(scores)), shown],
    }


def _broadcast(df: DataFrame, weights: Weights) -> Broadcast:
    check_model_size(sum(tensor.size for tensor in weights.values()))
    precise = {name: tensor.astype(np.float64) for name, tensor in weights.items()}
    return df.sparkSession.sparkContext.broadcast(precise)


def _run_inference(
    df: DataFrame,
    network: Network,
    weights: Weights,
    compute: Callable[[Pass, Arrays], Arrays | Iterator[Arrays]],
    keep: Sequence[str],
    outputs: str,
    labelled: bool = False,
) -> DataFrame:
    shared = _broadcast(df, weights)
    inputs = network.input_columns + (network.label_columns if labelled else ())

    def compute_chunk(chunk):
        return compute(Pass(shared.value), network.arrays(chunk))

    return map_chunks(df, compute_chunk, inputs, keep, outputs, network.scoring_rows)
