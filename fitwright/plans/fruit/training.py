"""Image classifier training with a class-balanced loss (equal total weight per class)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.networks.scoring import classify
from fitwright.networks.training import Schedule, Trainer
from fitwright.operators.images import image_validation_error
from fitwright.operators.metrics import class_weights
from fitwright.operators.ordering import top_k
from fitwright.operators.splitting import TEST, in_split, stratified_split
from fitwright.plans.fruit.images import (
    N_CLASSES,
    SHAPE,
    has_valid_label,
    is_complete_image,
)
from fitwright.plans.fruit.scoring import NETWORKS, POOLED, STRIDED, format_predictions
from fitwright.sources.small_tables import collect_at_most
from fitwright.sources.tables import read_code_list, read_table
from fitwright.sources.weights import build_weights_table
from fitwright.sources.workspace import ResultFolder, checkpoint


@job
def train_fruit_network(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model_name: str,
    epochs: int = 99,
    batch_size: int = 128,
    learning_rate: float = 0.0001,
    max_steps: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Train `model_name` (fruit_pooled or fruit_strided) on a stratified 70% of the images.

    Writes the loss and accuracy `history`, the `weights`, `predictions` for all valid images and
    nine test `samples` with class names. Invalid images go to `quarantine`.
    """
    if model_name not in NETWORKS:
        raise ValueError(
            f"the model must be one of {', '.join(NETWORKS)}, not {model_name!r}"
        )
    results = ResultFolder.open(spark, output, "train_fruit_network")
    images = read_table(spark, source, "fruit_images")
    reason = F.coalesce(
        image_validation_error(SHAPE), F.when(~has_valid_label(), "invalid_label")
    )
    results.write(
        "quarantine", images.filter(reason.isNotNull()).withColumn("reason", reason)
    )

    valid_df = images.filter(is_complete_image() & has_valid_label())
    # Counting and splitting take several scans, so checkpoint the labels to avoid rereading pixels.
    labels = checkpoint(valid_df.select("image_id", "class_code"))
    split_df = stratified_split(
        valid_df, ["image_id"], "class_code", 0.7, seed, index=labels
    )
    network = replace(
        NETWORKS[model_name], class_weights=_compute_class_weights(labels)
    )
    schedule = Schedule(
        epochs, batch_size, learning_rate, max_steps=max_steps, seed=seed
    )
    examples = split_df.withColumn("label", F.col("class_code"))
    trainer = Trainer(network, examples, ["image_id"], schedule)
    fit_result = trainer.fit()

    results.write("history", fit_result.history_table(spark).drop("confusion"))
    results.write("weights", build_weights_table(spark, model_name, fit_result.weights))
    passthrough_cols = ["image_id", "class_code", "split"]
    predictions = classify(
        trainer.examples, network, fit_result.weights, passthrough_cols, labelled=True
    )
    saved_predictions = results.write("predictions", predictions)
    test_samples = top_k(saved_predictions.filter(in_split(TEST)), ["image_id"], 9)
    results.write(
        "samples",
        format_predictions(test_samples, read_code_list(spark, source, "fruit")),
    )
    return saved_predictions


@job
def fruit_pooled_cnn_training(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train the network with batch normalization and max-pooling."""
    return train_fruit_network(spark, source, output, model_name=POOLED)


@job
def fruit_strided_cnn_training(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train the network with strided convolutions."""
    return train_fruit_network(spark, source, output, model_name=STRIDED)


def _compute_class_weights(labels: DataFrame) -> tuple[float, ...]:
    weights = class_weights(labels, "class_code").select("class_code", "class_weight")
    weight_by_class = dict(collect_at_most(weights, N_CLASSES, "classes"))
    return tuple(weight_by_class.get(code, 0.0) for code in range(N_CLASSES))
