"""Inference with saved image models. `weights` can point to a table saved by a training job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.networks.base import Weights
from fitwright.networks.convolutional import PooledClassifier, StridedClassifier
from fitwright.networks.scoring import classify, classify_with_each, image_features
from fitwright.operators.lookups import with_name
from fitwright.operators.metrics import class_weighted_loss, add_class_names
from fitwright.operators.ordering import top_k
from fitwright.plans.fruit.images import (
    N_CLASSES,
    SHAPE,
    get_invalid_images,
    has_valid_label,
    is_complete_image,
)
from fitwright.sources.tables import read_code_list, read_repartitioned, read_table
from fitwright.sources.weights import load_weights, read_weights
from fitwright.sources.workspace import ResultFolder

POOLED, STRIDED = "fruit_pooled", "fruit_strided"
NETWORKS = {
    POOLED: PooledClassifier(SHAPE, N_CLASSES),
    STRIDED: StridedClassifier(SHAPE, N_CLASSES),
}


def classify_fruit(
    images: DataFrame, model_name: str, model_weights: Weights, class_names: DataFrame
) -> DataFrame:
    """Return the predicted class code, name and probability for each complete image."""
    predictions = classify(
        images.filter(is_complete_image()),
        NETWORKS[model_name],
        model_weights,
        ["image_id"],
    )
    named_df = with_name(predictions, class_names, "predicted_code", "predicted_name")
    return named_df.select(
        "image_id", "predicted_code", "predicted_name", "probability"
    )


@job
def fruit_conv_features(
    spark: SparkSession, source: str, *, weights: str | None = None
) -> DataFrame:
    """Extract a feature vector from each complete image using the pooled network's backbone."""
    model_weights = load_weights(read_weights(spark, source, weights), POOLED)
    images = read_repartitioned(spark, source, "fruit_images").filter(
        is_complete_image()
    )
    return image_features(images, NETWORKS[POOLED], model_weights, ["image_id"])


@job
def fruit_strided_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    weights: str | None = None
) -> DataFrame:
    """Classify each complete image with the strided network.

    Writes the result to `predictions` and invalid images to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "fruit_strided_scoring")
    images = read_repartitioned(spark, source, "fruit_images")
    results.write("quarantine", get_invalid_images(images))
    model_weights = load_weights(read_weights(spark, source, weights), STRIDED)
    class_names = read_code_list(spark, source, "fruit")
    return results.write(
        "predictions", classify_fruit(images, STRIDED, model_weights, class_names)
    )


@job
def fruit_checkpoint_evaluation(
    spark: SparkSession, source: str, *, weights: str | None = None
) -> DataFrame:
    """Compare the two networks by accuracy and by the class-weighted loss they are trained on."""
    weights_df = read_weights(spark, source, weights)
    images = read_repartitioned(spark, source, "fruit_images").filter(
        is_complete_image() & has_valid_label()
    )
    labelled_df = images.withColumnRenamed("class_code", "label")
    models = {
        name: (network, load_weights(weights_df, name))
        for name, network in NETWORKS.items()
    }
    losses = class_weighted_loss(
        classify_with_each(labelled_df, models, ["label"]),
        label="label",
        prediction="predicted_code",
        probability="true_probability",
        n_classes=N_CLASSES,
        weigh_within=["model_name"],
    )
    return losses.select(
        "model_name",
        F.col("n_samples").alias("n_images"),
        "n_correct",
        (F.col("n_correct") / F.col("n_samples")).alias("accuracy"),
        "weighted_loss",
    )


@job
def fruit_prediction_samples(
    spark: SparkSession, source: str, *, n_images: int = 9, weights: str | None = None
) -> DataFrame:
    """Return the actual and predicted class names for the first `n_images` labelled images."""
    images = read_table(spark, source, "fruit_images").filter(
        is_complete_image() & has_valid_label()
    )
    model_weights = load_weights(read_weights(spark, source, weights), POOLED)
    sample_images = top_k(images, ["image_id"], n_images)
    predictions = classify(
        sample_images, NETWORKS[POOLED], model_weights, ["image_id", "class_code"]
    )
    return format_predictions(predictions, read_code_list(spark, source, "fruit"))


def format_predictions(predictions: DataFrame, class_names: DataFrame) -> DataFrame:
    """Return each image's actual and predicted class names and whether they match."""
    named_df = add_class_names(predictions, "class_code", "predicted_code", class_names)
    return named_df.select("image_id", "real_name", "predicted_name", "is_correct")
