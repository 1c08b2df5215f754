"""Fruit image preprocessing: tensor conversion, normalization, class weights and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.vectors import one_hot_label
from fitwright.operators.images import (
    channel_first,
    channel_stats,
    image_moments,
    normalize_channels,
    running_channel_stats,
)
from fitwright.operators.lookups import with_name
from fitwright.operators.metrics import class_weights
from fitwright.operators.splitting import stratified_split
from fitwright.plans.fruit.images import (
    N_CLASSES,
    SHAPE,
    get_invalid_images,
    is_complete_image,
)
from fitwright.sources.tables import read_code_list, read_repartitioned, read_table
from fitwright.sources.workspace import ResultFolder


@job
def fruit_image_tensors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert complete images to channel-first float tensors with one-hot labels.

    Writes the result to `tensors` and invalid images to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "fruit_image_tensors")
    images = read_repartitioned(spark, source, "fruit_images")
    results.write("quarantine", get_invalid_images(images))
    tensors = channel_first(
        images.filter(is_complete_image()), SHAPE, ["image_id", "class_code"]
    )
    one_hot = one_hot_label("class_code", N_CLASSES).alias("one_hot")
    return results.write(
        "tensors", tensors.select("image_id", "channel_first", one_hot)
    )


@job
def fruit_channel_normalization(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize complete images using the dataset's per-channel mean and variance.

    Writes `channel_stats` so that `normalize_channels` can apply them to new images.
    """
    results = ResultFolder.open(spark, output, "fruit_channel_normalization")
    images = read_repartitioned(spark, source, "fruit_images").filter(
        is_complete_image()
    )
    stats = results.write("channel_stats", channel_stats(image_moments(images, SHAPE)))
    return normalize_channels(images, SHAPE, stats, keep=["image_id"])


@job
def fruit_running_channel_stats(
    spark: SparkSession, source: str, *, batch_size: int = 128, momentum: float = 0.1
) -> DataFrame:
    """Compute each channel's running mean and variance over batches ordered by image ID."""
    images = read_repartitioned(spark, source, "fruit_images").filter(
        is_complete_image()
    )
    stats = running_channel_stats(images, SHAPE, "image_id", batch_size, momentum)
    return stats.withColumn("n_images", F.col("n_images").cast("int"))


@job
def fruit_class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute the image count and inverse-frequency loss weight for each class."""
    weights = class_weights(read_table(spark, source, "fruit_images"), "class_code")
    named_df = with_name(
        weights, read_code_list(spark, source, "fruit"), "class_code", "class_name"
    )
    n_images = F.col("n_rows").alias("n_images")
    return named_df.select("class_code", "class_name", n_images, "class_weight")


@job
def fruit_stratified_split(
    spark: SparkSession, source: str, *, train_size: float = 0.7, seed: int = 0
) -> DataFrame:
    """Split labelled images into train and test sets of exact size, stratified by class."""
    labels = read_table(spark, source, "fruit_images").select("image_id", "class_code")
    return stratified_split(labels, ["image_id"], "class_code", train_size, seed)
