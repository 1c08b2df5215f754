"""Operators for images stored in `pixels` as flat arrays in height, width, channel (HWC) order."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.vectors import has_no_nulls
from fitwright.operators.arrow_tasks import map_chunks, to_matrix
from fitwright.operators.history import running_averages
from fitwright.operators.splitting import assign_batches
from fitwright.sources.small_tables import collect_at_most

# Epsilon added to the variance before the square root, so a constant channel can be normalized.
VARIANCE_FLOOR = 1e-5
_CHUNK_IMAGES = 256


class ImageShape(NamedTuple):
    """The dimensions shared by all images in a table."""

    height: int
    width: int
    channels: int

    @property
    def n_values(self) -> int:
        """The length of a flattened image array."""
        return self.height * self.width * self.channels


def image_validation_error(shape: ImageShape) -> Column:
    """Return the validation error for `pixels`, or null if the image is valid."""
    return (
        F.when(F.col("pixels").isNull(), "no_pixels")
        .when(F.size("pixels") != shape.n_values, "wrong_size")
        .when(~has_no_nulls("pixels"), "null_pixel")
    )


def channel_first(
    images: DataFrame, shape: ImageShape, keep: Sequence[str]
) -> DataFrame:
    """Transpose pixels into a `channel_first` float array in CHW order, without rescaling."""

    def transpose_chunk(chunk):
        values = to_matrix(chunk["pixels"]).reshape(chunk.num_rows, -1, shape.channels)
        planes = np.ascontiguousarray(values.transpose(0, 2, 1), dtype=np.float32)
        return {"channel_first": planes.reshape(chunk.num_rows, -1)}

    output_schema = "channel_first array<float>"
    return map_chunks(
        images, transpose_chunk, ["pixels"], keep, output_schema, _CHUNK_IMAGES
    )


def image_moments(
    images: DataFrame, shape: ImageShape, keep: Sequence[str] = ()
) -> DataFrame:
    """Reduce each image to arrays of per-channel `means` and `variances`.

    All statistics are derived from these narrow rows, so pixels are never shuffled.
    """

    def compute_moments(chunk):
        values = to_matrix(chunk["pixels"]).reshape(chunk.num_rows, -1, shape.channels)
        planes = np.ascontiguousarray(values.transpose(0, 2, 1), dtype=np.float64)
        return {"means": planes.mean(axis=2), "variances": planes.var(axis=2)}

    output_schema = "means array<double>, variances array<double>"
    return map_chunks(
        images, compute_moments, ["pixels"], keep, output_schema, _CHUNK_IMAGES
    )


def channel_stats(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `image_moments` into per-channel n_images, mean and population variance."""
    channels = F.posexplode(F.arrays_zip("means", "variances")).alias(
        "channel", "image"
    )
    # All images are the same size, so total variance is within-image plus between-image variance.
    variance = F.avg("image.variances") + F.var_pop("image.means")
    return (
        moments.select(*by, channels)
        .groupBy(*by, "channel")
        .agg(
            F.count("*").alias("n_images"),
            F.avg("image.means").alias("mean"),
            variance.alias("variance"),
        )
    )


def normalize_channels(
    images: DataFrame,
    shape: ImageShape,
    stats: DataFrame,
    keep: Sequence[str],
    gamma: float = 1.0,
    beta: float = 0.0,
) -> DataFrame:
    """Compute `normalized` as gamma * (x - mean) / sqrt(variance + 1e-5) + beta, in HWC order.

    `stats` is the output of `channel_stats`, computed on these images or on an earlier dataset.
    """
    means = np.zeros(shape.channels)
    variances = np.ones(shape.channels)
    for row in collect_at_most(stats, shape.channels, "channels"):
        means[row.channel], variances[row.channel] = row.mean, row.variance
    n_pixels = shape.height * shape.width
    offsets = np.tile(means, n_pixels)
    scale_factors = np.tile(gamma / np.sqrt(variances + VARIANCE_FLOOR), n_pixels)

    def rescale(chunk):
        return {
            "normalized": (to_matrix(chunk["pixels"]) - offsets) * scale_factors + beta
        }

    return map_chunks(
        images, rescale, ["pixels"], keep, "normalized array<double>", _CHUNK_IMAGES
    )


def running_channel_stats(
    images: DataFrame,
    shape: ImageShape,
    id_column: str,
    batch_size: int,
    momentum: float = 0.1,
) -> DataFrame:
    """Compute batch normalization statistics per batch and channel, batching in ID order.

    Running means start at 0 and running variances at 1. A final batch of size 1 is dropped.
    """
    moments = image_moments(images, shape, keep=[id_column])
    batched = assign_batches(moments, [id_column], batch_size, seed=None)
    batch_stats = channel_stats(
        batched.filter(F.col("batch_no").isNotNull()), by=["batch_no"]
    )
    return running_averages(
        batch_stats.withColumnsRenamed({"mean": "batch_mean", "variance": "batch_var"}),
        keys=["channel"],
        step="batch_no",
        averages={
            "running_mean": ("batch_mean", 0.0),
            "running_var": ("batch_var", 1.0),
        },
        momentum=momentum,
    )
