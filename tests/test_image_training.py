"""Tests for the optimizations that reduce the cost of an image training step."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from fitwright.networks import convolutional
from fitwright.networks.base import Pass
from fitwright.operators.arrow_tasks import pack_partitions, unpacked
from fitwright.operators.images import ImageShape


def measure_step_peak_memory_mb(network_cls) -> float:
    network = network_cls(ImageShape(28, 28, 3), 67)
    rng = np.random.default_rng(0)
    weights = {
        name: np.float32(tensor)
        for name, tensor in network.initial_weights(rng).items()
    }
    tape = Pass(
        weights, {name: np.zeros_like(tensor) for name, tensor in weights.items()}
    )
    batch = {
        "pixels": rng.integers(0, 256, (128, 2352)),
        "label": rng.integers(0, 67, 128),
    }
    tracemalloc.start()
    try:
        network.assess(tape, batch)
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_pooled_classifier_step_does_not_copy_every_window():
    assert measure_step_peak_memory_mb(convolutional.PooledClassifier) < 20


def test_max_pool_routes_gradient_to_first_maximum_in_each_window():
    rng, tape = np.random.default_rng(0), Pass({}, {})
    feature_maps = rng.integers(-3, 0, (2, 7, 6, 3)) * 1.0
    grad_output = rng.normal(size=(2, 3, 3, 3))
    pooled = convolutional._max_pool(tape, feature_maps)
    padded = np.pad(
        feature_maps, ((0, 0), (1, 1), (1, 1), (0, 0)), constant_values=-np.inf
    )
    expected = np.zeros_like(padded)
    for channel, row, column, image in np.ndindex(grad_output.shape):
        window = padded[
            channel, 2 * row : 2 * row + 4, 2 * column : 2 * column + 4, image
        ]
        column_offset, row_offset = divmod(window.T.argmax(), 4)
        index = channel, row, column, image
        expected[
            channel, 2 * row + row_offset, 2 * column + column_offset, image
        ] += grad_output[index]
        assert pooled[index] == window.max()
    np.testing.assert_allclose(
        tape.go_back(grad_output), expected[:, 1:-1, 1:-1], atol=1e-12
    )


def test_strided_classifier_step_does_not_copy_every_window():
    assert measure_step_peak_memory_mb(convolutional.StridedClassifier) < 20


def test_packing_preserves_partitioning_and_row_order(spark):
    pixels = F.array_repeat(F.col("id").cast("smallint"), 2352)
    images = (
        spark.range(600, numPartitions=3)
        .filter("id >= 200")
        .withColumn("pixels", pixels)
    )
    restored = pack_partitions(images).mapInArrow(unpacked, images.schema)
    before, after = (
        df.withColumn("part", F.spark_partition_id()) for df in (images, restored)
    )
    assert after.collect() == before.collect()
    assert 2 < pack_partitions(images).count() < 20
