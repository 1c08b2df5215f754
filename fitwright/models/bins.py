"""Quantile binning of features, with bin indices bit-packed into a few integers per row."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitwright.operators.arrow_tasks import to_arrow
from fitwright.operators.ordering import add_running_totals
from fitwright.sources.workspace import checkpoint

_WORD_BITS = 63


def feature_entries(df: DataFrame) -> Column:
    """Convert the `features` array or vector to a struct of `width`, `indices` and `values`."""
    if isinstance(df.schema["features"].dataType, ArrayType):
        width = F.lit(None)
        indices = F.lit(None)
        values = F.col("features").cast("array<double>")
    else:
        vector = F.unwrap_udt("features")
        width = vector["size"]
        indices = vector["indices"]
        values = vector["values"]
    return F.struct(
        F.coalesce(width, F.size(values)).alias("width"),
        F.coalesce(indices, F.sequence(F.lit(0), F.size(values) - 1)).alias("indices"),
        values.alias("values"),
    )


class Bins:
    """Ascending `thresholds` per feature. A value's bin is the number of thresholds below it."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.thresholds = thresholds
        self.width = len(thresholds)
        sizes = [len(feature_thresholds) for feature_thresholds in thresholds]
        self.n_bins = max(sizes) + 1
        self._starts = np.cumsum([0, *sizes])
        self._edges = _feature_value_keys(
            np.arange(self.width).repeat(sizes), np.concatenate(thresholds)
        )
        bit_fields, word, shift = [], 0, 0
        for n_bits in map(int.bit_length, sizes):
            if shift + n_bits > _WORD_BITS:
                word, shift = word + 1, 0
            bit_fields.append((word, shift, 2**n_bits - 1))
            shift += n_bits
        self._places = np.array(bit_fields).T
        self.n_words = word + 1

    def codes(self, entries: Column) -> Column:
        """Bin a `feature_entries` column and pack each row into an array of `n_words` integers."""

        @F.arrow_udf("array<bigint>")
        def pack_bins(indices: pa.Array, values: pa.Array) -> pa.Array:
            words, shifts, _ = self._places
            zero_bins = self._find(np.arange(self.width), np.zeros(self.width))
            zero_codes = np.zeros(self.n_words, np.int64)
            np.add.at(zero_codes, words, zero_bins << shifts)
            features = indices.flatten().to_numpy()
            rows = np.arange(len(indices)).repeat(indices.value_lengths().to_numpy())
            bin_deltas = (
                self._find(features, values.flatten().to_numpy()) - zero_bins[features]
            )
            codes = np.tile(zero_codes, (len(indices), 1))
            np.add.at(codes, (rows, words[features]), bin_deltas << shifts[features])
            return to_arrow(codes)

        return pack_bins(entries["indices"], entries["values"])

    def read(
        self, codes: np.ndarray, rows: np.ndarray, features: np.ndarray | int
    ) -> np.ndarray:
        """Unpack the bin indices of the given rows and features from `codes`."""
        words, shifts, masks = self._places
        flat_idx = rows if self.n_words == 1 else rows * self.n_words + words[features]
        return codes.take(flat_idx) >> shifts[features] & masks[features]

    def _find(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        edge_idx = self._edges.searchsorted(_feature_value_keys(features, values))
        return np.minimum(edge_idx, self._starts[features + 1]) - self._starts[features]


def fit_bins(df: DataFrame, n_rows: int, width: int, max_bins: int) -> Bins:
    """Compute bin thresholds from the `entries` column.

    Each distinct value gets its own bin. Features with more than `max_bins` distinct values are
    binned at exact quantiles instead.
    """
    pairs = df.select(F.inline(F.arrays_zip("entries.indices", "entries.values")))
    nonzero = pairs.toDF("feature", "value").filter("value != 0")
    nonzero_counts = checkpoint(nonzero.groupBy("feature", "value").count())
    features = df.sparkSession.range(width).select(
        F.col("id").cast("int").alias("feature")
    )
    zero_counts = (
        features.withColumn("count", F.lit(n_rows))
        .union(nonzero_counts.select("feature", -F.col("count")))
        .groupBy("feature", F.lit(0.0).alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    counts = nonzero_counts.unionByName(zero_counts.filter("count > 0")).withColumn(
        "one", F.lit(1)
    )
    quantile = F.expr(f"before[0] * {max_bins} div total[0]")
    bin_idx = F.when(F.col("total")[1] <= max_bins, F.col("before")[1]).otherwise(
        quantile
    )
    midpoint = F.col("previous") / 2 + F.col("value") / 2
    threshold = F.when(midpoint < F.col("value"), midpoint).otherwise(F.col("previous"))
    ranked = add_running_totals(counts, ["feature"], "value", ["count", "one"])
    bin_edges = (
        ranked.filter(bin_idx > 0).groupBy("feature", bin_idx).agg(F.min(threshold))
    )
    thresholds = [[] for _ in range(width)]
    for feature, _, value in sorted(bin_edges.collect()):
        thresholds[feature].append(value)
    return Bins(thresholds)


def _feature_value_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (feature, value) pairs as complex numbers, which NumPy sorts lexicographically."""
    return np.stack([features, values], axis=1, dtype=np.float64).view(np.complex128)[
        :, 0
    ]
