"""Random forests, plus MLlib-backed gradient-boosted trees and kernel SVMs.

All train on `features`, an array of doubles with no missing values, and a label column of class
indices below `n_classes`. Forests also accept sparse vectors. A classifier fitted on empty input
predicts class 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitwright.functions.values import as_column
from fitwright.functions.vectors import argmax
from fitwright.models.forest_nodes import IMPURITIES
from fitwright.models.forest_trees import ForestTrees
from fitwright.operators.arrow_tasks import to_arrow, to_matrix
from fitwright.session import run_concurrently
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.workspace import ResultFolder, checkpoint

# Maximum supported tree depth in a forest.
FOREST_DEPTH = 30
# Default number of quantile bins per feature, which provide the ensembles' candidate splits.
MAX_BINS = 256
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Forest:
    """A random forest with bootstrap sampling and sqrt(n_features) candidate features per split."""

    model: ForestTrees | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_columns: Sequence[str],
        label: str,
        n_classes: int,
        n_trees: int = 100,
        impurity: str = "gini",
        max_depth: int = FOREST_DEPTH,
        seed: int = 0,
        max_bins: int = MAX_BINS,
    ) -> "Forest":
        """Grow the trees until their leaves are pure or reach `max_depth`.

        A single hash-based shuffle makes partitioning and row order deterministic, so bootstrap
        samples are independent of input order and cluster size.
        """
        if impurity.lower() not in IMPURITIES:
            raise ValueError(f"the impurity must be one of {', '.join(IMPURITIES)}")
        if n_trees < 1 or max_bins < 2 or not 0 <= max_depth <= FOREST_DEPTH:
            raise ValueError(
                f"a forest needs a tree, two bins and a depth of 0 to {FOREST_DEPTH}"
            )
        ids = list(map(as_column, id_columns))
        label_args = (as_column(label), max(n_classes, 2))
        tree_params = {
            "n_trees": n_trees,
            "impurity": impurity.lower(),
            "max_depth": max_depth,
        }
        return cls(
            ForestTrees.fit(df, ids, *label_args, max_bins, seed=seed, **tree_params)
        )

    def probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of class probabilities."""
        if self.model is None:
            return df.withColumn(output_col, F.array(F.lit(1.0), F.lit(0.0)))
        return self.model.probabilities(df, output_col)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the most probable class."""
        return self.probabilities(df, output_col).withColumn(
            output_col, argmax(output_col)
        )

    def save(self, folder: ResultFolder) -> None:
        """Save the forest to `folder`."""
        if has_trees := self.model is not None:
            self.model.save(folder)
        folder.write(
            "contents",
            create_local_df(folder.spark, [(has_trees,)], "has_trees boolean"),
        )

    @classmethod
    def load(cls, folder: ResultFolder) -> "Forest":
        """Load a forest written by `save`."""
        return cls(
            ForestTrees.load(folder)
            if folder.read("contents").first().has_trees
            else None
        )


@dataclass(frozen=True)
class MarginClassifier:
    """A single binary model for two classes, or one-vs-rest models for more.

    If `frequencies` is set, `features` is mapped to random Fourier features before scoring.
    """

    models: Sequence[Model]
    frequencies: np.ndarray | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the class that has the largest margin."""
        scored = _with_vector(df, _expand_features(self.frequencies))
        margins = [F.lit(0.0)] if len(self.models) < 2 else []
        for i, model in enumerate(self.models):
            scored = _score(model, scored, "rawPredictionCol", f"_margins{i}")
            margins.append(vector_to_array(f"_margins{i}")[1])
        return scored.select(
            *map(as_column, df.columns), argmax(F.array(*margins)).alias(output_col)
        )

    def save(self, folder: ResultFolder) -> None:
        """Save the models and frequencies to `folder`."""
        _save_models(folder, self.models)
        rows = [(None if self.frequencies is None else self.frequencies.tolist(),)]
        folder.write(
            "waves",
            create_local_df(folder.spark, rows, "frequencies array<array<double>>"),
        )

    @classmethod
    def load(cls, folder: ResultFolder) -> "MarginClassifier":
        """Load a classifier written by `save`."""
        (frequencies,) = folder.read("waves").first()
        return cls(_load_models(folder), frequencies and np.array(frequencies))


def fit_boosted_trees(
    df: DataFrame,
    label: str,
    n_classes: int,
    n_trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = 0,
    max_bins: int = MAX_BINS,
) -> MarginClassifier:
    """Fit gradient-boosted trees with logistic loss, using `n_trees` per binary model."""
    weighted_df, _ = _deduplicate_with_weights(df, label)
    booster = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=max_bins,
        weightCol="weight",
        seed=seed,
    )
    return _fit_one_vs_rest(booster, weighted_df, n_classes, None)


def fit_kernel_svm(
    df: DataFrame,
    label: str,
    n_classes: int,
    stddevs: Sequence[float],
    c: float = 1.0,
    gamma: float | None = None,
    n_frequencies: int = 128,
    seed: int = 0,
) -> MarginClassifier:
    """Fit an approximate RBF-kernel SVM on features scaled by their `stddevs`.

    An exact kernel compares all pairs of rows. Instead, a linear SVM is trained on random Fourier
    features (Rahimi and Recht, 2007), whose dot products approximate exp(-gamma * distance ** 2).
    Distances do not depend on the features' means. `gamma` defaults to 1 / number of features.
    """
    scales = np.sqrt(2 * (gamma or 1 / len(stddevs))) / np.array(stddevs)[:, None]
    frequencies = np.random.default_rng(seed).normal(
        0, scales, (len(stddevs), n_frequencies)
    )
    weighted_df, n_rows = _deduplicate_with_weights(df, label)
    svm = LinearSVC(
        regParam=1 / (c * max(n_rows, 1)),
        standardization=False,
        tol=1e-4,
        weightCol="weight",
    )
    return _fit_one_vs_rest(svm, weighted_df, n_classes, frequencies)


def _expand_features(frequencies: np.ndarray | None) -> Column:
    """Return `features`, mapped to random Fourier features if `frequencies` is given."""

    @F.arrow_udf("array<double>")
    def fourier_features(features: pa.Array) -> pa.Array:
        angles = to_matrix(features) @ frequencies
        return to_arrow(
            np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])
        )

    return F.col("features") if frequencies is None else fourier_features("features")


def _save_models(folder: ResultFolder, models: Sequence[Model]) -> None:
    """Save MLlib models under a unique name, then point the `current` table to it."""
    name = f"models-{uuid4().hex}" if models else None
    if name:
        PipelineModel(list(models)).save(folder.path(name))
    folder.write("current", create_local_df(folder.spark, [(name,)], "name string"))


def _load_models(folder: ResultFolder) -> list[Model]:
    (name,) = folder.read("current").first()
    return (
        PipelineModel.read().session(folder.spark).load(folder.path(name)).stages
        if name
        else []
    )


def _deduplicate_with_weights(
    df: DataFrame, label: str, min_rows_per_task: int = 20_000
) -> tuple[DataFrame | None, int]:
    """Deduplicate rows and weight each by its count, which preserves a summed loss.

    Partitioning and row order are deterministic, and the partition count is limited to avoid
    undersized tasks on each training pass. Also returns the row count before deduplication.
    """
    keys = ["features", "_label"]
    labeled_df = df.withColumn("_label", as_column(label))
    weighted_df = checkpoint(
        labeled_df.groupBy(*keys).agg(F.count("*").alias("weight"))
    )
    n_distinct, n_rows = weighted_df.agg(F.count("*"), F.sum("weight")).first()
    if not n_distinct:
        return None, 0
    parallelism = min(
        n_distinct // min_rows_per_task, df.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = max(parallelism, ceil(n_distinct / MAX_ROWS_PER_TASK), 2)
    return (
        checkpoint(
            weighted_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
        ),
        n_rows,
    )


def _fit_one_vs_rest(
    estimator: Estimator,
    weighted_df: DataFrame | None,
    n_classes: int,
    frequencies: np.ndarray | None,
) -> MarginClassifier:
    if weighted_df is None or n_classes < 2:
        return MarginClassifier(())
    vectors = array_to_vector(_expand_features(frequencies)).alias("features")

    def fit_class(code: int) -> Model:
        train_df = weighted_df.select(
            vectors, "weight", _label(F.col("_label") == code, 2)
        )
        return estimator.copy().fit(train_df)

    fit_jobs = [
        partial(fit_class, code)
        for code in ([1] if n_classes == 2 else range(n_classes))
    ]
    return MarginClassifier(
        run_concurrently(weighted_df.sparkSession, fit_jobs), frequencies
    )


def _label(code: Column, n_classes: int) -> Column:
    """Build a label column whose metadata gives MLlib the class count, even if some are absent."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return code.cast("double").alias("label", metadata=metadata)


def _with_vector(df: DataFrame, features: Column) -> DataFrame:
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return df.withColumn("_vector", array_to_vector(features) if is_array else features)


def _score(
    model: Model, df: DataFrame, output_param: str, output_col: str
) -> DataFrame:
    """Apply a model to `_vector`, adding only the output column selected by `output_param`."""
    outputs = filter(
        model.hasParam, ("predictionCol", "rawPredictionCol", "probabilityCol")
    )
    overrides = {
        **dict.fromkeys(outputs, ""),
        "featuresCol": "_vector",
        output_param: output_col,
    }
    return model.transform(
        df, {model.getParam(param): value for param, value in overrides.items()}
    )
