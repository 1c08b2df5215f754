"""Neural network weights as a table of model_name, tensor_name, shape and flattened weights."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.sources.small_tables import create_local_df
from fitwright.sources.tables import read_side_table

WEIGHTS_SCHEMA = (
    "model_name string, tensor_name string, shape array<int>, weights array<float>"
)
# Every task holds a full model copy, so larger models are rejected before collect or broadcast.
MAX_WEIGHTS = 16_000_000


def check_model_size(n_weights: int) -> None:
    """Raise ValueError if a model is too large to copy to every task."""
    if n_weights > MAX_WEIGHTS:
        raise ValueError(f"a model may have {MAX_WEIGHTS:,} weights, not {n_weights:,}")


def build_weights_table(
    spark: SparkSession, model_name: str, weights: Mapping[str, np.ndarray]
) -> DataFrame:
    """Build a table with one row per tensor, flattened to float32 in row-major order."""
    rows = [
        (model_name, name, np.shape(tensor), np.asarray(tensor, np.float32).ravel())
        for name, tensor in weights.items()
    ]
    return create_local_df(spark, rows, WEIGHTS_SCHEMA).coalesce(1)


def read_weights(
    spark: SparkSession, source: str, path: str | None = None
) -> DataFrame:
    """Read the weights table at `path`, defaulting to the source's `model_weights` table."""
    return (
        spark.read.parquet(path)
        if path
        else read_side_table(spark, source, "model_weights")
    )


def load_weights(
    df: DataFrame, model_name: str, tensor_names: Sequence[str] | None = None
) -> dict[str, np.ndarray]:
    """Collect a model's tensors into a dict keyed by name, optionally limited to `tensor_names`."""
    model_df = df.filter(F.col("model_name") == model_name)
    if tensor_names is not None:
        model_df = model_df.filter(F.col("tensor_name").isin(list(tensor_names)))
    n_weights = model_df.agg(F.sum(F.array_size("weights"))).first()[0]
    if n_weights is None:
        raise KeyError(f"no weights are stored for the model {model_name}")
    check_model_size(n_weights)
    tensors = model_df.select("tensor_name", "shape", "weights").toArrow()
    return {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(*tensors.columns)
    }


def get_tensor_shape(df: DataFrame, model_name: str, tensor_name: str) -> list[int]:
    """Return a tensor's shape without collecting its values."""
    row = _filter_tensor(df, model_name, tensor_name).select("shape").first()
    if row is None:
        raise KeyError(f"the model {model_name} has no tensor {tensor_name}")
    return row["shape"]


def build_embedding_table(
    df: DataFrame, model_name: str, tensor_name: str
) -> DataFrame:
    """Explode an embedding tensor into a lookup table of code and vector."""
    n_codes = F.col("shape")[0]
    dim = F.col("shape")[1]
    vectors = F.transform(
        F.sequence(F.lit(0), n_codes - 1),
        lambda code: F.slice("weights", code * dim + 1, dim),
    )
    exploded_vectors = F.posexplode(vectors.cast("array<array<double>>")).alias(
        "code", "vector"
    )
    return _filter_tensor(df, model_name, tensor_name).select(exploded_vectors)


def _filter_tensor(df: DataFrame, model_name: str, tensor_name: str) -> DataFrame:
    return df.filter(
        (F.col("model_name") == model_name) & (F.col("tensor_name") == tensor_name)
    )
