"""Samples stored as a feature matrix and targets, for exchange with other ML tools.

Each Parquet row contains IDs, labels and a `features` array with the categorical codes first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.values import as_column


def to_labeled_samples(
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    targets: Sequence[str],
) -> DataFrame:
    """Select the ID columns and assemble `features` and `targets` into arrays of doubles."""
    arrays = [
        F.array(*(as_column(column).cast("double") for column in columns)).alias(name)
        for name, columns in (("features", features), ("targets", targets))
    ]
    return df.select(*map(as_column, id_columns), *arrays)


def read_labeled(spark: SparkSession, path: str, n_categorical: int) -> DataFrame:
    """Read samples, splitting `features` into `codes` (the first `n_categorical`) and `numbers`."""
    features = F.col("features")
    samples = spark.read.parquet(path).withColumns(
        {
            "codes": F.slice(features, 1, n_categorical).cast("array<int>"),
            "numbers": F.slice(features, n_categorical + 1, F.size(features)).cast(
                "array<double>"
            ),
        }
    )
    return samples.drop("features")
