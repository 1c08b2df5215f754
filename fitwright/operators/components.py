"""Principal component analysis (PCA) on standardized columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.values import sum_of
from fitwright.operators.scaling import Scaler, fit_standard
from fitwright.sources.small_tables import create_local_df


@dataclass(frozen=True)
class PrincipalComponents:
    """Fitted PCA model. Components are unit vectors whose largest-magnitude loading is positive."""

    scaler: Scaler
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], k: int = 2
    ) -> "PrincipalComponents":
        """Fit the top `k` components, imputing missing values with the column mean.

        Spark aggregates the correlation matrix, whose size depends only on the number of columns.
        """
        if not 0 < k <= len(columns):
            raise ValueError(f"k must lie between 1 and the {len(columns)} columns")
        scaler = fit_standard(df, columns, fill=True)
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        scaled = df.select(
            *(scaler.column(name).alias(f"z{i}") for i, name in enumerate(columns))
        )
        means = scaled.agg(
            *(F.avg(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs)
        ).first()
        correlation = np.zeros((len(columns), len(columns)))
        for (i, j), mean in zip(pairs, means):
            correlation[i, j] = correlation[j, i] = mean or 0.0

        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        loadings = eigenvectors.T[::-1][:k]
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        variance_ratios = eigenvalues[::-1][:k].clip(min=0) / (
            np.trace(correlation) or 1.0
        )
        return cls(scaler, loadings * np.sign(largest), variance_ratios)

    def transform(self, df: DataFrame) -> DataFrame:
        """Project each row onto the components, adding columns pc1, pc2 and so on."""
        scaled = [self.scaler.column(name) for name in self.scaler.scales]
        return df.withColumns(
            {
                f"pc{index}": sum_of(
                    value * weight for value, weight in zip(scaled, component)
                )
                for index, component in enumerate(self.loadings.tolist(), start=1)
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a row per component and column with the loading and explained variance ratio."""
        components = zip(self.loadings.tolist(), self.variance_shares.tolist())
        rows = [
            (index, name, loading, variance_ratio)
            for index, (component, variance_ratio) in enumerate(components, start=1)
            for name, loading in zip(self.scaler.scales, component)
        ]
        schema = "component_no int, column_name string, loading double, variance_share double"
        return create_local_df(spark, rows, schema).coalesce(1)
