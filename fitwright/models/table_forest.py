"""Random forest for raw tables, fitted and saved with its imputation and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.models.classifiers import Forest
from fitwright.operators.encoding import Levels, OneHot
from fitwright.operators.scaling import Scaler, fit_fill
from fitwright.operators.selection import (
    get_columns_of_kind,
    get_feature_columns,
    require_columns,
)
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.workspace import ResultFolder

MAX_INDICATORS = 20_000


@dataclass(frozen=True)
class TableFeatures:
    """Assembles numeric and text columns into a sparse `features` vector for a forest."""

    fills: Scaler
    one_hot: OneHot

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "TableFeatures":
        """Compute the means of the numeric columns and the category levels of all others."""
        numeric_columns = [
            name for name in get_columns_of_kind(df, "numeric") if name in columns
        ]
        text_columns = [name for name in columns if name not in numeric_columns]
        one_hot = OneHot(Levels.fit(df, text_columns))
        if one_hot.width > MAX_INDICATORS:
            max_cardinality_column = max(text_columns, key=one_hot.levels.n_levels)
            raise ValueError(
                f"{max_cardinality_column} has too many levels to be one-hot encoded for a forest"
            )
        return cls(fit_fill(df, "mean", numeric_columns), one_hot)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column.

        Rows with missing values or unseen categories are kept. A missing column raises an error.
        """
        levels = self.one_hot.levels
        require_columns(df, [*self.fills.scales, *levels.columns])
        imputed = [
            F.nvl(self.fills.column(name), F.lit(0.0)) for name in self.fills.scales
        ]
        feature_exprs = [
            expr.alias(f"_number{i}") for i, expr in enumerate(imputed or [F.lit(0.0)])
        ]
        numeric_columns = [f"_number{i}" for i in range(len(feature_exprs))]
        index_columns = []
        for name in (name for name in levels.columns if levels.n_levels(name) > 1):
            # MLlib drops the last level while `OneHot` drops the first, so rotate indices by one.
            n_levels = levels.n_levels(name)
            index = F.pmod(
                F.nvl(as_column(f"{name}_level"), F.lit(0)) - 1, F.lit(n_levels)
            )
            index_columns.append(f"_place{len(index_columns)}")
            metadata = {"ml_attr": {"type": "nominal", "num_vals": n_levels}}
            feature_exprs.append(
                index.cast("double").alias(index_columns[-1], metadata=metadata)
            )
        encoded_df = levels.encode(df, suffix="_level").select(
            *map(as_column, df.columns), *feature_exprs
        )
        one_hot_columns = [f"{column}_indicators" for column in index_columns]
        if index_columns:
            encoder = OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns)
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=numeric_columns + one_hot_columns, outputCol="_assembled"
        )
        assembled_df = assembler.transform(encoded_df).select(
            *map(as_column, df.columns), "_assembled"
        )
        return assembled_df.drop("features").withColumnRenamed("_assembled", "features")


@dataclass(frozen=True)
class TableForest:
    """A random forest and its preprocessing, both fitted on the training data only."""

    features: TableFeatures
    forest: Forest

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        id_columns: Sequence[str],
        label: str,
        n_classes: int,
        **options,
    ) -> "TableForest":
        """Fit on all columns except the IDs and the label, passing `options` to `Forest.fit`."""
        preprocessor = TableFeatures.fit(
            train_df, get_feature_columns(train_df, label, exclude=id_columns)
        )
        forest = Forest.fit(
            preprocessor.transform(train_df), id_columns, label, n_classes, **options
        )
        return cls(preprocessor, forest)

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a column with the most probable class."""
        return self.forest.predict(self.features.transform(df), output_column).drop(
            "features"
        )

    def probabilities(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add an array column of class probabilities."""
        return self.forest.probabilities(
            self.features.transform(df), output_column
        ).drop("features")

    def save(self, folder: ResultFolder) -> None:
        """Save the forest, fill values, category levels and metadata."""
        levels = self.features.one_hot.levels
        self.forest.save(folder.subfolder("forest"))
        folder.write("fill_values", self.features.fills.to_table(folder.spark))
        folder.write("levels", levels.table)
        metadata_df = create_local_df(
            folder.spark, [(levels.columns,)], "text_columns array<string>"
        )
        folder.write("contents", metadata_df)

    @classmethod
    def load(cls, folder: ResultFolder) -> "TableForest":
        """Load a model written by `save`."""
        (text_columns,) = folder.read("contents").first()
        levels = Levels(folder.read("levels"), text_columns)
        preprocessor = TableFeatures(
            Scaler.from_table(folder.read("fill_values")), OneHot(levels)
        )
        return cls(preprocessor, Forest.load(folder.subfolder("forest")))
