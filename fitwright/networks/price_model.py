"""A price regression network bundled with the preprocessing for its raw input columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import finite_or_null, sum_of
from fitwright.networks.base import Weights
from fitwright.networks.table_network import TableNetwork
from fitwright.networks.training import Progress, Schedule, Trainer
from fitwright.operators.encoding import Levels
from fitwright.operators.selection import (
    get_columns_of_kind,
    get_feature_columns,
    require_columns,
)
from fitwright.operators.splitting import TRAIN, in_split
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.weights import load_weights, build_weights_table
from fitwright.sources.workspace import ResultFolder, materialize

MODEL_NAME = "price"
# sinh overflows a double for inputs much larger than this.
_MAX_LOG_PRICE = 700.0
_METADATA_SCHEMA = "text_columns array<string>, measured_columns array<string>"


@dataclass(frozen=True)
class PriceModel:
    """Price regressor over text and numeric columns.

    Each text value seen in training has its own embedding; null and unseen values share one.

    Prices are modelled on a log-like scale because relative error is what matters. The asinh
    transform provides that scale while also supporting zero and negative amounts.
    """

    levels: Levels
    measured: Sequence[str]
    tensors: Weights

    @classmethod
    def fit(
        cls, df: DataFrame, id_column: str, target: str, schedule: Schedule
    ) -> tuple["PriceModel", Progress]:
        """Fit on the training split, predicting `target` from the other columns except the ID."""
        text_cols = get_columns_of_kind(df, "text", exclude=[id_column, "split"])
        levels = Levels.fit(df.filter(in_split(TRAIN)), text_cols)
        numeric_cols = get_feature_columns(
            df, target, exclude=[id_column, "split", *text_cols]
        )
        samples = as_samples(df, levels, numeric_cols)
        samples = materialize(
            samples.withColumn("log_price", finite_or_null(F.asinh(target)))
        )

        sizes = {name: levels.n_levels(name) + 1 for name in text_cols}
        train = samples.filter(in_split(TRAIN))
        model = TableNetwork.regressor(
            train, _numeric_column_names(numeric_cols), sizes, ["log_price"]
        )
        examples = model.examples(samples).select(
            id_column, "split", "numbers", "codes", "targets"
        )
        progress = Trainer(model.network, examples, [id_column], schedule).fit()
        return cls(levels, numeric_cols, model.with_scaling(progress.weights)), progress

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add `n_unseen` (the count of text values not seen in training) and `predicted_price`."""
        text_cols = self.levels.columns
        require_columns(df, [*text_cols, *self.measured])
        unseen = (
            F.col(name).isNotNull() & (F.col(f"{name}_code") == 0) for name in text_cols
        )
        n_unseen = sum_of([F.lit(0), *(is_unseen.cast("int") for is_unseen in unseen)])
        samples = as_samples(df, self.levels, self.measured).withColumn(
            "n_unseen", n_unseen
        )

        input_cols = _numeric_column_names(self.measured)
        model = TableNetwork.stored(
            self.tensors, input_cols, text_cols, ["log_price"]
        ).filling_gaps()
        scored = model.estimate(samples, self.tensors, [*df.columns, "n_unseen"])
        limit = F.lit(_MAX_LOG_PRICE)
        price = F.sinh(F.greatest(F.least("predicted_log_price", limit), -limit))
        return scored.select(*df.columns, "n_unseen", price.alias("predicted_price"))

    def save(self, folder: ResultFolder) -> None:
        """Save the levels, weights (with imputation and scaling statistics) and column metadata."""
        folder.write("levels", self.levels.table)
        folder.write(
            "weights", build_weights_table(folder.spark, MODEL_NAME, self.tensors)
        )
        metadata = [(self.levels.columns, self.measured)]
        folder.write(
            "contents", create_local_df(folder.spark, metadata, _METADATA_SCHEMA)
        )

    @classmethod
    def load(cls, folder: ResultFolder) -> "PriceModel":
        """Load a saved model using only the contents of `folder`."""
        text_cols, numeric_cols = folder.read("contents").first()
        tensors = load_weights(folder.read("weights"), MODEL_NAME)
        return cls(Levels(folder.read("levels"), text_cols), numeric_cols, tensors)


def as_samples(df: DataFrame, levels: Levels, numeric_cols: Sequence[str]) -> DataFrame:
    """Add `<field>_code` for text columns (0 if null or unseen) and `<field>_x` for numerics."""
    codes = {
        f"{name}_code": F.nvl(F.col(f"{name}_code") + 1, F.lit(0))
        for name in levels.columns
    }
    values = (F.col(name).cast("double") for name in numeric_cols)
    encoded = levels.encode(df, suffix="_code")
    return encoded.withColumns(
        codes | dict(zip(_numeric_column_names(numeric_cols), values, strict=True))
    )


def _numeric_column_names(numeric_cols: Sequence[str]) -> list[str]:
    return [f"{name}_x" for name in numeric_cols]
