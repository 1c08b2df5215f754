"""A tabular network bundled with its input columns and scalers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.functions.vectors import array_literal
from fitwright.networks.base import Weights
from fitwright.networks.scoring import classify, network_outputs
from fitwright.networks.tabular import (
    EmbeddingClassifier,
    EmbeddingRegressor,
    TabularNetwork,
)
from fitwright.operators.scaling import ScalingParams, Scaler, fit_standard


@dataclass(frozen=True)
class TableNetwork:
    """DataFrame wrapper for a tabular network.

    Categorical feature `x` is read from column `x_code` and uses the embedding tensor `embed.x`.
    """

    network: TabularNetwork
    inputs: Scaler
    targets: Scaler = Scaler({})
    label: str | None = None

    @classmethod
    def regressor(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categories: Mapping[str, int],
        targets: Sequence[str],
    ) -> "TableNetwork":
        """Build a regressor that standardizes inputs and targets using statistics from `train`."""
        scales = fit_standard(train, [*numeric_cols, *targets], fill=True).scales
        network = EmbeddingRegressor(len(numeric_cols), categories, len(targets))
        return cls(
            network,
            _subset_scaler(scales, numeric_cols),
            _subset_scaler(scales, targets),
        )

    @classmethod
    def classifier(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categories: Mapping[str, int],
        label: str,
        n_classes: int,
    ) -> "TableNetwork":
        """Build a classifier that standardizes inputs using statistics from `train`."""
        scales = fit_standard(train, numeric_cols, fill=True).scales
        network = EmbeddingClassifier(len(numeric_cols), categories, n_classes)
        return cls(network, _subset_scaler(scales, numeric_cols), label=label)

    @classmethod
    def stored(
        cls,
        weights: Weights,
        numeric_cols: Sequence[str],
        categories: Sequence[str],
        targets: Sequence[str] = (),
    ) -> "TableNetwork":
        """Rebuild a regressor from saved weights, or a classifier if `targets` is empty."""
        embeddings = {name: weights[f"embed.{name}"] for name in categories}
        n_layers = sum(
            name.startswith("linear") and name.endswith(".bias") for name in weights
        )
        *hidden, n_outputs = (
            len(weights[f"linear{n}.bias"]) for n in range(1, n_layers + 1)
        )
        network = (EmbeddingRegressor if targets else EmbeddingClassifier)(
            n_numbers=len(numeric_cols),
            categories={name: len(table) for name, table in embeddings.items()},
            n_outputs=n_outputs,
            hidden=tuple(hidden),
        )
        input_scaler = load_scaler(weights, "input", numeric_cols)
        return cls(network, input_scaler, load_scaler(weights, "target", targets))

    def filling_gaps(self) -> "TableNetwork":
        """Return a copy that imputes missing numeric inputs with their training means."""
        scales = {
            name: s._replace(fill=s.offset) for name, s in self.inputs.scales.items()
        }
        return replace(self, inputs=Scaler(scales))

    def examples(self, df: DataFrame) -> DataFrame:
        """Add the columns that a `Trainer` needs. All codes and labels must be in range."""
        if self.label:
            return self._with_inputs(df).withColumn("label", as_column(self.label))
        return self._with_inputs(df).withColumn("targets", _scaled_array(self.targets))

    def with_scaling(self, weights: Weights) -> Weights:
        """Return the weights plus scaling statistics, in the format that `stored` expects."""
        tensors = dict(weights)
        for prefix, scaler in (("input", self.inputs), ("target", self.targets)):
            if scaler.scales:
                _, means, stds = zip(*scaler.scales.values())
                tensors[f"{prefix}.mean"] = np.array(means)
                tensors[f"{prefix}.std"] = np.array(stds)
        return tensors

    def estimate(
        self, df: DataFrame, weights: Weights, keep: Sequence[str]
    ) -> DataFrame:
        """Return `predicted_<target>` in original units.

        Predictions are null for rows with a missing input or an unknown category code.
        """
        scored = network_outputs(
            self._scorable(df), self.network, weights, [*keep, "_usable"]
        )
        predictions = [
            _if_usable(
                F.col("outputs")[index] * scale.divisor + scale.offset,
                f"predicted_{name}",
            )
            for index, (name, scale) in enumerate(self.targets.scales.items())
        ]
        return scored.select(*keep, *predictions)

    def classify(
        self, df: DataFrame, weights: Weights, keep: Sequence[str]
    ) -> DataFrame:
        """Return `predicted_code` and its `probability`.

        Both are null for rows with a missing input or an unknown category code.
        """
        scored = classify(self._scorable(df), self.network, weights, [*keep, "_usable"])
        predictions = [
            _if_usable(F.col(name), name) for name in ("predicted_code", "probability")
        ]
        return scored.select(*keep, *predictions)

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        codes = F.array(*(f"{name}_code" for name in self.network.categories))
        scaled_inputs = _scaled_array(self.inputs)
        return df.withColumns(
            {"numbers": scaled_inputs, "codes": codes.cast("array<bigint>")}
        )

    def _scorable(self, df: DataFrame) -> DataFrame:
        """Flag unusable rows and zero their inputs so that all rows can be scored in one scan."""
        sizes = array_literal(self.network.categories.values(), "bigint")
        in_range = F.zip_with(
            "codes", sizes, lambda code, size: code.between(0, size - 1)
        )
        has_no_nulls = F.forall("numbers", lambda value: value.isNotNull())
        is_usable = has_no_nulls & F.forall(in_range, lambda is_valid: is_valid)

        def mask_input(name: str) -> Column:
            zeros = F.array_repeat(F.lit(0), F.size(name))
            return F.when(F.col("_usable"), F.col(name)).otherwise(zeros)

        flagged = self._with_inputs(df).withColumn("_usable", is_usable)
        return flagged.withColumns(
            {name: mask_input(name) for name in self.network.input_columns}
        )


def load_scaler(weights: Weights, prefix: str, columns: Sequence[str]) -> Scaler:
    """Load a standard scaler for `columns` from the `<prefix>.mean` and `<prefix>.std` tensors."""
    means, stds = (weights.get(f"{prefix}.{stat}", ()) for stat in ("mean", "std"))
    scales = zip(columns, means, stds, strict=True)
    return Scaler(
        {
            name: ScalingParams(None, float(mean), float(std))
            for name, mean, std in scales
        }
    )


def _subset_scaler(
    scales: Mapping[str, ScalingParams], columns: Sequence[str]
) -> Scaler:
    """Build a scaler for `columns`, using a fill value of 0 for those with no training values.

    Parameters are rounded to float32, the saved precision, so predictions match after reloading.
    """
    return Scaler(
        {
            n: ScalingParams(*(float(np.float32(x or 0)) for x in scales[n]))
            for n in columns
        }
    )


def _scaled_array(scaler: Scaler) -> Column:
    return F.array(*map(scaler.column, scaler.scales)).cast("array<double>")


def _if_usable(value: Column, name: str) -> Column:
    return F.when(F.col("_usable"), value).alias(name)
