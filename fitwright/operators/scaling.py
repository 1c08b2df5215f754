"""Imputation and scaling of numeric columns.

Fitting is one aggregate over all columns. Transforming is a projection with literals, so it needs
no shuffle and also works on streams. MLlib's scalers are not used because their semantics differ:
sample standard deviation, 0.5 for a constant column and truncated fill values for integers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.values import finite_or_null, population_stddev
from fitwright.operators.medians import compute_medians
from fitwright.operators.selection import get_columns_of_kind, require_columns
from fitwright.sources.small_tables import collect_at_most, create_local_df

FILL_METHODS = ("mean", "median", "approximate_median")
MEDIAN_RANK_ERROR = 0.0005
_MAX_COLUMNS = 100_000


class ScalingParams(NamedTuple):
    """Per-column parameters: impute with `fill`, then scale as (x - offset) / divisor."""

    fill: float | None = None
    offset: float | None = 0.0
    divisor: float = 1.0


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters by column name. NaN and infinities are treated as missing."""

    scales: Mapping[str, ScalingParams]

    def column(self, name: str) -> Column:
        """Return a column's imputed and scaled values as doubles."""
        fill, offset, divisor = (
            F.lit(param).cast("double") for param in self.scales[name]
        )
        return (
            F.coalesce(finite_or_null(name).cast("double"), fill) - offset
        ) / divisor

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the fitted columns, or add the results as new columns if `suffix` is set."""
        require_columns(df, list(self.scales))
        return df.withColumns(
            {name + suffix: self.column(name) for name in self.scales}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted parameters to a DataFrame for storage."""
        rows = [
            (index, name, *params)
            for index, (name, params) in enumerate(self.scales.items())
        ]
        schema = "column_no int, column_name string, fill double, offset double, divisor double"
        return create_local_df(spark, rows, schema).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from the output of `to_table`."""
        rows = collect_at_most(table.orderBy("column_no"), _MAX_COLUMNS, "columns")
        return cls(
            {
                row.column_name: ScalingParams(row.fill, row.offset, row.divisor)
                for row in rows
            }
        )


def fit_fill(
    df: DataFrame, method: str, columns: Sequence[str] | None = None
) -> Scaler:
    """Fit imputation values for `columns` (default: all numeric columns), without scaling."""
    if method not in FILL_METHODS:
        raise ValueError(
            f"method must be one of {', '.join(FILL_METHODS)}, not {method!r}"
        )
    columns = get_columns_of_kind(df, "numeric") if columns is None else columns
    if method == "mean":
        fill_values = _aggregate_per_column(df, columns, _mean)
    else:
        fill_values = compute_medians(
            df, columns, 0.0 if method == "median" else MEDIAN_RANK_ERROR
        )
    return Scaler({name: ScalingParams(fill) for name, fill in fill_values.items()})


def impute(
    df: DataFrame, method: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Impute missing numeric values using statistics from `df`. All-missing columns stay null."""
    return fit_fill(df, method, columns).transform(df)


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a min-max scaler that maps each column to [0, 1]. Constant columns map to 0."""

    def compute_min_max(name: str) -> Column:
        return F.struct(F.min(_number(name)), F.max(_number(name)))

    ranges = _aggregate_per_column(df, columns, compute_min_max)
    return Scaler(
        {
            name: ScalingParams(offset=low, divisor=1.0 if low == high else high - low)
            for name, (low, high) in ranges.items()
        }
    )


def fit_standard(df: DataFrame, columns: Sequence[str], fill: bool = False) -> Scaler:
    """Fit a standard scaler (zero mean, unit population variance). Constant columns map to 0.

    With `fill`, missing values are mean-imputed and the standard deviation includes them.
    """

    def compute_moments(name: str) -> Column:
        stddev = population_stddev(_number(name))
        if fill:
            # Imputed values equal the mean, so they add to the count but not the sum of squares.
            stddev *= F.sqrt(F.try_divide(F.count(_number(name)), F.count("*")))
        return F.struct(_mean(name), stddev)

    moments = _aggregate_per_column(df, columns, compute_moments)
    return Scaler(
        {
            name: ScalingParams(mean if fill else None, mean, stddev or 1.0)
            for name, (mean, stddev) in moments.items()
        }
    )


def _aggregate_per_column(df: DataFrame, columns: Sequence[str], agg_fn) -> dict:
    return dict(zip(columns, df.agg(*map(agg_fn, columns)).first())) if columns else {}


def _number(name: str) -> Column:
    return finite_or_null(name).cast("double")


def _mean(name: str) -> Column:
    """Compute the mean, avoiding floating-point summation error for a constant column."""
    value = _number(name)
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
