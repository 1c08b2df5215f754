"""Screen time series by volatility, defined as the sample standard deviation of the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.operators.lookups import filter_by_keys
from fitwright.operators.ordering import top_k
from fitwright.operators.scaling import fit_min_max
from fitwright.operators.selection import filter_date_range
from fitwright.operators.statistics import group_volatility
from fitwright.sources.workspace import checkpoint, materialize


def volatility_sort_order(key: str) -> list[Column]:
    """Return the ranking order, rounding off floating-point noise caused by summation order."""
    return [F.round("volatility", 6).desc_nulls_last(), as_column(key)]


def rank_by_volatility(
    df: DataFrame, key: str, value_column: str, k: int | None = None
) -> DataFrame:
    """Return key, n_values, volatility and rank for the `k` most volatile keys (default: all)."""
    volatility_df = group_volatility(df, [key], value_column, "n_values")
    return top_k(volatility_df, volatility_sort_order(key), k, rank="rank")


def screen_by_volatility(
    df: DataFrame,
    key: str,
    date_column: str,
    value_column: str,
    scale_columns: Sequence[str],
    start: str,
    end: str,
    k: int = 10,
) -> DataFrame:
    """Return min-max scaled rows for the `k` most volatile keys between `start` and `end`.

    Each column is scaled across all selected rows, which keeps the keys comparable. The rows
    themselves are never shuffled, regardless of key skew.
    """
    in_range_df = filter_date_range(df, date_column, start, end)
    top_keys = checkpoint(rank_by_volatility(in_range_df, key, value_column, k))
    selected_df = materialize(filter_by_keys(in_range_df, top_keys, key))
    return fit_min_max(selected_df, scale_columns).transform(selected_df)
