"""Column selection and row filtering."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from fitwright.functions.values import (
    all_of,
    as_column,
    finite_or_null,
    is_finite,
    parse_date,
)


def get_type_kind(data_type: DataType) -> str:
    """Classify a data type as 'numeric', 'text' or 'other'. Booleans are not numeric."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def get_columns_of_kind(
    df: DataFrame, kind: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        f.name
        for f in df.schema
        if get_type_kind(f.dataType) == kind and f.name not in exclude
    ]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns of the given kind."""
    return df.select(*map(as_column, get_columns_of_kind(df, kind)))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ValueError if any of the required columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")


def get_feature_columns(
    df: DataFrame, target: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return all column names except `target` and `exclude` (typically ID columns)."""
    require_columns(df, [target, *exclude])
    return [name for name in df.columns if name != target and name not in exclude]


def is_present(df: DataFrame, name: str) -> Column:
    """Return a predicate that the column is non-null and, for float columns, finite."""
    return is_finite(name) if _is_float(df, name) else as_column(name).isNotNull()


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no missing values in `columns` (default: all columns)."""
    return all_of(
        is_present(df, name) for name in (df.columns if columns is None else columns)
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or non-finite value in `columns` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every float column."""
    return df.withColumns(
        {name: finite_or_null(name) for name in df.columns if _is_float(df, name)}
    )


def filter_date_range(
    df: DataFrame, column: str, start: date | str, end: date | str
) -> DataFrame:
    """Filter to rows dated between `start` and `end`, inclusive.

    The column may hold dates, timestamps or yyyy-MM-dd strings. Strings are parsed to dates, and
    rows that fail to parse are dropped. The filter compares the raw column, so predicate pushdown
    works for all three types. This relies on yyyy-MM-dd strings sorting chronologically.
    """
    start_date = date.fromisoformat(str(start))
    end_date = date.fromisoformat(str(end))
    date_col = as_column(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        in_range_df = df.filter(
            date_col.between(start_date.isoformat(), end_date.isoformat())
        )
        return in_range_df.withColumn(column, parse_date(column)).filter(
            date_col.isNotNull()
        )
    lower, upper = (
        F.lit(day).cast(data_type) for day in (start_date, end_date + timedelta(days=1))
    )
    return df.filter((date_col >= lower) & (date_col < upper))


def get_time_series(
    df: DataFrame, key_col: str, key_value, time_col: str, value_col: str
) -> DataFrame:
    """Return the time and value columns for a single key."""
    return df.filter(as_column(key_col) == key_value).select(
        as_column(time_col), as_column(value_col)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing value, with the `keep` columns, `column_no` and `value`.

    The long format lets callers process all columns with a single scan and a single shuffle.
    """
    values = [
        F.when(is_present(df, name), as_column(name)).cast(value_type)
        for name in columns
    ]
    value_array = F.array(*values).cast(f"array<{value_type}>")
    long_df = df.select(
        *map(as_column, keep), F.posexplode(value_array).alias("column_no", "value")
    )
    return long_df.filter(F.col("value").isNotNull())


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))
