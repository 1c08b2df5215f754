"""Preprocess raw tables by handling missing values and encoding categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fitwright.functions.values import as_column, map_values
from fitwright.operators.encoding import Levels, OneHot
from fitwright.operators.scaling import impute
from fitwright.operators.selection import (
    get_columns_of_kind,
    drop_missing,
    require_columns,
)
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.workspace import ResultFolder, materialize

CLEANING_METHODS = ("drop", "median", "mean")
SHAPES_SCHEMA = """
    n_rows_before bigint, n_columns_before bigint, n_rows_after bigint, n_columns_after bigint"""


def clean_table(
    df: DataFrame,
    method: str,
    mappings: Mapping[str, Mapping],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop incomplete rows or impute missing numeric values, then recode columns using `mappings`.

    Non-ID numeric columns are cast to double. String columns are never imputed.
    """
    if method not in CLEANING_METHODS:
        raise ValueError(
            f"method must be one of {', '.join(CLEANING_METHODS)}, not {method!r}"
        )
    require_columns(df, [*mappings, *id_columns])
    numeric_columns = get_columns_of_kind(df, "numeric", exclude=id_columns)
    if method == "drop":
        cleaned_df = drop_missing(df).withColumns(
            {c: as_column(c).cast("double") for c in numeric_columns}
        )
    else:
        cleaned_df = impute(df, method, numeric_columns)
    return cleaned_df.withColumns(
        {name: map_values(name, codes) for name, codes in mappings.items()}
    )


def encode_table(
    df: DataFrame,
    results: ResultFolder,
    input_path: str,
    id_columns: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """One-hot encode a cleaned table's non-ID string columns, dropping the first level of each.

    Each string column becomes the index of its active indicator, which scales to any cardinality,
    or one 0/1 column per indicator if `wide` is set. Writes the CSV directory `processed_<input
    name>`, the list of `indicators`, and `shapes`, the table's shape before and after encoding.
    """
    encoder = OneHot(
        Levels.fit(df, get_columns_of_kind(df, "text", exclude=id_columns))
    )
    encoded_df = materialize(encoder.as_columns(df) if wide else encoder.as_slots(df))
    input_name = input_path.rpartition("/")[2].removesuffix(".parquet")
    results.write_csv(f"processed_{input_name}", encoded_df)
    results.write("indicators", encoder.indicators())

    n_encoded_columns = len(df.columns) - len(encoder.levels.columns) + encoder.width
    shapes = [(df.count(), len(df.columns), encoded_df.count(), n_encoded_columns)]
    results.write("shapes", create_local_df(results.spark, shapes, SHAPES_SCHEMA))
    return encoded_df
