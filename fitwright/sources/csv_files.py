"""Read and write CSV files with a header row and RFC 4180 quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from fitwright.functions.csv_text import (
    TYPE_PATTERNS,
    has_unbalanced_quotes,
    null_if_missing,
)
from fitwright.functions.values import as_column, finite_or_null, quote_identifier
from fitwright.sources.files import check_replaceable
from fitwright.sources.small_tables import to_struct_type

_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}
# Validate with regexes because Spark's casts also accept 12D or 0x1p3 as numbers.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = rf"\A[+-]?{_UNSIGNED_NUMBER_PATTERN}\z"
_DECLARED_FLOAT_PATTERN = (
    rf"(?i)\A\s*+[+-]?(?:{_UNSIGNED_NUMBER_PATTERN}|nan|inf|infinity)\s*+\z"
)
# Bit flags for the value types found in a string column.
_IS_INTEGER = 1
_IS_DECIMAL = 2
_IS_BOOLEAN = 4
_IS_OTHER = 8


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with one CSV file per partition, with headers and no row index.

    Nulls and non-finite numbers are written as empty fields.
    """
    check_replaceable(df.sparkSession, path)
    fractional_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    cleaned_df = df.withColumns(
        {name: finite_or_null(name) for name in fractional_columns}
    )
    # In a single-column table, an unquoted empty field is a blank line, which readers skip.
    writer = cleaned_df.write.options(**_DIALECT_OPTIONS, quoteAll=len(df.columns) == 1)
    writer.mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory. Supports byte-order marks and CRLF line endings.

    Empty fields and tokens such as NA are read as null for all column types. A header or value
    that does not match `schema` raises an error. Without a schema, types are inferred in an extra
    pass over all rows. Fields are never trimmed.

    `multiline` indicates whether quoted fields contain line breaks, which prevent Spark from
    splitting a large file across tasks. If omitted, it is detected by a parallel scan of the lines.
    """
    if multiline is None:
        multiline = has_quoted_line_break(spark, path)
    return cast_columns(read_csv_as_strings(spark, path, schema, multiline), schema)


def read_csv_as_strings(
    spark: SparkSession, path: str, schema: StructType | str | None, multiline: bool
) -> DataFrame:
    """Read CSV like `read_csv`, but leave all columns as strings."""
    reader = spark.read.options(
        **_DIALECT_OPTIONS, multiLine=multiline, **_STRICT_OPTIONS
    )
    if schema is not None:
        schema = to_struct_type(schema)
        reader = reader.schema(
            StructType([StructField(n, StringType()) for n in schema.names])
        )
    raw_df = reader.csv(path)
    return raw_df.select(
        *(null_if_missing(name).alias(name) for name in raw_df.columns)
    )


def has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line in a CSV file or directory has unbalanced quotes."""
    return not spark.read.text(path).filter(has_unbalanced_quotes("value")).isEmpty()


def cast_columns(df: DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """Cast string columns to `schema`, falling back to `infer_schema` if it is omitted."""
    return df.select(
        *map(_cast_field, to_struct_type(schema) if schema else infer_schema(df))
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double, boolean or string) for each string column.

    Integers that overflow 64 bits stay strings to avoid precision loss. All-null columns are double.
    """
    types = df.agg(
        *(_infer_narrowest_type(as_column(name)) for name in df.columns)
    ).first()
    return to_struct_type(
        ", ".join(
            f"{quote_identifier(n)} {dtype}" for n, dtype in zip(df.columns, types)
        )
    )


def _infer_narrowest_type(column: Column) -> Column:
    integer_flag = F.when(column.try_cast("bigint").isNull(), _IS_OTHER).otherwise(
        _IS_INTEGER
    )
    type_mask = F.bit_or(
        F.when(column.rlike(_INTEGER_PATTERN), integer_flag)
        .when(column.rlike(_DECIMAL_PATTERN), _IS_DECIMAL)
        .when(column.rlike(TYPE_PATTERNS["boolean"]), _IS_BOOLEAN)
        .when(column.isNotNull(), _IS_OTHER)
    )
    return (
        F.when(type_mask == _IS_INTEGER, "bigint")
        .when(type_mask == _IS_BOOLEAN, "boolean")
        .when(type_mask > _IS_INTEGER + _IS_DECIMAL, "string")
        .otherwise("double")
    )


def _cast_field(field: StructField) -> Column:
    raw_value = as_column(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    error_prefix = F.lit(
        f"column {field.name} expects {field.dataType.simpleString()} but holds "
    )
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, FractionalType):
        value = F.when(raw_value.rlike(_DECLARED_FLOAT_PATTERN), value)
    value = F.coalesce(value, F.raise_error(F.concat(error_prefix, raw_value)))
    return F.when(raw_value.isNotNull(), value).alias(field.name)
