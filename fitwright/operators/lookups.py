"""Skew-tolerant equi-joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fitwright.functions.values import all_of, as_column, sum_of, unique_column_name

BROADCAST_BYTES = 32 * 2**20
# Per-row memory overhead in a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 32
# Any key outside the HOT_KEYS most frequent accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 1000
HOT_KEY_SHARES = 256

_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table. `how` is left, inner, left_semi or left_anti.

    A lookup table of at most `BROADCAST_BYTES` is broadcast to avoid shuffling `df`. Its size is
    estimated unless `n_bytes` is given. Larger tables use a shuffle join that salts hot keys to
    spread them across tasks. Key frequencies are counted in `df`, unless `frequency` names a
    column of `lookup_df` that provides them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    entries = lookup_df.drop(frequency) if frequency else lookup_df
    if (
        estimate_size_bytes(entries) if n_bytes is None else n_bytes
    ) <= BROADCAST_BYTES:
        joined = df.join(F.broadcast(entries), keys, how)
    else:
        # Equal join keys only produce the same hash if their types match.
        key_casts = {
            key: as_column(key).try_cast(df.schema[key].dataType) for key in keys
        }
        if frequency:
            key_counts = lookup_df.withColumns(
                {**key_casts, "_frequency": as_column(frequency)}
            )
        else:
            key_counts = df.groupBy(*map(as_column, keys)).agg(
                F.count("*").alias("_frequency")
            )
        joined = _salted_join(df, entries.withColumns(key_casts), keys, how, key_counts)
    added_columns = [name for name in joined.columns if name not in df.columns]
    return joined.select(*map(as_column, df.columns + added_columns))


def filter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `keys` (left semi join)."""
    return lookup(df, keys.select(as_column(on)), on, "left_semi")


def join_columns_by_id(
    df: DataFrame, other: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Left join `other` to `df` on `id_columns`.

    Rows are matched by unique ID rather than position, so dropped rows cannot misalign them.
    """
    return df.join(other, list(id_columns), "left")


def with_name(
    df: DataFrame, names: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Add each code's name from the `names` lookup table, or null for an unmatched code."""
    entries = names.select(
        F.col("code").alias(code_column), F.col("code_name").alias(name_column)
    )
    return lookup(df, entries, code_column)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` as a hash table, in bytes."""
    sizes = [
        _estimate_value_bytes(as_column(field.name), field.dataType)
        for field in df.schema
    ]
    return (
        df.agg(
            F.sum(sum_of([F.lit(ROW_OVERHEAD_BYTES).cast("bigint"), *sizes]))
        ).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * F.array_size(value)
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        payload_bytes = F.lit(0)
    return 8 + F.coalesce(payload_bytes, F.lit(0))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join with salted hot keys, replicating their lookup rows once per salt value.

    The salt is a hash of a row's key and its `_EXACT_TYPES` columns, so a retried task sends the
    row to the same partition. Rows identical in all of these are left to Spark's skew handling.
    """
    key_hash = F.xxhash64(*map(as_column, keys))
    frequent_keys = key_counts.filter(F.col("_frequency") > HOT_KEY_SHARES)
    hot_keys = frequent_keys.orderBy(F.desc("_frequency"), key_hash).limit(HOT_KEYS)
    is_hot = key_hash.isin([row[0] for row in hot_keys.select(key_hash).collect()])
    has_null_key = ~all_of(as_column(key).isNotNull() for key in keys)

    hash_columns = [
        as_column(f.name) for f in df.schema if isinstance(f.dataType, _EXACT_TYPES)
    ]
    salt = F.pmod(F.hash(key_hash, *hash_columns), F.lit(HOT_KEY_SHARES))
    salt_column = unique_column_name("_share", df.columns + lookup_df.columns)
    salted = df.withColumn(
        salt_column, F.when(is_hot | has_null_key, salt).otherwise(0)
    )
    max_salt = F.when(is_hot, HOT_KEY_SHARES - 1).otherwise(0)
    replicated = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)
