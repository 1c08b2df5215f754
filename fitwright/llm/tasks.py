"""Helpers for applying NumPy functions to rows, groups and cogroups in bounded-size batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import fitwright
from fitwright.llm.arrays import lengths_to_offsets, chunk_slices, run_offsets
from fitwright.operators.lookups import lookup
from fitwright.sources.small_tables import to_struct_type
from fitwright.sources.workspace import materialize

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(fitwright)

CHUNK_BYTES = 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Rows = pa.RecordBatch | pa.Table
Columns = Mapping[str, np.ndarray | pa.Array | list]


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and treating null text as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage with eager shuffle file cleanup enabled.

    The shuffle files are never read again, but would use disk space until the next garbage collection.
    """
    conf = df.sparkSession.conf
    cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP) == "false"
    if cleanup_was_disabled:
        conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        if cleanup_was_disabled:
            conf.unset(_SHUFFLE_CLEANUP)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to its per-key aggregate, whose `n_rows` column identifies hot keys.

    A direct join would reuse the aggregate's partitioning, so Spark could not split a skewed key.
    """
    return lookup(df, checkpoint_to_storage(summary), key, how, frequency="n_rows")


def column(rows: Rows, name: str) -> pa.Array:
    """Return a column as a single contiguous Arrow array."""
    values = rows[name]
    if isinstance(values, pa.ChunkedArray):
        return values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    return values


def numbers(rows: Rows, name: str) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array. The column must not contain nulls."""
    return column(rows, name).to_numpy(zero_copy_only=False)


def flatten_array_column(rows: Rows, name: str) -> np.ndarray:
    """Flatten a column of numeric arrays into a single NumPy array."""
    return column(rows, name).flatten().to_numpy(zero_copy_only=False)


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice texts into consecutive chunks of about `chunk_bytes`. A longer text gets its own chunk."""
    return chunk_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), chunk_bytes
    )


def map_texts(
    df: DataFrame,
    func: Callable[[Rows], Columns],
    schema: str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows from `text_chunk_slices`. The text column must be non-null."""
    to_table = _make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch[text], chunk_bytes):
                yield from to_table(func(batch[chunk])).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[int, Rows], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each value of `key` and its rows. The caller must limit the group size."""
    to_table = _make_table_builder(schema)

    def process_group(keys, rows):
        return to_table(func(keys[0].as_py(), rows))

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[int, Rows, Rows], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to each `left` group and its matching `right` rows, if any."""
    to_table = _make_table_builder(schema)
    empty_table = to_arrow_schema(to_struct_type(schema)).empty_table()

    def process_cogroup(keys, left_rows, right_rows):
        return (
            to_table(func(keys[0].as_py(), left_rows, right_rows))
            if len(left_rows)
            else empty_table
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[Rows, np.ndarray], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, passed as rows and group offsets.

    Intended for many small groups, where the overhead of one call per group would dominate.
    """
    to_table = _make_table_builder(schema)

    def process_groups(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_slices(offsets, CHUNK_BYTES * len(rows) // rows.nbytes):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield from to_table(
                func(
                    rows[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
            ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([*pending_batches, batch])
            offsets = run_offsets(numbers(rows, key))
            yield from process_groups(rows, offsets[:-1])
            pending_batches = rows[offsets[-2] :].to_batches()
        if pending_batches:
            rows = pa.Table.from_batches(pending_batches)
            yield from process_groups(rows, np.array([0, len(rows)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray):
            # Spark has no unsigned types, so reinterpret uint64 hashes as int64 with the same bits.
            values = pa.array(
                values.view(np.int64) if values.dtype == np.uint64 else values
            )
        return (
            pa.array(values, data_type)
            if isinstance(values, list)
            else values.cast(data_type)
        )

    return lambda columns: pa.table(
        [to_arrow_array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
    )
