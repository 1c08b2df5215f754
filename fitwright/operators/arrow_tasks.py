"""Utilities for running vectorized NumPy code on DataFrame partitions.

Spark SQL interprets higher-order array functions element by element, so image and matrix
operations go through Arrow instead.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fitwright
from fitwright.sources.small_tables import to_struct_type

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(fitwright)

Arrays = Mapping[str, np.ndarray]
# Optional result key that maps each output row to the index of its input row in the chunk.
SOURCE_ROW_COLUMN = "_source_row"
PACKED_BYTES = 2**18


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays without nulls to a matrix with one row per array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def pack_partitions(df: DataFrame) -> DataFrame:
    """Serialize each partition's rows, in order, into Arrow IPC streams of about `PACKED_BYTES`.

    Spark converts arrays element by element when sending them to Python, but simply copies binary
    values. Packing therefore pays off for rows that are read many times.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_rows = max(len(batch) * PACKED_BYTES // batch.nbytes, 1)
            for start in range(0, len(batch), n_rows):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), batch.schema
                ) as stream:
                    stream.write_batch(batch.slice(start, n_rows))
                yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(pack, "rows binary")


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of `pack_partitions` into record batches within a task."""
    for batch in batches:
        for stream in batch["rows"]:
            yield from pa.ipc.open_stream(stream.as_buffer())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a task's batches so that all but the last hold at least `min_bytes`."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def raise_malloc_threshold() -> None:
    """Raise glibc's malloc thresholds so that temporary arrays reuse memory without page faults.

    glibc retains up to twice the size of the largest block ever freed, if that was below 32 MB.
    """
    np.empty(30 * 2**20, np.uint8)


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Arrays | Iterable[Arrays]],
    input_cols: Sequence[str],
    keep: Sequence[str],
    output_schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply `compute` to chunks of `df`, returning the `keep` and `output_schema` (DDL) columns.

    `compute` receives at most `chunk_rows` rows at a time, which bounds task memory regardless of
    partition size. It must return one row per input row unless it sets `SOURCE_ROW_COLUMN`, and
    may yield a large result in parts. Only `keep` and `input_cols` are read and sent to Python.
    """
    schema = StructType([*df.select(*keep).schema, *to_struct_type(output_schema)])
    arrow_schema = to_arrow_schema(schema)
    keep, output_cols = list(keep), to_struct_type(output_schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                computed = compute(chunk)
                for results in (
                    [computed] if isinstance(computed, Mapping) else computed
                ):
                    source_rows = results.get(
                        SOURCE_ROW_COLUMN, np.arange(chunk.num_rows)
                    )
                    columns = [chunk[name].take(source_rows) for name in keep]
                    columns += [to_arrow(results[name]) for name in output_cols]
                    yield pa.record_batch(columns, names=arrow_schema.names).cast(
                        arrow_schema
                    )

    return df.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        process_partition, schema
    )
