"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitwright.sources.merged_table import MergedTable
from fitwright.sources.workspace import ResultFolder, checkpoint

FILES_PER_BATCH = 1000
# State is unbounded without a watermark, so store it in RocksDB rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming job. `result()` reads the output written so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Recursively read the Parquet files under `path` as a stream with an explicit schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schema).parquet(path)


def start_query(
    writer: DataStreamWriter, results: ResultFolder, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or uses `availableNow` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=results.path("progress"))


def start_upsert_stream(
    aggregates: DataFrame,
    keys: Sequence[str],
    results: ResultFolder,
    interval: str | None,
    state_partitions: int,
) -> RunningStream:
    """Upsert each micro-batch's updated aggregates into the `MergedTable` named `current`.

    `state_partitions` cannot be changed after the first run, so size it for the stream's expected
    volume. Pass 0 to use the session's shuffle partition count.
    """
    schema = f"{aggregates.schema.toNullable().toDDL()}, batch_no bigint"
    table = MergedTable(
        results.spark, results.path("current"), schema, keys, ["batch_no"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the micro-batch so that each action does not rerun its stateful operators.
        updates = checkpoint(batch_df).withColumn(
            "batch_no", F.lit(batch_id).cast("bigint")
        )
        table.merge(updates, f"batch {batch_id}")

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with _override_state_settings(results.spark, state_partitions):
        query = start_query(writer, results, interval)
    return RunningStream(query, lambda: table.read().drop("batch_no"))


@contextmanager
def _override_state_settings(
    spark: SparkSession, state_partitions: int
) -> Iterator[None]:
    """Temporarily apply state settings to the session, which a query clones on startup.

    State store settings already configured on the session take precedence.
    """
    overrides = {
        key: spark.conf.get(key, None) or value for key, value in STATE_SETTINGS.items()
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
