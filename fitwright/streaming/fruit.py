"""Streaming classification of fruit images."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.catalog import job
from fitwright.plans.fruit.images import get_invalid_images
from fitwright.plans.fruit.scoring import POOLED, classify_fruit
from fitwright.sources.files import find_paths
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.tables import read_code_list, ensure_parallelism
from fitwright.sources.weights import load_weights, read_weights
from fitwright.sources.workspace import ResultFolder
from fitwright.streaming.feeds import (
    FILES_PER_BATCH,
    RunningStream,
    read_file_stream,
    start_query,
)

IMAGE_SCHEMA = "image_id bigint, class_code int, pixels array<smallint>"
PREDICTION_SCHEMA = (
    "image_id bigint, predicted_code int, predicted_name string, probability double"
)


@job
def follow_fruit_images(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    *,
    tables: str,
    weights: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> RunningStream:
    """Classify incoming images with the saved pooled CNN.

    `tables` is the directory containing `code_names` and `model_weights`. Each micro-batch writes
    its own partition of `predictions` and `quarantine`, so replays after a restart are idempotent.
    """
    results = ResultFolder.open(spark, output, "follow_fruit_images")
    tensors = load_weights(read_weights(spark, tables, weights), POOLED)
    class_names = read_code_list(spark, tables, "fruit")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        results.write(f"quarantine/batch_no={batch_id}", get_invalid_images(batch_df))
        predictions = classify_fruit(
            ensure_parallelism(batch_df), POOLED, tensors, class_names
        )
        results.write(f"predictions/batch_no={batch_id}", predictions)

    def read_predictions() -> DataFrame:
        if not find_paths(spark, results.path("predictions")):
            return create_local_df(spark, [], PREDICTION_SCHEMA)
        reader = spark.read.schema(PREDICTION_SCHEMA)
        return reader.parquet(results.path("predictions")).drop("batch_no")

    writer = read_file_stream(
        spark, inbox, IMAGE_SCHEMA, files_per_batch
    ).writeStream.foreachBatch(score_batch)
    return RunningStream(start_query(writer, results, interval), read_predictions)
