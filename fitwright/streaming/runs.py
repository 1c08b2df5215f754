"""Streaming metrics for training runs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.plans.runs.outputs import STAGE_KEYS, get_classification_samples
from fitwright.sources.workspace import ResultFolder
from fitwright.streaming.feeds import (
    FILES_PER_BATCH,
    RunningStream,
    start_upsert_stream,
    read_file_stream,
)

OUTPUT_SCHEMA = """
    output_id bigint, run_id bigint, epoch_no int, stage string, true_class int,
    outputs array<double>, logged_at timestamp_ntz"""


@job
def follow_epoch_metrics(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    state_partitions: int = 0,
) -> RunningStream:
    """Upsert loss and accuracy per run, epoch and stage into the `current` table.

    Rows are deduplicated by output_id regardless of how late they arrive.
    """
    outputs_df = read_file_stream(spark, inbox, OUTPUT_SCHEMA, files_per_batch)
    stage_metrics = (
        get_classification_samples(outputs_df, "is_correct", "loss", "logged_at")
        .groupBy(*STAGE_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            F.avg(F.col("is_correct").cast("double")).alias("accuracy"),
            F.avg("loss").alias("mean_loss"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    results = ResultFolder.open(spark, output, "follow_epoch_metrics")
    return start_upsert_stream(
        stage_metrics, STAGE_KEYS, results, interval, state_partitions
    )
