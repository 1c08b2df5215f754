"""Streaming ingestion of car listing exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.operators.csv_lines import ACCEPTED, REJECTED
from fitwright.plans.listings.ingestion import (
    LINE_SCHEMA,
    LISTING_RECENCY,
    get_accepted_lines,
    parse_listings,
    get_rejected_lines,
)
from fitwright.sources.merged_table import MergedTable
from fitwright.sources.workspace import ResultFolder
from fitwright.streaming.feeds import (
    FILES_PER_BATCH,
    RunningStream,
    read_file_stream,
    start_query,
)

CURRENT_LISTING_SCHEMA = """
    sample_id bigint, file_name string, line_no bigint, brand string, model string,
    odometer_value bigint, views bigint, price_eur double, line_id bigint"""


@job
def follow_listings(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> RunningStream:
    """Upsert each listing's record from its latest export into the `current` table.

    Late-arriving older exports never overwrite newer records. Rejected lines and listings with
    no ID are written to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "follow_listings")
    table = MergedTable(
        spark,
        results.path("current"),
        CURRENT_LISTING_SCHEMA,
        keys=["sample_id"],
        recency=LISTING_RECENCY,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = _reject_missing_ids(parse_listings(batch_df))
        results.write(f"quarantine/batch_no={batch_id}", get_rejected_lines(parsed_df))
        table.merge(get_accepted_lines(parsed_df), f"batch {batch_id}")

    writer = read_file_stream(
        spark, inbox, LINE_SCHEMA, files_per_batch
    ).writeStream.foreachBatch(upsert_batch)
    query = start_query(writer, results, interval)
    return RunningStream(query, lambda: table.read().drop("line_id"))


def _reject_missing_ids(parsed_df: DataFrame) -> DataFrame:
    is_missing_id = (F.col("status") == ACCEPTED) & F.col("sample_id").isNull()
    return parsed_df.withColumns(
        {
            "status": F.when(is_missing_id, REJECTED).otherwise(F.col("status")),
            "reason": F.when(is_missing_id, "no_sample_id").otherwise(F.col("reason")),
        }
    )
