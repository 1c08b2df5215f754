"""Parsing of raw CSV export lines into typed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.operators.csv_lines import (
    ACCEPTED,
    REJECTED,
    infer_file_types,
    mismatched_headers,
    parse_lines,
)
from fitwright.sources.small_tables import to_struct_type
from fitwright.sources.tables import read_repartitioned
from fitwright.sources.workspace import ResultFolder, materialize

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"
# Field order matches the CSV exports.
LISTING_SCHEMA = """
    sample_id bigint, brand string, model string, transmission string, color string,
    odometer_value bigint, year_produced bigint, engine_fuel string, engine_has_gas boolean,
    engine_type string, engine_capacity double, body_type string, has_warranty boolean,
    state string, drivetrain string, is_exchangeable boolean, number_of_photos bigint,
    views bigint, duration_listed_days bigint, price_eur double"""
# Deduplication order: for each listing, the line with the highest values is the latest.
LISTING_RECENCY = ("file_name", "line_no", "line_id")


def parse_listings(lines: DataFrame) -> DataFrame:
    """Parse each line into a status and typed fields, materializing to avoid repeated parsing."""
    return materialize(parse_lines(lines, to_struct_type(LISTING_SCHEMA)))


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are valid listings."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop(
        "raw_line", "status", "reason"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, raw text and rejection reason."""
    return parsed_df.filter(F.col("status") == REJECTED).select(
        *to_struct_type(LINE_SCHEMA).names, "reason"
    )


@job
def listing_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate raw lines against the declared schema and write the valid ones to a typed table.

    Writes `listings`, `quarantine` (rejected lines), `unexpected_headers` (mismatched files) and
    `line_counts` by status, which sum to the input row count. A rerun overwrites all four.
    """
    results = ResultFolder.open(spark, output, "listing_csv_ingest")
    field_names = to_struct_type(LISTING_SCHEMA).names
    parsed_df = parse_listings(read_repartitioned(spark, source, "listing_lines"))
    results.write("unexpected_headers", mismatched_headers(parsed_df, field_names))
    results.write("quarantine", get_rejected_lines(parsed_df))
    line_counts = parsed_df.groupBy("status", "reason").agg(
        F.count("*").alias("n_lines")
    )
    results.write("line_counts", line_counts)
    return results.write(
        "listings", get_accepted_lines(parsed_df).select("line_id", *field_names)
    )


@job
def listing_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's field types from all of its lines to reveal schema drift across files."""
    lines = read_repartitioned(spark, source, "listing_lines")
    return infer_file_types(lines, to_struct_type(LISTING_SCHEMA).names)
