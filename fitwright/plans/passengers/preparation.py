"""Cleaning and numeric encoding of the raw passenger table."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.catalog import job
from fitwright.operators.encoding import Levels
from fitwright.sources.csv_files import read_csv
from fitwright.sources.tables import read_table, resolve_table_path
from fitwright.sources.workspace import ResultFolder
from fitwright.workflows.preparation import clean_table, encode_table

SEX_CODES = {"male": 0, "female": 1}


def clean_passengers(passengers: DataFrame, method: str) -> DataFrame:
    """Drop incomplete rows or impute missing numeric values, then encode `sex`."""
    return clean_table(
        passengers, method, {"sex": SEX_CODES}, id_columns=["passenger_id"]
    )


@job
def prepare_passengers(
    spark: SparkSession, source: str, output: str | None = None, *, method: str
) -> DataFrame:
    """Handle nulls by `method` (drop, median or mean), encode `sex` and one-hot encode strings.

    Names and tickets are nearly unique per row, so each string column is stored as the index of
    its active indicator. Writes the CSV folder `processed_<input name>`, the list of
    `indicators`, and `shapes` (the table's dimensions before and after encoding).
    """
    path = resolve_table_path(spark, source, "passengers")
    cleaned_df = clean_passengers(read_table(spark, path, "passengers"), method)
    return encode_table(
        cleaned_df, ResultFolder.open(spark, output, "prepare_passengers"), path
    )


@job
def passenger_prepare_drop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Preprocess the passenger table, dropping rows with missing values."""
    return prepare_passengers(spark, source, output, method="drop")


@job
def passenger_prepare_median(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Preprocess the passenger table, imputing missing numeric values with exact medians."""
    return prepare_passengers(spark, source, output, method="median")


@job
def passenger_prepare_mean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Preprocess the passenger table, imputing missing numeric values with column means."""
    return prepare_passengers(spark, source, output, method="mean")


@job
def passenger_category_levels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the label-encoding dictionary for each string column. Writes `levels` for reuse."""
    levels = Levels.fit(read_table(spark, source, "passengers"))
    results = ResultFolder.open(spark, output, "passenger_category_levels")
    return results.write("levels", levels.table).withColumnRenamed(
        "n_rows", "n_passengers"
    )


@job
def passenger_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the passenger table as CSV under `exported` and read it back without data loss."""
    passengers = read_table(spark, source, "passengers")
    results = ResultFolder.open(spark, output, "passenger_csv_round_trip")
    results.write_csv("exported/passengers.csv", passengers)
    return read_csv(spark, results.path("exported/passengers.csv"), passengers.schema)
