"""Read job input tables from Parquet or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.sources.csv_files import (
    has_quoted_line_break,
    read_csv_as_strings,
    cast_columns,
)
from fitwright.sources.csv_records import read_csv_in_splits
from fitwright.sources.files import find_paths
from fitwright.sources.workspace import materialize

# Explicit schemas for tables that may be read from CSV files or a stream.
TABLE_SCHEMAS = {
    "fund_prices": """
        feed_id bigint, fund_symbol string, price_date string, open_price double,
        high_price double, low_price double, close_price double, adj_close double,
        volume bigint, published_at timestamp_ntz""",
    "passengers": """
        passenger_id bigint, survived int, pclass int, full_name string, sex string, age double,
        sib_sp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "market_days": """
        day_id bigint, outlook string, temperature string, humidity string, wind string,
        decision string""",
    "subscribers": """
        customer_id string, gender string, senior_citizen int, partner string, dependents string,
        tenure int, phone_service string, multiple_lines string, internet_service string,
        online_security string, online_backup string, device_protection string,
        tech_support string, streaming_tv string, streaming_movies string, contract string,
        paperless_billing string, payment_method string, monthly_charges double,
        total_charges string, churn string""",
    "flowers": """
        flower_id bigint, sepal_length double, sepal_width double, petal_length double,
        petal_width double, species_code int""",
    "used_cars": """
        car_id bigint, brand_code int, fuel_code int, transmission_code int, seller_code int,
        model_year int, km_driven bigint, owner_count int, selling_price double""",
    "code_names": "list_name string, code bigint, code_name string, corpus_count bigint",
}

# Config key declaring whether CSV fields contain line breaks. Setting it skips the detection scan.
MULTILINE_SETTING = "spark.fitwright.csv.multiline"


def resolve_table_path(spark: SparkSession, source: str, name: str) -> str:
    """Resolve the path of a table.

    `source` is either a table path ending in .parquet or .csv, or a directory containing
    `<name>.parquet` or `<name>.csv`. A table may be a single file or a directory of files.
    """
    source = str(source).rstrip("/")
    if source.endswith((".parquet", ".csv")):
        return source
    for suffix in ("parquet", "csv"):
        if find_paths(spark, f"{source}/{name}.{suffix}"):
            return f"{source}/{name}.{suffix}"
    raise FileNotFoundError(f"{source} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a job's main table from `source`, locating it with `resolve_table_path`."""
    return read_any_table(
        spark, resolve_table_path(spark, source, name), TABLE_SCHEMAS.get(name)
    )


def read_any_table(
    spark: SparkSession, path: str, csv_schema: str | None = None
) -> DataFrame:
    """Read CSV if the path ends in .csv, otherwise Parquet.

    Jobs scan their input several times, so CSV is materialized once as Parquet on shared storage.
    """
    if not path.rstrip("/").endswith(".csv"):
        return spark.read.parquet(path)
    return materialize(parse_csv(spark, path, csv_schema))


def parse_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV like `read_csv`, but split large files across tasks even with multiline fields."""
    setting = spark.conf.get(MULTILINE_SETTING, None)
    multiline = (
        setting.lower() == "true" if setting else has_quoted_line_break(spark, path)
    )
    raw_df = read_csv_as_strings(spark, path, schema, multiline)
    split_df = read_csv_in_splits(spark, path, raw_df.columns) if multiline else None
    return cast_columns(raw_df if split_df is None else split_df, schema)


def read_side_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the same directory as the job's main table."""
    source = str(source).rstrip("/")
    if source.endswith((".parquet", ".csv")):
        source = source.rpartition("/")[0] or "."
    return read_table(spark, source, name)


def read_repartitioned(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table and apply `ensure_parallelism`. Use when rows are expensive to process."""
    return ensure_parallelism(read_table(spark, source, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small table scan so that it uses all cores.

    A table with no more partitions than cores often has all its rows in one file block, so it is
    hash-partitioned by its first column, the ID. Larger tables are returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores, as_column(df.columns[0])) if is_small else df


def read_code_list(spark: SparkSession, source: str, list_name: str) -> DataFrame:
    """Read code, code_name and corpus_count for one list in the `code_names` lookup table."""
    lookup_df = read_side_table(spark, source, "code_names")
    return lookup_df.filter(F.col("list_name") == list_name).drop("list_name")


def code_list_sizes(
    spark: SparkSession, source: str, list_names: Sequence[str]
) -> dict[str, int]:
    """Count the codes in each list. Codes are contiguous and start at 0."""
    lookup_df = read_side_table(spark, source, "code_names")
    filtered_df = lookup_df.filter(F.col("list_name").isin(list(list_names)))
    return dict.fromkeys(list_names, 0) | dict(
        filtered_df.groupBy("list_name").count().collect()
    )
