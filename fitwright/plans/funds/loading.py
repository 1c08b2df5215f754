"""Ingestion of the raw price feed into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import is_finite, format_year_month, parse_date
from fitwright.plans.funds.bars import (
    BAR_KEYS,
    BAR_RECENCY,
    bar_rejection_reason,
    get_valid_bars,
)
from fitwright.sources.files import files_digest, find_paths
from fitwright.sources.merged_table import MergedTable, delivery_tag
from fitwright.sources.small_tables import collect_at_most
from fitwright.sources.tables import read_table, resolve_table_path
from fitwright.sources.workspace import ResultFolder, materialize

CURRENT_BAR_SCHEMA = """
    fund_symbol string, price_date date, open_price double, high_price double, low_price double,
    close_price double, adj_close double, volume bigint, feed_id bigint,
    published_at timestamp_ntz"""
_ALL_MONTHS = 9999 * 12


@job
def fund_price_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load valid bars into a table partitioned by month and reconcile row counts with the feed.

    Overwrites only the `prices` partitions for months in the input. `n_copies` records how often
    each bar occurs in the feed. Duplicates and rows missing a valid date or a symbol go to
    `quarantine`, once per distinct row and status, with their count in `n_rows`. Returns counts
    from both tables by month and status, which sum to the input row count.

    The quarantine is partitioned by `batch`, and loading a month overwrites its partition. Rows
    outside the loaded months go to a partition keyed by the input files, untouched by other loads.
    """
    results = ResultFolder.open(spark, output, "fund_price_load")
    month = F.nvl(format_year_month(parse_date("price_date")), F.lit("none"))
    raw_df = read_table(spark, source, "fund_prices").withColumn("price_month", month)
    valid_df = _count_duplicates(raw_df.filter(bar_rejection_reason().isNull()))
    parsed_df = valid_df.withColumn("price_date", parse_date("price_date"))
    saved_prices = results.replace_partitions("prices", parsed_df, "price_month")

    dates_df = (
        raw_df.filter(F.col("fund_symbol").isNotNull()).select("price_date").distinct()
    )
    months_df = dates_df.filter(month != "none").select(month).distinct()
    months = [row[0] for row in collect_at_most(months_df, _ALL_MONTHS, "months")]
    current_load_df = saved_prices.filter(F.col("price_month").isin(months))
    loaded_df = current_load_df.withColumn(
        "price_date", F.col("price_date").cast("string")
    )
    invalid_df = _count_duplicates(raw_df.filter(bar_rejection_reason().isNotNull()))
    duplicates = _split_counts_by_status(
        loaded_df.filter(F.col("n_copies") > 1), F.lit("loaded")
    )
    flagged_df = duplicates.unionByName(
        _split_counts_by_status(invalid_df, bar_rejection_reason())
    )
    input_digest = files_digest(spark, resolve_table_path(spark, source, "fund_prices"))
    quarantine_df = _quarantine(
        flagged_df.filter(F.col("status") != "loaded"), months, input_digest, results
    )

    accepted_df = loaded_df.withColumns({"status": F.lit("loaded"), "n_rows": F.lit(1)})
    audit_df = accepted_df.select(quarantine_df.columns).unionByName(quarantine_df)
    n_missing_close = F.when(is_finite("close_price"), 0).otherwise(F.col("n_rows"))
    return audit_df.groupBy("price_month", "status").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("fund_symbol").alias("n_funds"),
        F.sum(n_missing_close).alias("n_missing_close"),
    )


@job
def merge_price_deliveries(
    spark: SparkSession, inbox: str, output: str | None = None
) -> DataFrame:
    """Upsert each delivery in the `inbox` folder, keeping the latest bar per fund and date.

    A delivery is a file or folder ending in .parquet or .csv. Merged deliveries are skipped unless
    their files have changed, so a rerun resumes at the first unfinished or changed one. Merge order
    does not affect the result. Writes `current_bars` and `quarantine`, and returns `current_bars`.
    """
    results = ResultFolder.open(spark, output, "merge_price_deliveries")
    table = current_bars(results)
    for path in find_paths(spark, f"{inbox}/*.{{parquet,csv}}"):
        delivery_id = f"{path} {files_digest(spark, path)}"
        if table.has_merged(delivery_id):
            continue
        raw_df = read_table(spark, path, "fund_prices")
        invalid_df = raw_df.withColumn("reason", bar_rejection_reason()).filter(
            F.col("reason").isNotNull()
        )
        results.write(f"quarantine/delivery={delivery_tag(path)}", invalid_df)
        table.merge(get_valid_bars(raw_df), delivery_id)
    return table.read()


def current_bars(results: ResultFolder) -> MergedTable:
    """Return the `current_bars` table in the given output folder."""
    path = results.path("current_bars")
    return MergedTable(results.spark, path, CURRENT_BAR_SCHEMA, BAR_KEYS, BAR_RECENCY)


def _quarantine(
    df: DataFrame, months: list[str], input_digest: str, results: ResultFolder
) -> DataFrame:
    """Overwrite the quarantine partitions for `months` and `input_digest`, and return the rows."""
    month = F.col("price_month")
    batch = F.when(month.isin(months), month).otherwise(
        f"load-{delivery_tag(input_digest)}"
    )
    batched_df = materialize(df.withColumn("batch", batch))
    non_empty_batches = {
        name for (name,) in batched_df.select("batch").distinct().collect()
    }
    for empty_batch in set(months) - non_empty_batches:
        if find_paths(results.spark, results.path(f"quarantine/batch={empty_batch}")):
            results.write(f"quarantine/batch={empty_batch}", df.limit(0))
    results.replace_partitions("quarantine", batched_df, "batch")
    return batched_df.drop("batch")


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def _split_counts_by_status(distinct_df: DataFrame, status: Column) -> DataFrame:
    """Split each row's `n_copies` into one occurrence with `status` and the rest as "repeat"."""
    first_occurrence = F.struct(status.alias("status"), F.lit(1).alias("n_rows"))
    duplicates = F.struct(
        F.lit("repeat").alias("status"), (F.col("n_copies") - 1).alias("n_rows")
    )
    exploded_df = distinct_df.select(
        "*", F.inline(F.array(first_occurrence, duplicates))
    )
    return exploded_df.filter(F.col("n_rows") > 0).drop("n_copies")
