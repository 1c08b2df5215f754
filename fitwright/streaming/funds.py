"""Streaming jobs for fund price bars."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import format_year_month, sample_stddev
from fitwright.operators.repeats import deduplicate_by_id
from fitwright.operators.scaling import Scaler, fit_min_max
from fitwright.plans.funds.bars import PRICE_COLUMNS, get_valid_bars
from fitwright.sources.tables import TABLE_SCHEMAS, read_table
from fitwright.sources.workspace import ResultFolder
from fitwright.streaming.feeds import (
    FILES_PER_BATCH,
    RunningStream,
    start_upsert_stream,
    read_file_stream,
    start_query,
)


@job
def follow_fund_volatility(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    state_partitions: int = 0,
) -> RunningStream:
    """Upsert each fund's monthly mean close price and volatility into the `current` table.

    Rows are deduplicated by feed_id regardless of how late they arrive. Corrections are counted
    in addition to the original bars.
    """
    bars = get_valid_bars(
        read_file_stream(spark, inbox, TABLE_SCHEMAS["fund_prices"], files_per_batch)
    )
    keys = ["fund_symbol", "price_month"]
    close_prices = (
        bars.filter(F.col("close_price").isNotNull())
        .withColumn("price_month", format_year_month("price_date"))
        .select("feed_id", *keys, "close_price")
    )
    by_month = deduplicate_by_id(close_prices, "feed_id").groupBy(*keys)
    monthly_stats = by_month.agg(
        F.count("*").alias("n_prices"),
        F.avg("close_price").alias("mean_close"),
        sample_stddev("close_price").alias("volatility"),
    )
    results = ResultFolder.open(spark, output, "follow_fund_volatility")
    return start_upsert_stream(monthly_stats, keys, results, interval, state_partitions)


@job
def follow_scaled_prices(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    *,
    history: str,
    fitted_before: str = "2021-10-01",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> RunningStream:
    """Min-max scale incoming bars without clipping and append them to `scaled_prices`.

    The first run fits the `scaler` on the bars in `history` published before `fitted_before`.
    Restarts reuse the saved scaler, so all output rows are scaled consistently.
    """
    results = ResultFolder.open(spark, output, "follow_scaled_prices")
    if not results.has("scaler"):
        is_before_cutoff = F.col("published_at") < F.lit(fitted_before).cast(
            "timestamp_ntz"
        )
        history_df = read_table(spark, history, "fund_prices").filter(is_before_cutoff)
        results.write("scaler", fit_min_max(history_df, PRICE_COLUMNS).to_table(spark))
    scaler = Scaler.from_table(results.read("scaler"))

    bars = read_file_stream(spark, inbox, TABLE_SCHEMAS["fund_prices"], files_per_batch)
    scaled_df = scaler.transform(bars).select("feed_id", "fund_symbol", *PRICE_COLUMNS)
    path = results.path("scaled_prices")
    writer = scaled_df.writeStream.format("parquet").option("path", path)
    query = start_query(writer, results, interval)
    return RunningStream(
        query, lambda: spark.read.schema(scaled_df.schema).parquet(path)
    )
