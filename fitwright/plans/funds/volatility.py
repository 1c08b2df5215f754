"""Fund volatility, measured as the sample standard deviation of closing prices, not returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import finite_or_null, format_year_month, parse_date
from fitwright.operators.lookups import lookup
from fitwright.operators.ordering import latest_per_key, top_k_per_group
from fitwright.operators.selection import filter_date_range, get_time_series
from fitwright.operators.statistics import group_volatility
from fitwright.plans.funds.bars import (
    BAR_KEYS,
    BAR_RECENCY,
    PRICE_COLUMNS,
    get_valid_bars,
)
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder, checkpoint
from fitwright.workflows.screening import (
    volatility_sort_order,
    rank_by_volatility,
    screen_by_volatility,
)

START, END = "2021-10-01", "2021-11-01"


@job
def fund_volatility_screen(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: str = START,
    end: str = END,
    n_funds: int = 10,
) -> DataFrame:
    """Find the most volatile funds in a date range and min-max scale their prices.

    Each price column is scaled across all selected rows to keep the funds comparable.
    Writes `scaled_prices` as CSV. Rows with unparseable dates go to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "fund_volatility_screen")
    raw_df = read_table(spark, source, "fund_prices")
    results.write("quarantine", raw_df.filter(parse_date("price_date").isNull()))

    bars = raw_df.select("feed_id", *BAR_KEYS, *PRICE_COLUMNS, "volume")
    scaled_df = screen_by_volatility(
        bars, *BAR_KEYS, "close_price", PRICE_COLUMNS, start, end, n_funds
    )
    results.write_csv("scaled_prices", scaled_df)
    return scaled_df


@job
def top_fund_close_series(
    spark: SparkSession,
    source: str,
    *,
    start: str = START,
    end: str = END,
    n_funds: int = 10,
) -> DataFrame:
    """Return the unscaled closing prices of the most volatile funds for a time series chart."""
    bars = _read_bars_in_range(spark, source, start, end)
    ranked_df = rank_by_volatility(bars, "fund_symbol", "close_price", n_funds)
    top_funds = checkpoint(
        ranked_df.select("fund_symbol", F.col("rank").cast("int").alias("fund_rank"))
    )
    top_fund_bars = lookup(bars, top_funds, "fund_symbol", "inner")
    return top_fund_bars.select("fund_rank", *BAR_KEYS, "feed_id", "close_price")


@job
def fund_close_series(
    spark: SparkSession, source: str, *, symbol: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the unscaled closing prices of the fund `symbol` for a time series chart."""
    bars = _read_bars_in_range(spark, source, start, end)
    return get_time_series(bars, "fund_symbol", symbol, "price_date", "close_price")


@job
def fund_volatility_ranking(
    spark: SparkSession, source: str, *, start: str = START, end: str = END
) -> DataFrame:
    """Rank all funds by volatility in a date range, including duplicate bars and corrections."""
    bars = _read_bars_in_range(spark, source, start, end)
    ranked_df = rank_by_volatility(bars, "fund_symbol", "close_price")
    return ranked_df.withColumnsRenamed({"n_values": "n_prices", "rank": "fund_rank"})


@job
def fund_monthly_volatility_leaders(
    spark: SparkSession, source: str, *, n_funds: int = 10
) -> DataFrame:
    """Find each month's most volatile funds, using only the latest version of each bar."""
    raw_df = read_table(spark, source, "fund_prices").select(
        *BAR_KEYS, *BAR_RECENCY, "close_price"
    )
    bars = latest_per_key(get_valid_bars(raw_df), BAR_KEYS, BAR_RECENCY)
    bars_with_month = bars.withColumn("price_month", format_year_month("price_date"))
    volatility_df = group_volatility(
        bars_with_month, ["price_month", "fund_symbol"], "close_price", "n_days"
    )
    eligible_df = volatility_df.filter(F.col("n_days") >= 2)
    sort_order = volatility_sort_order("fund_symbol")
    top_funds = top_k_per_group(
        eligible_df, ["price_month"], sort_order, n_funds, "fund_rank"
    )
    return top_funds.select(
        "price_month", "fund_rank", "fund_symbol", "n_days", "volatility"
    )


def _read_bars_in_range(
    spark: SparkSession, source: str, start: str, end: str
) -> DataFrame:
    bars = filter_date_range(
        read_table(spark, source, "fund_prices"), "price_date", start, end
    )
    return bars.withColumn("close_price", finite_or_null("close_price"))
