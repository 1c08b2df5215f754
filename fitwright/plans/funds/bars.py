"""Column definitions and price bar validation shared by all fund jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import parse_date
from fitwright.operators.selection import nullify_non_finite

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_KEYS = ("fund_symbol", "price_date")
# Deduplication order: for each fund and date, the bar with the highest values is the latest.
BAR_RECENCY = ("published_at", "feed_id")


def bar_rejection_reason() -> Column:
    """Return the rejection reason for a raw row, or null if it is a valid bar."""
    date_error = F.when(parse_date("price_date").isNull(), "bad_date")
    return date_error.when(F.col("fund_symbol").isNull(), "no_symbol")


def get_valid_bars(raw_df: DataFrame) -> DataFrame:
    """Parse dates, drop rows missing a symbol or valid date, and set non-finite prices to null."""
    parsed_df = raw_df.withColumn("price_date", parse_date("price_date"))
    return nullify_non_finite(parsed_df.dropna(subset=list(BAR_KEYS)))
