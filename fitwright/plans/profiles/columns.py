"""Column profiles to guide imputation, scaling and encoding."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.operators.statistics import estimate_levels, profile
from fitwright.sources.tables import read_side_table


@job
def table_profile(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = ("fund_prices", "passengers", "market_days", "subscribers"),
) -> DataFrame:
    """Report the type category, row count and missing values for each column of `tables`."""
    return _profile_tables(spark, source, tables, profile)


@job
def one_hot_width_estimate(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = ("passengers", "subscribers"),
    max_levels: int = 100,
) -> DataFrame:
    """Estimate string column cardinality and flag columns too wide for dense one-hot encoding."""
    estimates = _profile_tables(spark, source, tables, estimate_levels)
    return estimates.withColumn("too_wide", F.col("approx_levels") > max_levels)


def _profile_tables(
    spark: SparkSession, source: str, tables: Sequence[str], profile_fn: Callable
) -> DataFrame:
    profiles = [
        profile_fn(read_side_table(spark, source, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, profiles)
