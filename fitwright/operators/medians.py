"""Median computation in bounded memory.

Spark's `median` collects all distinct values of a column in one task. Here, each scan builds a
histogram instead, and the next scan refines only the bucket containing the median.
A few hundred thousand distinct values take two scans and a trillion about four. Each scan is a
plain hash aggregate, many times faster than a quantile sketch, and shuffles only the counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.vectors import array_literal
from fitwright.operators.selection import unpivot_columns

# The first scan uses log-scale buckets as the range is unknown. Doubles span 2,100 powers of two.
BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_RANGE = 4096
_LOWEST_EXPONENT = -1075


def compute_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if it has none.

    For an even count, the two middle values are averaged. A nonzero `rank_error` takes fewer scans
    and instead returns a value from the column within that relative rank error of the median.
    """
    searches = [_MedianSearchRange(name, rank_error) for name in columns]
    pending, bucketize = searches, _bucket_by_magnitude
    while pending:
        values = unpivot_columns(df, [search.column for search in pending], "double")
        buckets = bucketize(values, pending).groupBy("column_no", "bucket")
        bucket_stats = sorted(
            buckets.agg(F.count("*"), F.min("value"), F.max("value")).collect()
        )
        for index, search in enumerate(pending):
            search.narrow([row[2:] for row in bucket_stats if row.column_no == index])
        pending = [search for search in pending if not search.is_done]
        bucketize = _bucket_within_range
    return {search.column: search.median for search in searches}


@dataclass
class _MedianSearchRange:
    """Search state: [`low`, `high`] contains both middle values, with `n_below` values below it."""

    column: str
    rank_error: float
    n_values: int = 0
    n_below: int = 0
    low: float | None = None
    high: float | None = None
    median: float | None = None
    is_done: bool = False

    def narrow(self, buckets: list[tuple[int, float, float]]) -> None:
        """Narrow the range or resolve the median from ordered (count, min, max) buckets."""
        self.n_values = self.n_values or sum(count for count, _, _ in buckets)
        self.is_done = True
        for index, (count, low, high) in enumerate(buckets):
            low_rank, high_rank = (
                (self.n_values - shift) // 2 - self.n_below for shift in (1, 0)
            )
            if low_rank >= count:
                self.n_below += count
                continue
            if high_rank == count:
                self.median = (
                    high if self.rank_error else high / 2 + buckets[index + 1][1] / 2
                )
            elif low == high or high_rank <= self.rank_error * self.n_values:
                self.median = low
            else:
                self.low, self.high, self.is_done = low, high, False
            return


def _bucket_by_magnitude(
    values: DataFrame, _: Sequence[_MedianSearchRange]
) -> DataFrame:
    log_bin = F.floor(
        (F.log2(F.abs("value")) - _LOWEST_EXPONENT) * BUCKETS_PER_DOUBLING
    )
    bucket = (
        F.when(F.col("value") > 0, log_bin)
        .when(F.col("value") < 0, -log_bin)
        .otherwise(0)
    )
    return values.withColumn("bucket", bucket)


def _bucket_within_range(
    values: DataFrame, searches: Sequence[_MedianSearchRange]
) -> DataFrame:
    def get_bound(bounds) -> Column:
        return array_literal(bounds, "double")[F.col("column_no")]

    low = get_bound([s.low for s in searches])
    high = get_bound([s.high for s in searches])
    bucket = F.floor((F.col("value") - low) / (high - low) * BUCKETS_PER_RANGE)
    return values.filter(F.col("value").between(low, high)).withColumn("bucket", bucket)
