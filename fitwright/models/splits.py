"""Exact search for the split with the highest information gain, over all possible thresholds.

MLlib only evaluates thresholds taken from a sample. Here class counts are aggregated per distinct
value and accumulated in value order across the cluster, so no feature has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.functions.vectors import array_literal
from fitwright.operators.ordering import add_running_totals
from fitwright.operators.selection import unpivot_columns
from fitwright.operators.statistics import distinct_values
from fitwright.sources.small_tables import collect_at_most

# Gains within this tolerance of the maximum are treated as ties.
GAIN_TOLERANCE = 1e-12
MAX_CLASSES = 1000


def count_columns(n_classes: int) -> list[str]:
    """Return the names of the per-class count columns."""
    return [f"class{index}" for index in range(n_classes)]


def total_count(counts: Column) -> Column:
    """Sum an array of class counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def weighted_entropy(counts: Column, n_rows: Column) -> Column:
    """Return the entropy of the class counts in bits, multiplied by `n_rows`."""
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, count: F.when(
            count > 0, acc + count * F.log2(n_rows / count)
        ).otherwise(acc),
    )


def split_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each feature's best split as (feature, n_rows, threshold, gain, n_left).

    Each feature is evaluated on the labelled rows where it is finite. Features with fewer than two
    distinct values are omitted.
    """
    class_rows = collect_at_most(distinct_values(df, label), MAX_CLASSES, "classes")
    classes = sorted(value for (value,) in class_rows) or [None]
    unpivoted_df = unpivot_columns(
        df.dropna(subset=[label]), features, "double", keep=[label]
    )
    counts_df = unpivoted_df.groupBy("column_no", "value").agg(
        *(
            F.count_if(as_column(label) == value).alias(name)
            for name, value in zip(count_columns(len(classes)), classes)
        )
    )
    return best_splits(counts_df, "column_no", len(classes)).select(
        array_literal(features, "string")[F.col("column_no")].alias("feature"),
        "n_rows",
        "threshold",
        "gain",
        "n_left",
    )


def best_splits(counts_df: DataFrame, group_key: str, n_classes: int) -> DataFrame:
    """Return the best split per `group_key` value: column_no, threshold, gain, n_left, n_rows.

    `counts_df` holds the `count_columns` for each group, column_no and distinct value. Thresholds
    are the midpoints of adjacent values. Ties in gain are broken by lowest column_no, then lowest
    threshold.
    """
    partition_keys = list(dict.fromkeys([group_key, "column_no"]))
    left_counts, parent_counts, n_left, n_rows = map(
        F.col, ("before", "total", "n_left", "n_rows")
    )
    right_counts = F.zip_with(
        parent_counts, left_counts, lambda total, left: total - left
    )
    weighted_gain = (
        weighted_entropy(parent_counts, n_rows)
        - weighted_entropy(left_counts, n_left)
        - weighted_entropy(right_counts, n_rows - n_left)
    )
    midpoint = F.col("previous") / 2 + F.col("value") / 2
    # The midpoint of two adjacent doubles may round up to the higher one.
    threshold = F.when(midpoint < F.col("value"), midpoint).otherwise(F.col("previous"))
    candidates_df = (
        add_running_totals(counts_df, partition_keys, "value", count_columns(n_classes))
        .filter(F.col("previous").isNotNull())
        .withColumns(
            {
                "n_left": total_count(left_counts),
                "n_rows": total_count(parent_counts),
                "threshold": threshold,
            }
        )
        .withColumn("gain", F.greatest(weighted_gain / n_rows, F.lit(0.0)))
    )

    # Prune each range block to the gains tied with its maximum, then keep the first split per gain.
    split = F.struct(*partition_keys[1:], "threshold", "gain", "n_left", "n_rows")
    block_best_df = _filter_near_best(candidates_df, ["block", *partition_keys])
    deduplicated_df = block_best_df.groupBy(group_key, "gain").agg(
        F.min(split).alias("split")
    )
    best_df = (
        _filter_near_best(deduplicated_df, [group_key])
        .groupBy(group_key)
        .agg(F.min("split").alias("split"))
    )
    return best_df.select(group_key, "split.*")


def _filter_near_best(
    candidates_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    gain_diff = F.max("gain").over(Window.partitionBy(*partition_keys)) - F.col("gain")
    return candidates_df.withColumn("shortfall", gain_diff).filter(
        F.col("shortfall") <= GAIN_TOLERANCE
    )
