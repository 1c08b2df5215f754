"""Operators that require a total order but avoid sorting a table or group in a single task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitwright.functions.values import ColumnOrName, as_column
from fitwright.sources.small_tables import collect_at_most, create_local_df
from fitwright.sources.workspace import materialize

MAX_MERGED_ROWS = 100_000
# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33
_MAX_SPANS = 1_000_000


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int | None,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `k` rows (all if None) sorted by `order_by`, which must break all ties.

    `rank` names an optional 1-based rank column. Each task emits only its local top `k`, unless
    `k` is too large to merge in one task, in which case a full distributed sort is used.
    """
    rank_column = rank or "_rank"
    if k is not None and k <= MAX_MERGED_ROWS:
        top_rows = (
            df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
        )
        ranked = top_rows.withColumn(rank_column, F.monotonically_increasing_id() + 1)
    else:
        ranked = add_row_numbers(df, order_by, rank_column, start=1)
        ranked = ranked if k is None else ranked.filter(F.col(rank_column) <= k)
    return ranked if rank else ranked.orderBy(rank_column).drop(rank_column)


def limit_rows(
    df: DataFrame, n_rows: int, order_by: Sequence[ColumnOrName], rank: str
) -> DataFrame:
    """Return the first `n_rows` rows, ranked from 1, for a trial run. 0 means no limit."""
    if n_rows < 0:
        raise ValueError("the number of rows must not be negative")
    return top_k(df, order_by, n_rows or None, rank)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str,
) -> DataFrame:
    """Return each group's top `k` rows, ranked from 1. Spark applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the `recency` columns.

    Spark applies the limit before the shuffle, so each task emits one row per key regardless of
    the number of duplicates.
    """
    # Sorts compare a prefix of the first column before full rows. A hash makes it selective.
    group_by = [F.xxhash64(*keys), *keys]
    return top_k_per_group(
        df, group_by, [F.desc(col) for col in recency], 1, "_rank"
    ).drop("_rank")


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, which must break all ties.

    Numbering restarts for each `within` group. Those columns must be low-cardinality and non-null.
    The rows are globally sorted and materialized. Each row number is then the row's offset within
    its partition plus the row count of the preceding partitions.
    """
    ordered = df.orderBy(*within, *order_by)
    indexed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_block", F.shiftright("_place", _ROW_OFFSET_BITS))
    span_keys = ["_block", *within]
    spans = indexed.groupBy(*span_keys).agg(
        F.min("_place").alias("_first"), F.count("*")
    )

    row_counts, offsets = Counter(), []
    for block, *group, min_id, size in sorted(
        collect_at_most(spans, _MAX_SPANS, "sorted ranges")
    ):
        offsets.append((block, *group, start + row_counts[tuple(group)] - min_id))
        row_counts[tuple(group)] += size
    schema = spans.select(*span_keys, F.col("_first").alias("_shift")).schema
    joined = indexed.join(
        F.broadcast(create_local_df(df.sparkSession, offsets, schema)), span_keys
    )
    row_number = F.col("_place") + F.col("_shift")
    return joined.select(*map(as_column, df.columns), row_number.alias(output_column))


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, count_columns: Sequence[str]
) -> DataFrame:
    """Add running totals of integer `count_columns`, ordered within groups of any size.

    Adds the arrays `before` (sums over the group's preceding rows) and `total` (sums over the
    whole group), plus the `previous` value of `order_by`. That column must be unique within a
    group, and the `group_by` columns must not be null.

    Rows are range-partitioned evenly, with the partition ID in `block`, and each partition is
    windowed independently. Only a partition's first and last groups can span other partitions, so
    the broadcast carryover table has at most two rows per partition.
    """
    # Counts compress so well that Spark would otherwise coalesce millions of rows into a partition.
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    n_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    partitioned = df.repartitionByRange(n_partitions, *group_by, order_by)
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    block_keys = ["block", *group_by]

    def compute_totals(partition_keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order_by)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_sums = [
            F.nvl(F.sum(name).over(preceding_frame), F.lit(0)) for name in count_columns
        ]
        return F.struct(
            F.array(*prefix_sums).alias("before"),
            F.array(*(F.sum(name).over(full_frame) for name in count_columns)).alias(
                "total"
            ),
            F.max(order_by).over(preceding_frame).alias("previous"),
            F.count("*").over(full_frame).alias("n_rows"),
        )

    block_totals = blocks.groupBy(*block_keys).agg(
        F.max(order_by).alias(order_by),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    local, carryover = F.col("_own"), F.col("_carry")
    carryovers = block_totals.select(
        *block_keys, compute_totals(group_by).alias("_carry")
    )
    by_block = blocks.repartitionById(n_partitions, "block")
    joined = by_block.withColumn("_own", compute_totals(block_keys)).join(
        F.broadcast(carryovers.filter(carryover["n_rows"] > 1)), block_keys, "left"
    )
    global_prefix_sums = F.zip_with(
        carryover["before"], local["before"], lambda x, y: x + y
    )
    return joined.select(
        *blocks.columns,
        F.coalesce(global_prefix_sums, local["before"]).alias("before"),
        F.coalesce(carryover["total"], local["total"]).alias("total"),
        F.coalesce(local["previous"], carryover["previous"]).alias("previous"),
    )
