"""Deterministic train/test splits and mini-batches.

Rows are ordered by a seeded hash of their IDs, so results are independent of row order and
partitioning, and stable across task retries. Exact splits only search for the cutoff, the last
training row in that order. Rows are then assigned by comparing them with the cutoff, so the full
table is never sorted or shuffled. IDs must be unique and non-null.
"""

from collections.abc import Mapping, Sequence
from math import ceil, floor, isqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.operators.ordering import add_row_numbers
from fitwright.sources.small_tables import collect_at_most, create_local_df

TRAIN, TEST = "train", "test"
MAX_CLASSES = 100_000
MAX_SORTED_ROWS = 100_000

_KEY_BITS = 56
_DIGIT_BITS = 8


def shuffle_key(id_columns: Sequence[str], seed: int, *salt_cols: Column) -> Column:
    """Return a pseudo-random key below 2 ** 56, hashed from the IDs, the seed and `salt_cols`."""
    row_hash = F.xxhash64(
        F.lit(seed).cast("bigint"), *salt_cols, *map(as_column, id_columns)
    )
    return F.shiftrightunsigned(row_hash, 64 - _KEY_BITS)


def in_split(name: str) -> Column:
    """Return a predicate for rows in the named split."""
    return F.col("split") == name


def train_count(n_rows: int, train_size: float | None, test_size: float | None) -> int:
    """Return the training row count, rounding down for `train_size` and up for `test_size` rows."""
    if (train_size is None) == (test_size is None):
        raise ValueError("give either train_size or test_size")
    if not 0 <= (train_size if test_size is None else test_size) <= 1:
        raise ValueError("a share must lie between 0 and 1")
    return (
        floor(train_size * n_rows)
        if test_size is None
        else n_rows - ceil(test_size * n_rows)
    )


def stable_split(
    df: DataFrame, id_columns: Sequence[str], train_size: float, seed: int = 0
) -> DataFrame:
    """Add `split`, assigning each row independently. The `train_size` fraction is approximate."""
    return _add_split_column(
        df, shuffle_key(id_columns, seed) < train_count(2**_KEY_BITS, train_size, None)
    )


def train_test_split(
    df: DataFrame,
    id_columns: Sequence[str],
    train_size: float | None = None,
    test_size: float | None = None,
    seed: int = 0,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Add `split`, assigning exactly `train_count` rows to the training set.

    The cutoff hash is found by radix selection: each scan counts 256 buckets and narrows the
    search to one, until at most `max_sorted_rows` candidates remain to be sorted.
    """
    sort_key = _place(id_columns, seed)
    candidates_df = df.select(sort_key.alias("place"))
    rank = None
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        hash_prefix = F.shiftright("place.key", shift)
        bucket_counts = sorted(candidates_df.groupBy(hash_prefix).count().collect())
        if rank is None:
            rank = train_count(
                sum(size for _, size in bucket_counts), train_size, test_size
            )
        if rank == 0:
            return _add_split_column(df, F.lit(False))
        cutoff_prefix, size, rank = _find_bucket_for_rank(bucket_counts, rank)
        candidates_df = candidates_df.filter(hash_prefix == cutoff_prefix)
        if size <= max_sorted_rows:
            break
    cutoff_row = (
        candidates_df.orderBy("place").limit(rank).agg(F.max("place")).first()[0]
    )
    cutoff_key = F.struct(*map(F.lit, cutoff_row)).cast(
        candidates_df.schema["place"].dataType
    )
    return _add_split_column(df, sort_key <= cutoff_key)


def stratified_split(
    df: DataFrame,
    id_columns: Sequence[str],
    label_col: str,
    train_size: float = 0.7,
    seed: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `split` and `class_train_size`, preserving class proportions with an exact train size.

    Rows with a null label are dropped. A class of n rows is hashed into about sqrt(n) buckets, and
    only the bucket containing its cutoff is sorted, so class skew does not cause a bottleneck.
    The search takes three scans. If `df` is expensive to read, pass its IDs and labels as `index`.
    """
    spark = df.sparkSession
    labeled_df = (df if index is None else index).filter(
        as_column(label_col).isNotNull()
    )
    class_sizes = dict(
        collect_at_most(labeled_df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    )
    quotas = allocate_class_quotas(
        class_sizes, train_count(sum(class_sizes.values()), train_size, None)
    )
    schema = (
        labeled_df.select(label_col)
        .schema.add("class_train_size", "long")
        .add("_n_buckets", "long")
    )
    classes_df = create_local_df(
        spark, [(c, quotas[c], isqrt(n)) for c, n in class_sizes.items()], schema
    )

    sort_key = _place(id_columns, seed)
    bucket = F.pmod(sort_key["key"], F.col("_n_buckets"))
    bucketed_df = labeled_df.join(F.broadcast(classes_df), label_col).select(
        *classes_df.columns, bucket.alias("_bucket"), sort_key.alias("_place")
    )
    cutoffs_df = classes_df.join(
        _find_train_cutoffs(bucketed_df, label_col), label_col, "left"
    )
    cutoffs_df = create_local_df(
        spark, collect_at_most(cutoffs_df, MAX_CLASSES, "classes"), cutoffs_df.schema
    )
    is_training = F.struct(bucket.alias("_bucket"), sort_key.alias("_place")) <= F.col(
        "_last"
    )
    split_df = _add_split_column(
        df.join(F.broadcast(cutoffs_df), label_col), is_training
    )
    return split_df.select(*map(as_column, df.columns), "class_train_size", "split")


def allocate_class_quotas(class_sizes: Mapping, total: int) -> dict:
    """Allocate `total` rows across classes by largest remainder, breaking ties by lowest label."""
    n_rows = sum(class_sizes.values())
    quotas = {label: size * total // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] * total % n_rows), label)
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_batches(
    df: DataFrame,
    id_columns: Sequence[str],
    batch_size: int,
    epochs: Sequence[int] = (1,),
    seed: int | None = 0,
    drop_singleton: bool = True,
) -> DataFrame:
    """Return one row per epoch and input row, with `epoch_no` and 0-based `place` and `batch_no`.

    Each epoch has its own pseudo-random order; `seed=None` orders by ID instead. With
    `drop_singleton`, a final batch of exactly one row gets a null `batch_no`.
    """
    if batch_size < 1 or not epochs:
        raise ValueError("batches need a positive size and at least one epoch")
    exploded_df = df.withColumn("epoch_no", F.explode(F.lit(sorted(set(epochs)))))
    shuffle_keys = (
        [] if seed is None else [shuffle_key(id_columns, seed, F.col("epoch_no"))]
    )
    numbered_df = add_row_numbers(
        exploded_df, [*shuffle_keys, *id_columns], "place", within=["epoch_no"]
    )
    batch_no = F.expr(f"place div {batch_size}")
    if drop_singleton and batch_size > 1:
        last_index = numbered_df.agg(F.max("place")).first()[0]
        if last_index is not None and last_index % batch_size == 0:
            batch_no = F.when(F.col("place") < last_index, batch_no)
    return numbered_df.withColumn("batch_no", batch_no)


def _place(id_columns: Sequence[str], seed: int) -> Column:
    """Build the sort key for the pseudo-random row order. IDs break ties on hash collisions."""
    id_fields = [as_column(name).alias(f"id{i}") for i, name in enumerate(id_columns)]
    return F.struct(shuffle_key(id_columns, seed).alias("key"), *id_fields)


def _add_split_column(df: DataFrame, is_training: Column) -> DataFrame:
    return df.withColumn("split", F.when(is_training, TRAIN).otherwise(TEST))


def _find_bucket_for_rank(bucket_counts: list[Row], rank: int) -> tuple[int, int, int]:
    """Return the prefix and size of the bucket containing a 1-based rank, and the rank in it."""
    for prefix, size in bucket_counts:
        if rank <= size:
            return prefix, size, rank
        rank -= size
    raise RuntimeError("the table changed while it was being split")


def _find_train_cutoffs(bucketed_df: DataFrame, label_col: str) -> DataFrame:
    """Return the bucket and sort key of each class's last training row, if any, as `_last`."""
    running_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("_bucket")
    )
    cutoff_buckets_df = (
        bucketed_df.groupBy(label_col, "class_train_size", "_bucket")
        .count()
        .withColumn(
            "_rank", F.col("class_train_size") - (running_count - F.col("count"))
        )
        .filter(F.col("_rank").between(1, F.col("count")))
        .select(label_col, "_bucket", "_rank")
    )
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("_place"))
    return (
        bucketed_df.join(F.broadcast(cutoff_buckets_df), [label_col, "_bucket"])
        .withColumn("_fills_quota", rank == F.col("_rank"))
        .filter("_fills_quota")
        .select(label_col, F.struct("_bucket", "_place").alias("_last"))
    )
