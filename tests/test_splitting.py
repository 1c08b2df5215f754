import numpy as np
import pytest
from pyspark.sql import functions as F

from fitwright.operators import splitting
from tests.support import physical_plan, collect_sorted_rows


def collect_training_ids(split_df):
    return {row.id for row in split_df.where("split = 'train'").collect()}


@pytest.mark.parametrize(
    ("n_rows", "share", "n_train"),
    [
        (14, {"test_size": 0.4}, 8),
        (90, {"train_size": 0.7}, 62),
        (5000, {"test_size": 0.2}, 4000),
        (7, {"train_size": 1.0}, 7),
        (1, {"test_size": 0.4}, 0),
        (0, {"train_size": 0.7}, 0),
    ],
)
def test_splits_have_exact_sizes(spark, n_rows, share, n_train):
    split_df = splitting.train_test_split(spark.range(n_rows), ["id"], **share)
    assert (split_df.count(), len(collect_training_ids(split_df))) == (n_rows, n_train)
    assert "Exchange" not in physical_plan(split_df)


def test_split_depends_only_on_ids_and_seed(spark):
    ids_df = spark.range(20_000).select(F.col("id").cast("string"))
    train_ids = collect_training_ids(splitting.train_test_split(ids_df, ["id"], 0.7))
    repartitioned_df = splitting.train_test_split(
        ids_df.repartition(13), ["id"], 0.7, max_sorted_rows=1
    )
    assert collect_training_ids(repartitioned_df) == train_ids
    reseeded_ids = collect_training_ids(
        splitting.train_test_split(ids_df, ["id"], 0.7, seed=1)
    )
    assert len(reseeded_ids & train_ids) == pytest.approx(0.49 * 20_000, rel=0.03)


@pytest.mark.parametrize(
    "shares", [{}, {"train_size": 0.5, "test_size": 0.5}, {"test_size": 2.0}]
)
def test_split_requires_exactly_one_valid_fraction(spark, shares):
    with pytest.raises(ValueError):
        splitting.train_test_split(spark.range(5), ["id"], **shares)


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_df, large_df = (
        splitting.stable_split(spark.range(n), ["id"], 0.7) for n in (3000, 10_000)
    )
    assert collect_training_ids(small_df) == {
        row_id for row_id in collect_training_ids(large_df) if row_id < 3000
    }
    assert abs(len(collect_training_ids(large_df)) - 7000) < 150


def test_class_quotas_use_largest_remainder_and_break_ties_by_lowest_class():
    assert splitting.allocate_class_quotas({5: 1, 3: 1, 4: 1}, 2) == {3: 1, 4: 1, 5: 0}
    assert splitting.allocate_class_quotas({0: 6, 1: 3, 2: 1}, 7) == {0: 4, 1: 2, 2: 1}


def test_stratified_split_meets_class_quotas(spark, many_partitions):
    log_bucket = F.floor(F.log1p(F.col("id") - 4000))
    label = F.when(F.col("id") < 4000, -1).when(F.col("id") < 6000, log_bucket)
    df = spark.range(6050).withColumn("label", label)
    split_df = splitting.stratified_split(df, ["id"], "label", 0.7)
    class_counts_df = split_df.groupBy("label", "class_train_size").agg(
        F.count_if(F.col("split") == "train"), F.count("*")
    )
    for _, quota, n_train, n_rows in class_counts_df.collect():
        assert quota == n_train and abs(n_train - 0.7 * n_rows) < 1
    assert (split_df.count(), len(collect_training_ids(split_df))) == (6000, 4200)
    repartitioned_df = splitting.stratified_split(
        df.repartition(5), ["id"], "label", 0.7, index=df
    )
    assert collect_training_ids(repartitioned_df) == collect_training_ids(split_df)


def test_each_epoch_uses_independent_permutation(spark, many_partitions):
    batches_pdf = splitting.assign_batches(
        spark.range(2000), ["id"], 16, epochs=[1, 2, 3]
    ).toPandas()
    positions = (
        batches_pdf.pivot(index="id", columns="epoch_no", values="place")
        .reset_index()
        .to_numpy()
    )
    assert (np.sort(positions, axis=0) == np.arange(2000)[:, None]).all()
    assert np.abs(np.corrcoef(positions.T) - np.eye(4)).max() < 0.1
    assert (batches_pdf["batch_no"] == batches_pdf["place"] // 16).all()


@pytest.mark.parametrize(("n_rows", "last_batch"), [(8, 1), (9, None), (10, 2)])
def test_last_batch_is_dropped_only_if_it_has_one_row(spark, n_rows, last_batch):
    batches_df = splitting.assign_batches(spark.range(n_rows), ["id"], 4, seed=None)
    assert collect_sorted_rows(batches_df, "id", "batch_no")[-1] == (
        n_rows - 1,
        last_batch,
    )
