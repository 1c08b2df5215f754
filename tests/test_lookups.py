import pytest
from pyspark.sql import functions as F

from fitwright.operators import lookups
from tests.support import physical_plan, collect_sorted_rows, settings_of

OVER_BROADCAST_BYTES = lookups.BROADCAST_BYTES + 1


@pytest.fixture
def no_automatic_broadcast(spark, many_partitions):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 7 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(9000).withColumn("key", key.cast("int"))


@pytest.fixture(scope="module")
def dictionary(spark):
    key_frequency = F.when(F.col("id") == 7, 3000).otherwise(1).alias("uses")
    return spark.range(6000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("code"), key_frequency
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("frequency", [None, "uses"])
def test_large_lookup_matches_broadcast_join_without_partition_skew(
    no_automatic_broadcast, facts, dictionary, how, frequency
):
    broadcast_df = lookups.lookup(facts, dictionary, "key", how, frequency=frequency)
    shuffled_df = lookups.lookup(
        facts, dictionary, "key", how, OVER_BROADCAST_BYTES, frequency
    )
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert shuffled_df.schema == broadcast_df.schema
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)
    partition_sizes = [
        size
        for _, size in shuffled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_lookup_preserves_column_that_collides_with_salt_column(facts, dictionary):
    conflicting_df = facts.filter("id = 3").withColumn("_Share", F.lit("mine"))
    joined = lookups.lookup(
        conflicting_df,
        dictionary,
        "key",
        n_bytes=OVER_BROADCAST_BYTES,
        frequency="uses",
    )
    assert collect_sorted_rows(joined) == [(3, 7, "mine", -7)]


def test_size_estimate_includes_strings_and_arrays(spark):
    rows = [("é" * 500, [1.0] * 100), (None, None)]
    df = spark.createDataFrame(rows, "t string, v array<double>")
    assert 1800 < lookups.estimate_size_bytes(df) < 2000
    assert lookups.estimate_size_bytes(df.limit(0)) == 0


def test_filter_by_keys_does_not_duplicate_rows_for_repeated_keys(spark, facts):
    keys = spark.createDataFrame([(4,), (4,), (None,)], "key int")
    assert collect_sorted_rows(lookups.filter_by_keys(facts, keys, "key")) == [(4, 4)]


def test_columns_are_joined_by_id_not_position(spark):
    features = spark.createDataFrame([(3, 0.3), (1, 0.1)], "id int, pc double")
    labels = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "id int, label string"
    )
    assert collect_sorted_rows(
        lookups.join_columns_by_id(features, labels, ["id"])
    ) == [(1, 0.1, "a"), (3, 0.3, "c")]
