import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fitwright.operators import ordering
from tests.support import physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with distinct values in three groups, heavily skewed toward one hot key."""
    rng = random.Random(1)
    groups = ["hot"] * 400 + ["a"] * 30 + ["z"]
    return [
        (g, v, rng.randrange(5)) for g, v in zip(groups, rng.sample(range(10_000), 431))
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "g string, v bigint, n bigint")


def test_row_numbers_are_consecutive_across_partitions(skewed, skewed_rows):
    numbered_df = ordering.add_row_numbers(skewed, [F.desc("v")], "place", start=1)
    descending_values = sorted((v for _, v, _ in skewed_rows), reverse=True)
    assert collect_sorted_rows(numbered_df, "place", "v") == list(
        enumerate(descending_values, start=1)
    )
    assert numbered_df.rdd.getNumPartitions() > 1


def test_row_numbers_restart_in_each_group(skewed, skewed_rows):
    numbered_df = ordering.add_row_numbers(skewed, ["v"], "place", within=["g"])
    expected = [
        (group, row_number, v)
        for group in ("a", "hot", "z")
        for row_number, v in enumerate(
            sorted(v for g, v, _ in skewed_rows if g == group)
        )
    ]
    assert collect_sorted_rows(numbered_df, "g", "place", "v") == expected


def test_add_row_numbers_handles_empty_input(skewed):
    assert ordering.add_row_numbers(skewed.limit(0), ["v"], "place").count() == 0


def test_running_totals_accumulate_across_range_partitions(skewed, skewed_rows):
    totals_df = ordering.add_running_totals(skewed, ["g"], "v", ["n"])
    expected = []
    for group in ("a", "hot", "z"):
        values, counts = zip(*sorted((v, n) for g, v, n in skewed_rows if g == group))
        for value, prefix_sum, previous in zip(
            values, accumulate(counts, initial=0), (None, *values)
        ):
            expected.append((group, value, [prefix_sum], [sum(counts)], previous))
    assert (
        collect_sorted_rows(totals_df, "g", "v", "before", "total", "previous")
        == expected
    )
    assert totals_df.filter("g = 'hot'").select("block").distinct().count() > 4


def test_top_k_orders_nulls_last_and_avoids_full_sort(spark):
    rows = [("a", None), ("b", 2.0), ("c", 2.0), ("d", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    top_df = ordering.top_k(df, [F.desc_nulls_last("v"), "k"], 3, rank="rank")
    assert collect_sorted_rows(top_df, "rank", "k") == [(1, "d"), (2, "b"), (3, "c")]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


@pytest.mark.parametrize(("cap", "n_kept"), [(5, 5), (0, 431), (1000, 431)])
def test_limit_rows_treats_zero_as_unlimited(skewed, skewed_rows, cap, n_kept):
    ascending_values = sorted(v for _, v, _ in skewed_rows)
    limited_df = ordering.limit_rows(skewed, cap, ["v"], "row_no")
    assert collect_sorted_rows(limited_df, "row_no", "v") == list(
        enumerate(ascending_values[:n_kept], start=1)
    )


@pytest.mark.parametrize("k", [20, 1000])
@pytest.mark.parametrize("max_merged_rows", [10, ordering.MAX_MERGED_ROWS])
def test_ranks_have_no_gaps_for_any_k(spark, monkeypatch, k, max_merged_rows):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", max_merged_rows)
    ranked_df = ordering.top_k(
        spark.range(50, numPartitions=4), [F.desc("id")], k, rank="rank"
    )
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (n, 50 - n) for n in range(1, min(k, 50) + 1)
    ]


def test_top_k_sorts_all_rows_when_k_is_none(spark):
    sorted_df = ordering.top_k(spark.range(50, numPartitions=4), [F.desc("id")], None)
    assert [tuple(row) for row in sorted_df.collect()] == [
        (n,) for n in range(49, -1, -1)
    ]


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_df = ordering.top_k_per_group(skewed, ["g"], ["v"], 2, "rank")
    assert collect_sorted_rows(top_df, "g", "rank") == [
        ("a", 1),
        ("a", 2),
        ("hot", 1),
        ("hot", 2),
        ("z", 1),
    ]
    assert "Partial" in physical_plan(top_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("k", 1, 9, "old"),
        ("k", 2, 1, "tied"),
        ("k", 2, 2, None),
        ("j", 1, 1, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, note string")
    latest_df = ordering.latest_per_key(df, ["key"], ["time", "id"])
    assert collect_sorted_rows(latest_df) == [("j", 1, 1, "only"), ("k", 2, 2, None)]
    assert "Partial" in physical_plan(latest_df)
