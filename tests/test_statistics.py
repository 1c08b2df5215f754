from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitwright.operators import statistics
from fitwright.operators.medians import compute_medians
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("n_rows", [30_000, 30_001])
def test_medians_are_exact_for_any_distribution(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    parity = np.arange(n_rows) % 2
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=n_rows),
            "heavy_tail": rng.pareto(0.1, n_rows),
            "hot_middle": np.where(
                rng.random(n_rows) < 0.4, 0.0, rng.normal(size=n_rows)
            ),
            "hot_below_middle": np.where(parity, rng.random(n_rows) + 1, 0.0),
            "hot_above_middle": np.where(parity, 2.0, rng.random(n_rows)),
            "two_values": parity * 1.0,
            "ascending": np.arange(n_rows) * 1.0,
            "constant": 3.0,
            "adjacent_doubles": -1e9 - rng.integers(0, 9000, n_rows) * 2.0**-23,
            "clustered": 1 + rng.random(n_rows) ** 40 / 1000,
            "tiny": rng.random(n_rows) * 1e-300,
        }
    )
    df = spark.createDataFrame(pdf)
    assert compute_medians(df, df.columns) == pdf.median().to_dict()
    for name, estimate in compute_medians(df, df.columns, rank_error=0.001).items():
        assert estimate in pdf[name].values
        assert (
            max((pdf[name] < estimate).mean(), (pdf[name] > estimate).mean()) <= 0.501
        )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([None, nan, inf, -inf, -1.0, 0.0, 0.5, 2.0, 1e300]), max_size=9
    )
)
def test_medians_ignore_null_and_non_finite_values(spark, numbers):
    finite_values = [x for x in numbers if x is not None and np.isfinite(x)]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    assert compute_medians(df, ["x"]) == {
        "x": np.median(finite_values) if finite_values else None
    }


def test_column_stats_are_null_when_all_values_are_missing(spark):
    df = spark.createDataFrame([(None,), (nan,)], "x double")
    assert collect_sorted_rows(statistics.column_stats(df, ["x"])) == [
        ("x", 0, 2) + (None,) * 5
    ]


def test_volatility_requires_non_null_key_and_two_values(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", nan), ("b", 5.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "key string, x double")
    volatility_df = statistics.group_volatility(df, ["key"], "x", "n")
    assert collect_sorted_rows(volatility_df) == [
        ("a", 2, pytest.approx(2**0.5)),
        ("b", 1, None),
    ]


def test_histograms_match_numpy(spark):
    pdf = pd.DataFrame(
        {"x": np.random.default_rng(0).normal(size=500), "constant": 2.0}
    )
    df = spark.createDataFrame(pdf).withColumn("empty", F.lit(nan))
    bins_pdf = (
        statistics.histogram(df, df.columns, n_bins=7).orderBy("bin_no").toPandas()
    )
    assert set(bins_pdf["column_name"]) == set(pdf)
    for name, column_bins_pdf in bins_pdf.groupby("column_name"):
        counts, edges = np.histogram(pdf[name], bins=7)
        assert column_bins_pdf["n_rows"].tolist() == counts.tolist()
        assert [
            *column_bins_pdf["bin_low"],
            column_bins_pdf["bin_high"].iloc[-1],
        ] == pytest.approx(edges)


def test_profile_handles_empty_input(spark):
    df = spark.createDataFrame([], "x double, day date")
    expected = [("day", 2, "other", 0, 0, 0), ("x", 1, "numeric", 0, 0, 0)]
    assert collect_sorted_rows(statistics.profile(df)) == expected


def test_cardinality_estimates_are_within_tolerance_and_count_empty_strings(spark):
    df = spark.range(300_000).select(
        F.col("id").cast("string").alias("wide"),
        F.when(F.col("id") < 5, "").alias("blank"),
        F.lit(None).cast("string").alias("absent"),
    )
    assert collect_sorted_rows(statistics.estimate_levels(df)) == [
        ("absent", 0, 0),
        ("blank", 5, 1),
        ("wide", 300_000, pytest.approx(300_000, rel=0.02)),
    ]


def test_distinct_values_exclude_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "label string")
    assert collect_sorted_rows(statistics.distinct_values(df, "label")) == [
        ("a",),
        ("b",),
    ]
