from datetime import date, datetime
from math import inf, nan

import pytest

from fitwright.operators import selection
from tests.support import physical_plan, collect_sorted_rows, settings_of


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [
        (1, 1.0, "", True),
        (2, nan, "b", True),
        (3, inf, "c", True),
        (4, 4.0, None, False),
    ]
    return spark.createDataFrame(rows, "id int, x double, text string, flag boolean")


def test_booleans_are_not_numeric(mixed):
    assert selection.select_by_type(mixed, "numeric").columns == ["id", "x"]
    assert selection.select_by_type(mixed, "text").columns == ["text"]


def test_feature_columns_exclude_target_and_id(mixed):
    assert selection.get_feature_columns(mixed, "flag", exclude=["id"]) == ["x", "text"]
    with pytest.raises(ValueError, match="lacks the columns label"):
        selection.get_feature_columns(mixed, "label")


def test_drop_missing_keeps_empty_strings_and_drops_non_finite_values(mixed):
    assert collect_sorted_rows(selection.drop_missing(mixed), "id") == [(1,)]
    assert collect_sorted_rows(selection.drop_missing(mixed, ["x"]), "id") == [
        (1,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("stored_type", "days"),
    [
        (
            "string",
            ["2021-09-30", "2021-10-01", "2021-11-01", "2021-11-02", "2021-10-32"],
        ),
        (
            "date",
            [
                date(2021, 9, 30),
                date(2021, 10, 1),
                date(2021, 11, 1),
                date(2021, 11, 2),
            ],
        ),
        (
            "timestamp_ntz",
            [None, datetime(2021, 10, 1), datetime(2021, 11, 1, 23, 59, 59)],
        ),
    ],
)
def test_date_range_filter_is_inclusive_and_pushed_down(
    spark, tmp_path, stored_type, days
):
    path = str(tmp_path / "days")
    spark.createDataFrame(enumerate(days), f"id int, day {stored_type}").write.parquet(
        path
    )
    filtered_df = selection.filter_date_range(
        spark.read.parquet(path), "day", "2021-10-01", "2021-11-01"
    )
    assert collect_sorted_rows(filtered_df, "id") == [(1,), (2,)]
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(day,2021-10-01" in physical_plan(filtered_df)


def test_get_time_series_filters_by_key(mixed):
    assert collect_sorted_rows(
        selection.get_time_series(mixed, "flag", False, "id", "x")
    ) == [(4, 4.0)]
