"""Tests for the control totals computed when loading a table."""

from fitwright.plans.any_table.loading import control_totals, load_csv
from tests.support import physical_plan, collect_sorted_rows


def test_control_totals_plan_has_no_join_or_sort(spark):
    plan = physical_plan(
        control_totals(spark.range(9).selectExpr("id", "string(id) as text"))
    )
    assert plan.count("Exchange") == 2 and "Join" not in plan and "Sort" not in plan


def test_control_totals_handle_nulls_duplicates_and_adjacent_large_integers(
    spark, tmp_path
):
    lines = [
        "id,big,x.y,flag,text,none",
        f"1,{2**53},0.5,true,né,",
        f"1,{2**53},0.5,true,né,",
        f'2,{2**53 + 1},5e-1,FALSE,"a\nb",NA',
        f"3,{-(2**53)},-0.0,,ab,",
        f"+3,{-(2**53) - 1},0,True,null,",
        ",,,,,",
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted_rows(
        load_csv(spark, str(tmp_path / "odd.csv")).drop("table_name")
    ) == [
        ("big", "bigint", 5, 1, 4, 2.0**53),
        ("flag", "boolean", 4, 2, 2, 3.0),
        ("id", "bigint", 5, 1, 3, 10.0),
        ("none", "double", 0, 6, 0, 0.0),
        ("text", "string", 4, 2, 3, 9.0),
        ("x.y", "double", 5, 1, 2, 1.5),
    ]


def test_control_totals_include_all_columns_of_empty_table(spark):
    totals = control_totals(spark.createDataFrame([], "n bigint, text string"))
    assert collect_sorted_rows(totals) == [
        ("n", "bigint", 0, 0, 0, 0.0),
        ("text", "string", 0, 0, 0, 0.0),
    ]
