"""Check the physical plans of jobs for unnecessary reads and shuffles."""

import re

import pytest

from fitwright.plans.cars.samples import car_stable_split
from fitwright.plans.fruit.preparation import fruit_class_weights
from fitwright.plans.fruit.scoring import fruit_checkpoint_evaluation
from fitwright.plans.funds.volatility import top_fund_close_series
from fitwright.plans.runs.evaluation import run_accuracy
from tests.support import physical_plan, settings_of


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def test_date_filter_is_pushed_down_and_price_bars_are_not_shuffled(spark, tiny_tables):
    plan = physical_plan(top_fund_close_series(spark, tiny_tables))
    assert "GreaterThanOrEqual(price_date,2021-10-01)" in plan
    assert "hashpartitioning" not in plan and "volume" not in plan


def test_class_weights_do_not_read_pixels(spark, tiny_tables):
    assert "pixels" not in physical_plan(fruit_class_weights(spark, tiny_tables))


def test_checkpoint_evaluation_scans_pixels_once_without_casting(spark, tiny_tables):
    plan = physical_plan(fruit_checkpoint_evaluation(spark, tiny_tables))
    assert (
        plan.count("FileScan") == 1
        and "cast(pixels" not in plan
        and "lambda" not in plan
    )


def test_stable_split_reads_only_ids_without_shuffle(spark, tiny_tables):
    plan = physical_plan(car_stable_split(spark, tiny_tables))
    assert "Exchange" not in plan and "ReadSchema: struct<car_id:bigint>" in plan


def test_run_accuracy_deduplicates_without_sorting_or_shuffling_scores(
    spark, tiny_tables
):
    plan = physical_plan(run_accuracy(spark, tiny_tables))
    assert "Sort" not in plan and not re.search(r"Exchange.*outputs", plan)
