"""Test streaming jobs by restarting them between inputs and replaying the last micro-batch."""

from datetime import datetime
from math import log

import pytest

from fitwright.plans.fruit.scoring import POOLED, classify_fruit
from fitwright.plans.listings.ingestion import LINE_SCHEMA
from fitwright.sources.tables import read_code_list, read_table
from fitwright.streaming.fruit import follow_fruit_images
from fitwright.streaming.funds import follow_fund_volatility, follow_scaled_prices
from fitwright.streaming.listings import follow_listings
from fitwright.streaming.runs import OUTPUT_SCHEMA, follow_epoch_metrics
from tests.awkward_rows import LISTING_LINE
from tests.support import assert_same_table, collect_sorted_rows, read_stored_tensors

BAR_SCHEMA = "feed_id bigint, fund_symbol string, price_date string, close_price double"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows, runs a job on all pending input and returns its result."""

    def append_and_run(job, input_df, **options):
        # Delete the latest commit file so Spark treats that micro-batch as unfinished and replays it.
        for commit_file in sorted(tmp_path.glob("out/progress/commits/[0-9]*"))[-1:]:
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        input_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return job(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out"), **options
        ).finish()

    return append_and_run


def test_volatility_deduplicates_bars_and_includes_late_data(spark, deliver):
    first_batch = [
        (1, "A", "2021-11-30", 1.0),
        (2, "B", "2021-06-01", 5.0),
        (3, "A", "soon", 9.0),
    ]
    second_batch = [
        (1, "A", "2021-11-30", 1.0),
        (4, "A", "2021-11-30", 3.0),
        (5, "A", "2020-01-01", 7.0),
    ]
    original_conf = dict(spark.conf.getAll)
    initial_df = deliver(
        follow_fund_volatility, spark.createDataFrame(first_batch, BAR_SCHEMA)
    )
    assert collect_sorted_rows(initial_df) == [
        ("A", "2021-11", 1, 1.0, None),
        ("B", "2021-06", 1, 5.0, None),
    ]
    assert collect_sorted_rows(
        deliver(follow_fund_volatility, spark.createDataFrame(second_batch, BAR_SCHEMA))
    ) == [
        ("A", "2020-01", 1, 7.0, None),
        ("A", "2021-11", 2, 2.0, pytest.approx(2**0.5)),
        ("B", "2021-06", 1, 5.0, None),
    ]
    assert dict(spark.conf.getAll) == original_conf


def test_restart_reuses_fitted_scaler(spark, deliver, tiny_tables):
    prices_df = read_table(spark, tiny_tables, "fund_prices")
    history_df = prices_df.filter(
        "published_at < '2021-10-01' and not isnan(close_price)"
    )
    min_close, max_close = history_df.selectExpr(
        "min(close_price)", "max(close_price)"
    ).first()
    bar_df = spark.createDataFrame(
        [(1, None, None, 3 * max_close - 2 * min_close)], BAR_SCHEMA
    )
    deliver(follow_scaled_prices, bar_df, history=tiny_tables)
    scaled_df = deliver(
        follow_scaled_prices, bar_df, history=tiny_tables, fitted_before="2021-06-02"
    )
    unclipped_row = (1, None, pytest.approx(3))
    assert collect_sorted_rows(scaled_df, "feed_id", "open_price", "close_price") == [
        unclipped_row,
        unclipped_row,
    ]


def test_epoch_metrics_deduplicate_outputs(spark, deliver):
    earlier_ts = datetime(2024, 3, 1, 12)
    later_ts = datetime(2024, 3, 1, 23)
    correct_row = (1, 7, 1, "test", 0, [0.0] * 4, later_ts)
    incorrect_row = (2, 7, 1, "test", 3, [0.0] * 4, earlier_ts)
    deliver(follow_epoch_metrics, spark.createDataFrame([correct_row], OUTPUT_SCHEMA))
    metrics_df = deliver(
        follow_epoch_metrics,
        spark.createDataFrame([correct_row, incorrect_row], OUTPUT_SCHEMA),
    )
    assert collect_sorted_rows(metrics_df) == [
        (7, 1, "test", 2, 0.5, pytest.approx(log(4)), later_ts)
    ]


def test_older_export_does_not_overwrite_newer_listings(spark, deliver, tmp_path):
    # The truncated line is synthetic test data.
    newer_rows = [
        (1, "b.csv", 2, LISTING_LINE.replace("4.5", "")),
        (2, "b.csv", 3, "7,cut off"),
    ]
    older_rows = [
        (3, "a.csv", 9, LISTING_LINE),
        (4, "a.csv", 10, LISTING_LINE.removeprefix("7")),
    ]
    deliver(follow_listings, spark.createDataFrame(newer_rows, LINE_SCHEMA))
    current_df = deliver(
        follow_listings, spark.createDataFrame(older_rows, LINE_SCHEMA)
    )
    assert collect_sorted_rows(current_df) == [
        (7, "b.csv", 2, "Brand", "Model", 1000, 2, None)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    reasons = dict(collect_sorted_rows(quarantine_df, "line_id", "reason"))
    assert quarantine_df.count() == 2 and reasons == {
        2: "wrong_field_count",
        4: "no_sample_id",
    }


def test_streaming_image_scoring_matches_batch_scoring(
    spark, deliver, awkward_tables, tmp_path
):
    images_df = read_table(spark, awkward_tables, "fruit_images")
    for predicate in ("image_id % 2 = 0", "image_id % 2 = 1"):
        streamed_df = deliver(
            follow_fruit_images, images_df.filter(predicate), tables=awkward_tables
        )
    class_names_df = read_code_list(spark, awkward_tables, "fruit")
    batch_df = classify_fruit(
        images_df, POOLED, read_stored_tensors(awkward_tables, POOLED), class_names_df
    )
    assert_same_table(streamed_df.toArrow(), batch_df.toArrow())
    n_quarantined = spark.read.parquet(str(tmp_path / "out/quarantine")).count()
    assert streamed_df.count() + n_quarantined == images_df.count()
