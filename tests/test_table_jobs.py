"""Tests for the output of preparation and loading jobs, and for jobs with no SQL equivalent."""

import shutil
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitwright.plans.cars import samples
from fitwright.plans.fruit.preparation import fruit_stratified_split
from fitwright.plans.funds import loading, statistics, volatility
from fitwright.plans.listings.ingestion import listing_csv_ingest
from fitwright.plans.passengers import exploration, preparation
from fitwright.plans.profiles.columns import one_hot_width_estimate
from fitwright.plans.subscribers import features
from fitwright.sources.csv_files import read_csv
from fitwright.sources.tables import read_table
from tests.support import assert_same_table, collect_sorted_rows, write_as_csv


def test_volatility_screen_reads_and_writes_csv(spark, tiny_tables, tmp_path):
    source = write_as_csv(tiny_tables, "fund_prices", tmp_path)
    expected = volatility.fund_volatility_screen(
        spark, tiny_tables, str(tmp_path), n_funds=3
    )
    volatility.fund_volatility_screen(spark, source, str(tmp_path), n_funds=3)
    written = read_csv(spark, str(tmp_path / "scaled_prices"), expected.schema)
    assert collect_sorted_rows(written) == collect_sorted_rows(expected)
    assert written.select("fund_symbol").distinct().count() == 3
    assert len(pd.read_parquet(tmp_path / "quarantine")) > 0


def test_single_fund_series_matches_top_fund_series(spark, tiny_tables):
    top_df = volatility.top_fund_close_series(spark, tiny_tables, n_funds=1)
    fund_df = volatility.fund_close_series(
        spark, tiny_tables, symbol=top_df.first().fund_symbol
    )
    assert collect_sorted_rows(fund_df) == collect_sorted_rows(
        top_df, "price_date", "close_price"
    )


def test_load_reconciles_row_counts_and_overwrites_only_input_months(
    spark, tiny_tables, tmp_path
):
    def count_stored_by_month():
        prices = spark.read.parquet(str(tmp_path / "prices"))
        return dict(
            prices.groupBy(F.date_format("price_date", "yyyy-MM")).count().collect()
        )

    def count_quarantined_by_month():
        quarantine = pd.read_parquet(tmp_path / "quarantine")
        return quarantine.groupby("price_month")["n_rows"].sum().to_dict()

    raw = read_table(spark, tiny_tables, "fund_prices")
    report = loading.fund_price_load(spark, tiny_tables, str(tmp_path))
    loaded = dict(
        collect_sorted_rows(report.where("status = 'loaded'"), "price_month", "n_rows")
    )
    assert count_stored_by_month() == loaded
    quarantined = count_quarantined_by_month()
    assert sum(loaded.values()) + sum(quarantined.values()) == raw.count()

    one_day = raw.where(
        "price_date = '2021-10-05' and fund_symbol is not null"
    ).distinct()
    bad_date = one_day.limit(1).withColumns(
        {"feed_id": F.lit(-1), "price_date": F.lit("soon")}
    )
    one_day.union(bad_date).write.parquet(str(tmp_path / "day.parquet"))
    for _ in range(2):
        loading.fund_price_load(spark, str(tmp_path / "day.parquet"), str(tmp_path))
    assert count_stored_by_month() == {**loaded, "2021-10": one_day.count()}
    assert quarantined.pop("2021-10") > 0 and len(quarantined) > 2
    assert count_quarantined_by_month() == {
        **quarantined,
        "none": quarantined["none"] + 1,
    }


def test_merge_resumes_from_failed_delivery(spark, tiny_tables, tmp_path):
    raw = read_table(spark, tiny_tables, "fund_prices")
    raw.write.parquet(str(tmp_path / "at_once/all.parquet"))
    expected = loading.merge_price_deliveries(
        spark, str(tmp_path / "at_once"), str(tmp_path / "a")
    )

    inbox = tmp_path / "inbox"
    output = str(tmp_path / "b")
    raw.where("feed_id % 2 = 0").write.parquet(str(inbox / "1.parquet"))
    # Simulate a corrupt delivery file.
    (inbox / "2.parquet").write_text("cut off")
    with pytest.raises(Exception, match="2.parquet"):
        loading.merge_price_deliveries(spark, str(inbox), output)

    raw.where("feed_id % 2 = 1").write.mode("overwrite").parquet(
        str(inbox / "2.parquet")
    )
    assert collect_sorted_rows(
        loading.merge_price_deliveries(spark, str(inbox), output)
    ) == collect_sorted_rows(expected)
    assert len(list(tmp_path.glob("b/current_bars/merge-*"))) == 2
    quarantined = [
        spark.read.parquet(str(tmp_path / run / "quarantine")).count() for run in "ab"
    ]
    assert quarantined[0] == quarantined[1] > 0

    shutil.copytree(inbox / "1.parquet", inbox / "3.parquet")
    assert collect_sorted_rows(
        loading.merge_price_deliveries(spark, str(inbox), output)
    ) == collect_sorted_rows(expected)


def test_merge_reprocesses_delivery_after_append(spark, tiny_tables, tmp_path):
    raw = read_table(spark, tiny_tables, "fund_prices")
    inbox = str(tmp_path / "inbox")
    for predicate in ("feed_id % 2 = 0", "feed_id % 2 = 1"):
        raw.where(predicate).write.mode("append").parquet(f"{inbox}/all.parquet")
        merged = loading.merge_price_deliveries(spark, inbox, str(tmp_path / "out"))
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        loading.merge_price_deliveries(spark, inbox)
    )


def test_approx_median_imputes_only_missing_or_non_finite_values(
    spark, awkward_tables, tmp_path
):
    report = statistics.fund_price_approx_median_fill(
        spark, awkward_tables, str(tmp_path)
    )
    raw = pd.read_parquet(f"{awkward_tables}/fund_prices.parquet").sort_values(
        "feed_id"
    )
    filled = pd.read_parquet(tmp_path / "filled").sort_values("feed_id")
    for name, n_values, n_filled, fill_value, mean_after in report.collect():
        is_finite = np.isfinite(raw[name])
        assert (n_values, n_filled) == (is_finite.sum(), (~is_finite).sum())
        values = raw[name][is_finite]
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501
        assert filled[name].tolist() == raw[name].where(is_finite, fill_value).tolist()
        assert mean_after == pytest.approx(filled[name].mean())


def test_prepared_passengers_are_written_with_their_indicators(
    spark, tiny_tables, tmp_path
):
    source = write_as_csv(tiny_tables, "passengers", tmp_path)
    preparation.prepare_passengers(spark, source, str(tmp_path), method="median")
    expected = preparation.passenger_prepare_median(spark, tiny_tables)
    written = read_csv(
        spark, str(tmp_path / "processed_passengers.csv"), expected.schema
    )
    assert_same_table(written.toArrow(), expected.toArrow())

    raw = pd.read_parquet(f"{tiny_tables}/passengers.parquet")
    encoded = pd.get_dummies(raw.assign(sex=0), drop_first=True)
    indicators = pd.read_parquet(tmp_path / "indicators").sort_values("slot")
    assert indicators["indicator_name"].tolist() == encoded.columns[8:].tolist()
    assert pd.read_parquet(tmp_path / "shapes").iloc[0].tolist() == [
        *raw.shape,
        *encoded.shape,
    ]


def test_rejects_unsupported_missing_value_method(spark, tiny_tables):
    with pytest.raises(ValueError, match="drop, median, mean"):
        preparation.prepare_passengers(spark, tiny_tables, method="mode")


def test_pca_projection_preserves_passenger_labels(spark, awkward_tables, tmp_path):
    raw = pd.read_parquet(f"{awkward_tables}/passengers.parquet").set_index(
        "passenger_id"
    )
    numeric = raw.select_dtypes("number").replace([np.inf, -np.inf], np.nan)
    sex = raw["sex"].map({"male": 0, "female": 1})
    valid = numeric.fillna(numeric.median()).assign(sex=sex).dropna().sort_index()
    scaled = ((valid - valid.mean()) / valid.std(ddof=0)).to_numpy()
    components = [
        row * np.sign(row[np.abs(row).argmax()]) for row in np.linalg.svd(scaled)[2][:2]
    ]

    result = exploration.passenger_pca_projection(spark, awkward_tables, str(tmp_path))
    projected = result.toPandas().set_index("passenger_id").sort_index()
    expected = scaled @ np.transpose(components)
    np.testing.assert_allclose(projected[["pc1", "pc2"]], expected, atol=1e-9)
    assert projected["survived"].to_dict() == valid["survived"].to_dict()
    assert len(pd.read_parquet(tmp_path / "components")) == 14


def test_ingested_line_counts_reconcile_after_rerun(spark, awkward_tables, tmp_path):
    for _ in range(2):
        listings = listing_csv_ingest(spark, awkward_tables, str(tmp_path))
    counts = (
        pd.read_parquet(tmp_path / "line_counts").groupby("status")["n_lines"].sum()
    )
    assert counts.sum() == read_table(spark, awkward_tables, "listing_lines").count()
    assert counts["accepted"] == listings.count()
    assert counts["rejected"] == len(pd.read_parquet(tmp_path / "quarantine"))


def test_indicator_names_match_array_order(spark, tiny_tables, tmp_path):
    matrix = features.churn_feature_matrix(spark, tiny_tables, str(tmp_path))
    names = (
        pd.read_parquet(tmp_path / "indicators")
        .sort_values("slot")["indicator_name"]
        .tolist()
    )
    raw = read_table(spark, tiny_tables, "subscribers")
    flagged = matrix.where(F.col("indicators")[names.index("partner_Yes")] == 1)
    partnered = raw.where("partner = 'Yes'").distinct()
    assert collect_sorted_rows(flagged, "customer_id") == collect_sorted_rows(
        partnered, "customer_id"
    )


def test_train_and_test_customers_are_written_to_separate_dirs(
    spark, awkward_tables, tmp_path
):
    customers = features.subscriber_train_test_split(
        spark, awkward_tables, str(tmp_path)
    )
    splits = dict(collect_sorted_rows(customers))
    stored = {
        split: pd.read_parquet(tmp_path / split)["customer_id"]
        for split in ("train", "test")
    }
    assert len(stored["test"]) == ceil(0.2 * len(splits))
    assert sorted((c, split) for split, ids in stored.items() for c in ids) == sorted(
        splits.items()
    )


def test_labelled_image_split_is_stratified_by_class(spark, awkward_tables):
    images = fruit_stratified_split(spark, awkward_tables).toPandas()
    images["is_training"] = images["split"] == "train"
    classes = images.groupby("class_code")
    raw = pd.read_parquet(f"{awkward_tables}/fruit_images.parquet")
    assert len(images) == raw["class_code"].count()
    assert images["is_training"].sum() == floor(0.7 * len(images))
    assert (classes["is_training"].sum() == classes["class_train_size"].first()).all()


def test_splits_and_batches_include_cars_with_missing_values(spark, awkward_tables):
    ids = collect_sorted_rows(read_table(spark, awkward_tables, "used_cars"), "car_id")
    assert (
        collect_sorted_rows(samples.car_stable_split(spark, awkward_tables), "car_id")
        == ids
    )
    assert collect_sorted_rows(
        samples.car_epoch_batches(spark, awkward_tables), "car_id"
    ) == sorted(ids * 3)


def test_one_hot_width_estimate_flags_high_cardinality_columns(spark, awkward_tables):
    for row in one_hot_width_estimate(spark, awkward_tables).collect():
        column = pd.read_parquet(f"{awkward_tables}/{row.table_name}.parquet")[
            row.column_name
        ]
        assert row.n_values == column.count()
        assert row.approx_levels == pytest.approx(column.nunique(), rel=0.02)
        assert row.too_wide == (row.approx_levels > 100)


@pytest.mark.parametrize("method", ["drop", "mean"])
def test_histograms_and_pca_apply_missing_value_method(spark, tiny_tables, method):
    pdf = pd.read_parquet(f"{tiny_tables}/passengers.parquet").set_index("passenger_id")
    numeric_cols = ["survived", "pclass", "age", "sib_sp", "parch", "fare"]
    pdf = pdf.dropna() if method == "drop" else pdf.fillna(pdf[numeric_cols].mean())
    pdf = (
        pdf[numeric_cols]
        .assign(sex=pdf["sex"].map({"male": 0, "female": 1}))
        .sort_index()
    )

    bins = getattr(exploration, f"passenger_histograms_after_{method}")(
        spark, tiny_tables
    )
    fare_bins = collect_sorted_rows(
        bins.where("column_name = 'fare'"), "bin_no", "n_passengers"
    )
    assert fare_bins == list(enumerate(np.histogram(pdf["fare"], 30)[0]))

    valid = pdf.dropna()
    u, s, _ = np.linalg.svd(
        (valid - valid.mean()) / valid.std(ddof=0), full_matrices=False
    )
    projected = getattr(exploration, f"passenger_pca_after_{method}")(
        spark, tiny_tables
    )
    actual = projected.toPandas().set_index("passenger_id").sort_index()
    assert actual["survived"].to_dict() == pytest.approx(valid["survived"].to_dict())
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]].abs(), abs(u * s)[:, :2], atol=1e-6
    )
