"""Tests for neural network training jobs with default settings, evaluated on held-out rows."""

from math import floor

import numpy as np
import pandas as pd
import pytest
from fitwright.plans.listings.pricing import (
    listing_price_prediction,
    listing_saved_model_scoring,
)
from tests.support import read_stored_tensors


def get_train_test_rows(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df.query("split == 'train'"), df.query("split == 'test'")


def r_squared(y_true: pd.Series, y_pred: pd.Series) -> float:
    return 1 - ((y_true - y_pred) ** 2).mean() / y_true.var(ddof=0)


def read_full_history(output_dir) -> pd.DataFrame:
    history = (
        pd.read_parquet(output_dir / "history")
        .set_index(["stage", "epoch_no"])
        .sort_index()
    )
    epochs = range(1, len(history) // 2 + 1)
    assert list(history.index) == [
        (stage, n) for stage in ("test", "train") for n in epochs
    ]
    assert np.isfinite(history["loss"]).all()
    return history


def assert_stratified(df: pd.DataFrame, label_col: str) -> None:
    train, _ = get_train_test_rows(df)
    expected_counts = df[label_col].value_counts() * len(train) / len(df)
    assert len(train) == floor(0.7 * len(df))
    assert (
        expected_counts.sub(train[label_col].value_counts(), fill_value=0).abs().max()
        < 1
    )


def assert_tensor_shapes_match_stored(
    output_dir, tables_dir: str, model_name: str
) -> None:
    saved = pd.read_parquet(output_dir / "weights")
    expected = {
        name: tensor.shape
        for name, tensor in read_stored_tensors(tables_dir, model_name).items()
    }
    assert dict(zip(saved["tensor_name"], map(tuple, saved["shape"]))) == expected


def test_saved_price_model_scores_every_valid_line(spark, awkward_tables):
    lines = listing_saved_model_scoring(spark, awkward_tables, epochs=3).toPandas()
    assert lines["line_id"].is_unique and np.isfinite(lines["predicted_price"]).all()
    assert lines["sample_id"].isna().any() and not lines["sample_id"].dropna().is_unique


def test_predicted_prices_are_finite_for_outlier_listings(spark, awkward_tables):
    listings = listing_price_prediction(spark, awkward_tables, epochs=2).toPandas()
    assert np.isfinite(listings["predicted_price"]).all()
