from math import log

import numpy as np
import pytest

from fitwright.operators import history, metrics
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def counts(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, guess int")
    return metrics.confusion_counts(df, "label", "guess")


def test_unpredicted_class_is_included_in_report_but_excluded_from_macro_f1(counts):
    report = {row.entry: row for row in metrics.classification_report(counts).collect()}
    assert tuple(report["1"]) == ("1", 0.0, 0.0, 0.0, 1)
    assert report["macro avg"].f1_score == pytest.approx(0.4)
    assert report["weighted avg"].f1_score == pytest.approx(1.6 / 3)
    assert report["accuracy"].recall_score == pytest.approx(2 / 3)
    assert collect_sorted_rows(metrics.macro_f1(counts)) == [(1, pytest.approx(0.8))]


def test_losses_match_hand_computed_values(spark):
    rows = [
        ([0.0, log(3)], 1, [1.0, 2.0], [1.5, -1.0]),
        ([900.0, 900.0], 0, [0.0] * 2, [0.0] * 2),
    ]
    df = spark.createDataFrame(rows, ["scores", "label", "outputs", "targets"])
    df = df.withColumn("label", df.label.cast("int"))
    expected_loss = pytest.approx((log(4 / 3) + log(2)) / 2)
    assert collect_sorted_rows(metrics.cross_entropy(df, "label", "scores", 2)) == [
        (2, expected_loss)
    ]
    losses_df = metrics.regression_losses(df, "outputs", "targets", 2)
    assert collect_sorted_rows(losses_df) == [(2, (0.25 + 9) / 4, (0.125 + 2.5) / 4)]


def test_classification_report_is_empty_for_empty_input(counts):
    assert metrics.classification_report(counts.limit(0)).count() == 0


def test_confusion_matrix_includes_zero_counts_and_rounds_half_to_even(spark):
    cells = [(0, 0, 1), (0, 1, 3), (1, 1, 4)]
    df = spark.createDataFrame(
        cells, "true_class int, predicted_class int, n_samples bigint"
    )
    matrix_df = metrics.confusion_matrix(df, 2)
    assert collect_sorted_rows(matrix_df) == [
        (0, 0, 1, 12),
        (0, 1, 3, 38),
        (1, 0, 0, 0),
        (1, 1, 4, 50),
    ]


def test_class_weights_are_keyed_by_class_code(spark):
    df = spark.createDataFrame([(9,), (9,), (9,), (2,), (None,)], "label int")
    assert collect_sorted_rows(metrics.class_weights(df, "label")) == [
        (2, 1, 4.0),
        (9, 3, 4 / 3),
    ]


@pytest.mark.parametrize(
    ("uses", "weights"), [([3, 1, None], [0.25, 0.75, 1.0]), ([0, None], [1.0, 1.0])]
)
def test_token_weights_decrease_with_frequency(spark, uses, weights):
    tokens_df = spark.createDataFrame(enumerate(uses), "code int, uses bigint")
    assert [
        w for *_, w in collect_sorted_rows(metrics.token_weights(tokens_df, "uses"))
    ] == weights


def test_token_loss_is_finite_for_zero_probability_target(spark):
    schema = "target_code bigint, target_probability double, predicted_code bigint"
    scored_df = spark.createDataFrame([(0, 0.5, 0), (1, 0.0, 0)], schema)
    weights_df = spark.createDataFrame(
        [(0, 0.25), (1, 0.75)], "code bigint, loss_weight double"
    )
    expected_loss = -(0.25 * log(0.5 + 1e-8) + 0.75 * log(1e-8)) / 2
    assert collect_sorted_rows(metrics.token_loss(scored_df, weights_df)) == [
        (2, pytest.approx(expected_loss), 0.5)
    ]


@pytest.mark.parametrize(("weighted", "mean"), [(False, 3.0), (True, 2.0)])
def test_epoch_means_optionally_weight_by_batch_size(spark, weighted, mean):
    rows = [(1, 0, 1.0)] * 3 + [(1, 1, 5.0)]
    samples_df = spark.createDataFrame(rows, "epoch int, batch int, loss double")
    epochs_df = history.epoch_means(samples_df, ["epoch"], "batch", ["loss"], weighted)
    assert collect_sorted_rows(epochs_df) == [(1, mean)]


def test_improving_epochs_require_strictly_lower_loss(spark):
    rows = [
        (7, epoch, loss)
        for epoch, loss in enumerate([3.0, 2.0, 2.0, 4.0, 1.0], start=1)
    ]
    epochs_df = spark.createDataFrame(rows, "run int, epoch int, loss double")
    improving_df = history.improving_epochs(epochs_df, "run", "epoch", "loss")
    assert collect_sorted_rows(improving_df, "epoch", "is_best") == [
        (1, False),
        (2, False),
        (5, True),
    ]


@pytest.mark.parametrize("momentum", [0.1, 0.9])
def test_running_averages_match_ema_recurrence_across_blocks(spark, momentum):
    values = np.random.default_rng(0).uniform(1, 255, 7000).tolist()
    rows = [(0, step, value) for step, value in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, step bigint, x double")
    averages_df = history.running_averages(
        df, ["k"], "step", {"r": ("x", 1.0)}, momentum
    )
    expected, ema = [], 1.0
    for value in values:
        ema = (1 - momentum) * ema + momentum * value
        expected.append(ema)
    np.testing.assert_allclose(
        [r for _, r in collect_sorted_rows(averages_df, "step", "r")],
        expected,
        rtol=1e-12,
    )
