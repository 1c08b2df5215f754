import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitwright.models.classifiers import Forest, fit_boosted_trees, fit_kernel_svm
from fitwright.models.entropy_tree import EntropyTree
from fitwright.models.splits import split_gains
from fitwright.models.table_classifier import TableClassifier, fit_classifiers
from fitwright.models.table_forest import TableForest
from fitwright.sources.workspace import ResultFolder
from tests import brute_force
from tests.support import collect_sorted_rows


def compute_accuracy(df) -> float:
    return df.agg(F.avg((F.col("label") == F.col("guess")).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def rings(spark):
    """Return a train/test split of three concentric classes that are not linearly separable."""
    rng = np.random.default_rng(0)
    label = rng.integers(0, 3, 1200)
    angle = rng.uniform(0, 2 * np.pi, 1200)
    radius = 0.3 + label + rng.normal(0, 0.1, 1200)
    x = radius * np.cos(angle)
    y = radius * np.sin(angle)
    points = pd.DataFrame({"x": x, "y": y, "label": label})
    df = spark.createDataFrame(points.reset_index()).withColumn(
        "features", F.array("x", "y")
    )
    return df.where("index < 900"), df.where("index >= 900")


@pytest.mark.parametrize("max_task_cells", [1, 8, 50_000])
def test_tree_matches_brute_force_for_any_task_size(
    spark, many_partitions, max_task_cells
):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 3, (150, 3))
    labels = np.where(rng.random(150) < 0.1, 2, values.sum(axis=1) // 4)
    samples = [
        (tuple(row), label) for row, label in zip(values.tolist(), labels.tolist())
    ]
    df = spark.createDataFrame(
        [(*row, label) for row, label in samples], [*"abc", "label"]
    )
    nodes = EntropyTree.fit(df, list("abc"), "label", 3, max_task_cells).to_table()
    assert collect_sorted_rows(
        nodes, "node_path", "feature", "threshold", "n_rows"
    ) == [
        (
            path,
            None if feature_index is None else "abc"[feature_index],
            threshold,
            n_rows,
        )
        for path, feature_index, threshold, n_rows in brute_force.tree_nodes(samples)
    ]


def test_tree_takes_zero_gain_split_and_predicts_with_any_size_limit(spark):
    rows = [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)]
    df = spark.createDataFrame(rows, "a int, b int, label int")
    tree = EntropyTree.fit(df, ["a", "b"], "label", 2)
    assert collect_sorted_rows(tree.to_table(), "node_path", "feature", "entropy")[
        0
    ] == ("T", "a", 1.0)
    with_null_df = df.union(spark.createDataFrame([(None, 0, 1)], df.schema))
    assert compute_accuracy(tree.predict(with_null_df, "guess")) == 1
    assert compute_accuracy(tree.predict(with_null_df, "guess", max_bytes=0)) == 1


def test_tree_splits_between_adjacent_doubles(spark):
    values = [1.0 + step * 2.0**-52 for step in range(4)]
    df = spark.createDataFrame(zip(values, [0, 1, 2, 3]), "x double, label int")
    assert (
        compute_accuracy(EntropyTree.fit(df, ["x"], "label", 4).predict(df, "guess"))
        == 1
    )


def test_split_gains_breaks_ties_by_lowest_threshold(spark):
    df = spark.createDataFrame(
        [(1, 5, 9), (2, 5, -4), (3, 5, 9)], "x int, same int, label int"
    )
    gains = split_gains(df, ["x", "same"], "label")
    assert collect_sorted_rows(gains, "feature", "n_rows", "threshold", "n_left") == [
        ("x", 3, 1.5, 1)
    ]


def test_kernel_svm_separates_rings(rings):
    train, test = rings
    assert (
        compute_accuracy(
            fit_kernel_svm(train, "label", 3, [1, 1]).predict(test, "guess")
        )
        > 0.97
    )


def test_boosted_trees_separate_rings(rings):
    train, test = rings
    model = fit_boosted_trees(train, "label", 3, n_trees=10)
    assert compute_accuracy(model.predict(test, "guess")) > 0.95


def test_forest_is_independent_of_row_order(rings):
    train, test = rings
    first, second = (
        Forest.fit(df, ["index"], "label", 3, n_trees=10)
        for df in (train, train.repartition(5))
    )
    assert compute_accuracy(first.predict(test, "guess")) > 0.95
    assert collect_sorted_rows(first.probabilities(test, "p")) == collect_sorted_rows(
        second.probabilities(test, "p")
    )


def test_default_forest_has_enough_depth_and_bins_for_alternating_labels(spark):
    x = F.col("id") % 48
    df = spark.range(2400).withColumns({"features": F.array(x * 1.0), "label": x % 2})
    forest = Forest.fit(df, ["id"], "label", 2, n_trees=15)
    assert max(tree.depth for tree in forest.model.trees) > 20
    shallow_forest = Forest.fit(
        df, ["id"], "label", 2, n_trees=15, max_depth=10, max_bins=32
    )
    accuracies = [
        compute_accuracy(model.predict(df, "guess"))
        for model in (forest, shallow_forest)
    ]
    assert accuracies[0] > 0.9 and accuracies[0] > accuracies[1] + 0.1


@pytest.mark.parametrize(("condition", "guess"), [("label = 1", 1), ("false", 0)])
def test_classifiers_handle_single_class_or_empty_training_data(
    rings, condition, guess
):
    train = rings[0].where(condition)
    test = rings[1].where("label = 1")
    models = [
        EntropyTree.fit(train, ["x", "y"], "label", 2),
        Forest.fit(train, ["index"], "label", 2, n_trees=2),
        fit_boosted_trees(train, "label", 2, n_trees=2),
        fit_kernel_svm(train, "label", 2, [1, 1]),
    ]
    for model in models:
        assert collect_sorted_rows(
            model.predict(test, "guess").select("guess").distinct()
        ) == [(guess,)]


def test_reloaded_model_preserves_scores_and_rejects_missing_columns(spark, tmp_path):
    schema = "id int, x double, text string, empty string, label int"
    train = spark.createDataFrame(
        [(n, n / 2, "ab"[n % 2], None, n % 2) for n in range(60)], schema
    )
    test = spark.createDataFrame(
        [(1, None, "unseen", "x", 0), (2, np.inf, "b", None, 1)], schema
    )
    model = TableForest.fit(train, ["id"], "label", 2, n_trees=5)
    model.save(ResultFolder(spark, str(tmp_path)))
    reloaded = TableForest.load(ResultFolder(spark, str(tmp_path)))
    before = collect_sorted_rows(model.probabilities(test, "p"), "id", "p")
    assert (
        len(before) == 2
        and collect_sorted_rows(reloaded.probabilities(test, "p"), "id", "p") == before
    )
    with pytest.raises(ValueError, match="lacks the columns text"):
        reloaded.predict(test.drop("text"), "guess")


def test_classifiers_impute_missing_values_and_preserve_predictions_after_reload(
    spark, tmp_path
):
    schema = "id int, x double, text string, answer string"
    train_rows = [
        (n, 100.0 * (n % 9), "abc"[n % 3], "mid" if n % 9 == 4 else "edge")
        for n in range(270)
    ]
    test_rows = [
        (1, None, None, "mid"),
        (2, np.inf, "unseen", "mid"),
        (3, 0.0, "a", "edge"),
    ]
    train, test = (
        spark.createDataFrame(rows, schema) for rows in (train_rows, test_rows)
    )
    for name, model in fit_classifiers(train, "answer", ["id"], n_trees=5).items():
        model.save(ResultFolder(spark, str(tmp_path / name)))
        reloaded = TableClassifier.load(ResultFolder(spark, str(tmp_path / name)))
        before = collect_sorted_rows(model.predict(test, "guess"))
        assert (
            before
            == collect_sorted_rows(reloaded.predict(test, "guess"))
            == [(*r, r[3]) for r in test_rows]
        )
        with pytest.raises(ValueError, match="lacks the columns x"):
            reloaded.predict(test.drop("x"), "guess")
