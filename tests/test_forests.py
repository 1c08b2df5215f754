"""Forests whose trees stay in a distributed table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitwright.models import forest_trees
from fitwright.models.bins import Bins, feature_entries, fit_bins
from fitwright.models.classifiers import Forest
from fitwright.models.forest_nodes import LEAF, TreeRules, left_child, root_of
from fitwright.models.table_forest import TableForest
from fitwright.sources.workspace import ResultFolder
from tests import brute_force
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def noise(spark):
    """Random labels, which only large trees can learn."""
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(rng.normal(size=(3000, 9)), columns=list("abcdefghi"))
    df = spark.createDataFrame(
        rows.assign(label=rng.integers(0, 3, 3000)).reset_index()
    )
    return df.select("index", "label", F.array(*"abcdefghi").alias("features"))


@pytest.fixture(scope="module")
def forest(noise):
    return Forest.fit(noise, ["index"], "label", 3, n_trees=12)


@pytest.fixture(scope="module")
def scores(forest, noise):
    return collect_sorted_rows(forest.probabilities(noise, "p"), "index", "label", "p")


def test_only_the_top_splits_reach_the_submitting_process(forest, scores):
    assert len(forest.model.crown) == 12
    assert (
        forest.model.subtrees.agg(F.sum(F.length("splits") / 8)).first()[0] > 12 * 1000
    )
    assert len(scores) == 3000
    assert np.mean([np.argmax(shares) == label for _, label, shares in scores]) > 0.97


def test_a_forest_is_the_same_wherever_its_nodes_are_split(noise, scores, monkeypatch):
    monkeypatch.setattr(forest_trees, "MAX_SUBTREE_ROWS", 2000)
    divided = Forest.fit(noise, ["index"], "label", 3, n_trees=12)
    assert len(divided.model.crown) > 2 * 12
    assert (
        collect_sorted_rows(divided.probabilities(noise, "p"), "index", "label", "p")
        == scores
    )


def gini(labels) -> float:
    return 1 - sum((labels.count(label) / len(labels)) ** 2 for label in set(labels))


@pytest.mark.parametrize("impurity", [gini, brute_force.entropy])
def test_every_node_takes_the_best_split_of_its_drawn_features(impurity):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 4, (200, 5))
    labels = rng.integers(0, 3, 200)
    codes = bins @ 4 ** np.arange(5)[:, None]
    weights = rng.integers(1, 4, 200)
    rules = TreeRules(Bins([[0.5, 1.5, 2.5]] * 5), 3, 1, impurity.__name__, 6, 0)
    _, splits, counts = rules.grow(root_of(0), codes, labels, weights)
    votes = rules.vote(splits, counts, codes)

    def sides(rows, feature, last_bin):
        return (
            rows[bins[rows, feature] <= last_bin],
            rows[bins[rows, feature] > last_bin],
        )

    def disorder(parts):
        return sum(
            len(rows) * impurity(labels[rows].tolist()) for rows in parts if len(rows)
        )

    pending = [(root_of(0), 0, np.arange(200).repeat(weights))]
    for feature, last_bin in splits:
        node, depth, rows = pending.pop(0)
        drawn = set(rules._drawn(np.array([node])).ravel())
        best = min(disorder(sides(rows, own, cut)) for own in drawn for cut in range(3))
        assert len(drawn) == 3
        if feature == LEAF:
            assert depth == 6 or best == pytest.approx(disorder([rows]))
            assert np.allclose(
                votes[rows], np.bincount(labels[rows], minlength=3) / len(rows)
            )
        else:
            parts = sides(rows, feature, last_bin)
            assert (
                depth < 6
                and feature in drawn
                and disorder(parts) == pytest.approx(best)
            )
            pending += [
                (left_child(node) + n, depth + 1, part) for n, part in enumerate(parts)
            ]
    assert not pending


def test_trees_draw_independent_bootstrap_samples():
    rules = TreeRules(Bins([[0.5]]), 2, 2, "gini", 1, 0)
    first, second = (rules.bootstrap(tree, np.arange(100_000)) for tree in (0, 1))
    moments = (
        first.mean(),
        first.var(),
        np.mean(first == 0),
        np.corrcoef(first, second)[0, 1],
    )
    assert moments == pytest.approx((1, 1, np.exp(-1), 0), abs=0.02)


def test_bins_lie_at_quantiles_and_count_the_zeros_of_sparse_vectors(spark):
    values = [[n - 50.0, float(n == 7), 0.0] for n in range(100)]
    vectors = [
        (
            Vectors.dense(row)
            if n % 3
            else Vectors.sparse(3, {k: x for k, x in enumerate(row) if x})
        )
        for n, row in enumerate(values)
    ]
    df = spark.createDataFrame(enumerate(vectors), ["id", "features"])
    bins = fit_bins(df.select(feature_entries(df).alias("entries")), 100, 3, max_bins=4)
    assert bins.thresholds == [[-25.5, -0.5, 24.5], [0.5], []]
    codes = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                df.select("id", bins.codes(feature_entries(df)))
            )
        ]
    )
    found = bins.read(codes, np.arange(100)[:, None], np.arange(3))
    assert found.tolist() == [[n // 25, n == 7, 0] for n in range(100)]


@pytest.fixture(scope="module")
def accounts(spark):
    """More indicators than fit one packed integer, and a label that follows from two columns."""
    n = F.col("id")
    columns = {f"text{size}": (n % size).cast("string") for size in (2, 5, 31, 37)}
    label = ((n % 2 == 0) & (n % 101 > 40)).cast("int")
    return spark.range(2000).withColumns(
        {**columns, "amount": n % 101 / 2, "label": label}
    )


@pytest.fixture(scope="module")
def table_forest(accounts):
    return TableForest.fit(accounts.where("id < 1500"), ["id"], "label", 2, n_trees=20)


def test_a_forest_over_many_indicators_stays_distributed(accounts, table_forest):
    trees = table_forest.forest.model
    assert trees.rules.bins.n_words == 2 and len(trees.crown) == 20
    guesses = collect_sorted_rows(
        table_forest.predict(accounts.where("id >= 1500"), "guess"), "label", "guess"
    )
    assert (
        len(guesses) == 500
        and np.mean([label == guess for label, guess in guesses]) > 0.95
    )


@pytest.fixture(scope="module")
def many_accounts(spark):
    """15,000 accounts that nearly all differ, and 3,000 more that are like the first."""
    n = F.when(F.col("id") < 15_000, F.col("id")).otherwise(0)
    columns = {f"text{size}": (n % size).cast("string") for size in (2, 5, 31, 37)}
    return spark.range(18_000).withColumns({**columns, "amount": n % 101 / 2})


def test_the_scores_of_many_rows_are_not_broadcast(many_accounts, table_forest):
    scored = table_forest.probabilities(many_accounts, "p")
    assert "BroadcastExchange" not in physical_plan(scored)
    scores = collect_sorted_rows(scored, "id", "p")
    few = table_forest.probabilities(many_accounts.where("id % 100 = 0"), "p")
    assert len(scores) == 18_000 and scores[::100] == collect_sorted_rows(
        few, "id", "p"
    )


def test_a_saved_forest_is_read_as_a_table(spark, accounts, table_forest, tmp_path):
    table_forest.save(ResultFolder(spark, str(tmp_path)))
    reloaded = TableForest.load(ResultFolder(spark, str(tmp_path)))
    files = reloaded.forest.model.subtrees.inputFiles()
    assert files and all(f"{tmp_path}/forest/subtrees/" in path for path in files)
    twice = accounts.where("id >= 1900").union(accounts.where("id >= 1900"))
    before, after = (
        collect_sorted_rows(own.probabilities(twice, "p"))
        for own in (table_forest, reloaded)
    )
    assert len(after) == 200 and after == before


def test_a_saved_forest_scores_many_rows_without_a_broadcast(
    spark, many_accounts, table_forest, tmp_path, monkeypatch
):
    table_forest.save(ResultFolder(spark, str(tmp_path)))
    scored = TableForest.load(ResultFolder(spark, str(tmp_path))).probabilities(
        many_accounts, "p"
    )
    assert "BroadcastExchange" not in physical_plan(scored)
    monkeypatch.setattr(forest_trees, "MAX_BROADCAST_SCORES", 20_000)
    assert collect_sorted_rows(scored) == collect_sorted_rows(
        table_forest.probabilities(many_accounts, "p")
    )
