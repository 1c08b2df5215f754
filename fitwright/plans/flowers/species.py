"""Flower species classifiers, evaluated on a held-out test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.models.classifiers import (
    FOREST_DEPTH,
    MAX_BINS,
    Forest,
    fit_boosted_trees,
)
from fitwright.models.entropy_tree import EntropyTree
from fitwright.operators.metrics import accuracy
from fitwright.operators.selection import drop_missing
from fitwright.operators.splitting import TEST, TRAIN, in_split, train_test_split
from fitwright.sources.tables import read_table, ensure_parallelism
from fitwright.sources.workspace import ResultFolder

FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
N_SPECIES = 3


@job
def flower_entropy_tree(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.4,
    seed: int = 0,
) -> DataFrame:
    """Classify species with a fully grown decision tree using the entropy criterion.

    Writes `predictions`, the test `accuracy` and `tree_nodes`.
    """
    flowers_df = _split_flowers(spark, source, test_size, seed)
    tree = EntropyTree.fit(
        flowers_df.filter(in_split(TRAIN)), FEATURE_COLUMNS, "species_code", N_SPECIES
    )
    results = ResultFolder.open(spark, output, "flower_entropy_tree")
    results.write("tree_nodes", tree.to_table())
    return _write_report(
        tree.predict(ensure_parallelism(flowers_df), "predicted_code"), results
    )


@job
def flower_boosted_trees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.4,
    n_trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> DataFrame:
    """Classify species with gradient-boosted trees. Writes `predictions` and test `accuracy`."""
    flowers_df = _split_flowers(spark, source, test_size, seed)
    train_df = flowers_df.filter(in_split(TRAIN))
    model = fit_boosted_trees(
        train_df,
        "species_code",
        N_SPECIES,
        n_trees,
        max_depth,
        learning_rate,
        seed,
        max_bins,
    )
    results = ResultFolder.open(spark, output, "flower_boosted_trees")
    return _write_report(
        model.predict(ensure_parallelism(flowers_df), "predicted_code"), results
    )


@job
def flower_entropy_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.4,
    n_trees: int = 100,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> DataFrame:
    """Classify species with a random forest using the entropy criterion.

    Writes `predictions` and test `accuracy`.
    """
    flowers_df = _split_flowers(spark, source, test_size, seed)
    train_df = flowers_df.filter(in_split(TRAIN))
    options = {
        "impurity": "entropy",
        "max_depth": max_depth,
        "max_bins": max_bins,
        "seed": seed,
    }
    forest = Forest.fit(
        train_df, ["flower_id"], "species_code", N_SPECIES, n_trees, **options
    )
    results = ResultFolder.open(spark, output, "flower_entropy_forest")
    return _write_report(
        forest.predict(ensure_parallelism(flowers_df), "predicted_code"), results
    )


def _split_flowers(
    spark: SparkSession, source: str, test_size: float, seed: int
) -> DataFrame:
    complete_df = drop_missing(read_table(spark, source, "flowers"))
    valid_df = complete_df.filter(F.col("species_code").between(0, N_SPECIES - 1))
    split_df = train_test_split(valid_df, ["flower_id"], test_size=test_size, seed=seed)
    return split_df.withColumn("features", F.array(*FEATURE_COLUMNS))


def _write_report(predictions_df: DataFrame, results: ResultFolder) -> DataFrame:
    columns = ["flower_id", "species_code", "split", "predicted_code"]
    saved_df = results.write("predictions", predictions_df.select(*columns))
    test_df = saved_df.filter(in_split(TEST))
    results.write("accuracy", accuracy(test_df, "species_code", "predicted_code"))
    return saved_df
