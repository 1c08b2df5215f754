"""Decision classification from label-encoded weather data. `day_id` is never used as a feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.models.classifiers import MAX_BINS
from fitwright.models.entropy_tree import EntropyTree
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder
from fitwright.workflows.comparison import (
    CodedTable,
    choose_best_classifier,
    compare_classifiers,
    get_labeled_nodes,
)

TARGET, IDS = "decision", ("day_id",)


@job
def market_label_encoding(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop incomplete rows and label-encode string values in sorted order. Writes `levels`."""
    encoded_table = CodedTable.of(read_table(spark, source, "market_days"), TARGET, IDS)
    ResultFolder.open(spark, output, "market_label_encoding").write(
        "levels", encoded_table.levels.table
    )
    return encoded_table.rows.withColumns(
        {name: F.col(name).cast("int") for name in encoded_table.levels.columns}
    )


@job
def market_tree_export(spark: SparkSession, source: str) -> DataFrame:
    """Fit an entropy-based decision tree on all complete rows and return its nodes."""
    encoded_table = CodedTable.of(read_table(spark, source, "market_days"), TARGET, IDS)
    tree = EntropyTree.fit(
        encoded_table.rows, encoded_table.features, TARGET, encoded_table.n_classes
    )
    n_days = F.col("n_rows").alias("n_days")
    return get_labeled_nodes(tree, encoded_table.levels, TARGET).select(
        "node_path", "feature", "threshold", "entropy", n_days, "majority", "n_majority"
    )


@job
def market_classifier_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.4,
    n_trees: int = 100,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> DataFrame:
    """Compare a decision tree, random forest, boosted trees and kernel SVM on the same split.

    Returns each model's prediction for every day. Writes the test `accuracy`, the `best_model`
    and the `tree_nodes`.
    """
    days = read_table(spark, source, "market_days")
    results = ResultFolder.open(spark, output, "market_classifier_comparison")
    options = {
        "test_size": test_size,
        "n_trees": n_trees,
        "max_bins": max_bins,
        "seed": seed,
    }
    return compare_classifiers(days, TARGET, IDS, results, **options)


@job
def market_best_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.4,
    n_trees: int = 100,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> DataFrame:
    """Save four classifiers with their preprocessing, then reload them to score all days.

    Incomplete rows count as new data: excluded from training, imputed with the mean training code.
    Writes `models/<name>`, their test `accuracy`, and the best model's `new_predictions`.
    """
    days = read_table(spark, source, "market_days")
    results = ResultFolder.open(spark, output, "market_best_model_scoring")
    options = {
        "test_size": test_size,
        "n_trees": n_trees,
        "max_bins": max_bins,
        "seed": seed,
    }
    predictions = choose_best_classifier(days, TARGET, IDS, results, **options)
    return predictions.select(
        *IDS, "model_name", TARGET, "split", "predicted_decision", "is_best"
    )
