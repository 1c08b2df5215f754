"""Churn prediction with a random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.models.classifiers import FOREST_DEPTH, MAX_BINS
from fitwright.models.table_forest import TableForest
from fitwright.plans.subscribers.features import churned, clean_customers
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder
from fitwright.workflows.forest_report import write_forest_report

CLASS_NAMES = ("Not Churn", "Churn")
ID_COLUMNS = ("customer_id",)


@job
def churn_forest_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.2,
    n_trees: int = 100,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = 42,
) -> DataFrame:
    """Train a churn model on labelled customers and evaluate it on a held-out test set.

    Writes `predictions`, the test `report` and `confusion_matrix`, and the `unlabelled` customers.
    """
    results = ResultFolder.open(spark, output, "churn_forest_report")
    labelled_df, unlabelled_df = _split_by_label_validity(spark, source)
    results.write("unlabelled", unlabelled_df)
    params = {"n_trees": n_trees, "max_depth": max_depth, "max_bins": max_bins}
    return write_forest_report(
        labelled_df,
        "churned",
        CLASS_NAMES,
        ID_COLUMNS,
        results,
        test_size,
        seed,
        **params,
    )


@job
def churn_saved_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_trees: int = 100,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = 42,
) -> DataFrame:
    """Fit on all labelled customers, then save and reload the model to score unlabelled ones.

    Writes `model` and `scores`.
    """
    results = ResultFolder.open(spark, output, "churn_saved_model_scoring")
    labelled_df, unlabelled_df = _split_by_label_validity(spark, source)
    params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "max_bins": max_bins,
        "seed": seed,
    }
    model_dir = results.subfolder("model")
    TableForest.fit(
        labelled_df, ID_COLUMNS, "churned", len(CLASS_NAMES), **params
    ).save(model_dir)
    return results.write(
        "scores", _score_customers(TableForest.load(model_dir), unlabelled_df)
    )


@job
def score_subscribers(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Score all customers with the churn model saved in the `model` directory."""
    customers = clean_customers(read_table(spark, source, "subscribers"))
    return _score_customers(TableForest.load(ResultFolder(spark, model)), customers)


def _split_by_label_validity(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Split customers into those with a valid label, encoded as `churned`, and those without."""
    customers = clean_customers(read_table(spark, source, "subscribers"))
    labelled_df = customers.filter(churned().isNotNull()).withColumn(
        "churned", churned()
    )
    return labelled_df.drop("churn"), customers.filter(churned().isNull())


def _score_customers(model: TableForest, customers: DataFrame) -> DataFrame:
    probability = F.col("probabilities")[1]
    return model.probabilities(customers, "probabilities").select(
        "customer_id",
        "contract",
        probability.alias("churn_probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )
