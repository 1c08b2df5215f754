"""Evaluation metrics per run, epoch and stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.vectors import argmax, is_finite_vector, softmax
from fitwright.operators.metrics import (
    accuracy,
    class_weighted_loss,
    classification_report,
    confusion_counts,
    confusion_matrix,
    cross_entropy,
    macro_f1,
    regression_losses,
)
from fitwright.plans.runs.outputs import (
    N_CLASSES,
    N_TARGETS,
    STAGE_KEYS,
    get_classification_samples,
    get_regression_samples,
)
from fitwright.sources.tables import read_table

_CLASS_COLUMNS = ("true_class", "predicted_class")


@job
def output_class_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Convert logits to a predicted class and probabilities using a numerically stable softmax."""
    valid_df = _read_training_outputs(spark, source).filter(
        is_finite_vector("outputs", N_CLASSES)
    )
    return (
        valid_df.select("output_id", "outputs")
        .distinct()
        .select(
            "output_id",
            argmax("outputs").alias("predicted_class"),
            softmax("outputs", N_CLASSES).alias("probabilities"),
            softmax("outputs", N_CLASSES, log=True).alias("log_probabilities"),
        )
    )


@job
def run_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute classification accuracy."""
    return accuracy(
        get_classification_samples(
            _read_training_outputs(spark, source), *_CLASS_COLUMNS
        ),
        *_CLASS_COLUMNS,
        by=STAGE_KEYS
    )


@job
def run_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build dense confusion matrices, including each cell's percentage of the matrix total."""
    return confusion_matrix(_confusion_counts(spark, source), N_CLASSES, by=STAGE_KEYS)


@job
def run_classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with summary rows."""
    return classification_report(_confusion_counts(spark, source), by=STAGE_KEYS)


@job
def run_macro_f1(spark: SparkSession, source: str) -> DataFrame:
    """Compute macro F1 over the classes with at least one true positive."""
    return macro_f1(_confusion_counts(spark, source), by=STAGE_KEYS)


@job
def run_cross_entropy(spark: SparkSession, source: str) -> DataFrame:
    """Compute unweighted cross-entropy from logits."""
    samples = get_classification_samples(
        _read_training_outputs(spark, source), "true_class", "outputs"
    )
    return cross_entropy(samples, "true_class", "outputs", N_CLASSES, by=STAGE_KEYS)


@job
def run_class_weighted_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compute class-weighted cross-entropy, upweighting the minority classes of each run."""
    probability = F.exp(-F.col("loss")).alias("probability")
    samples = get_classification_samples(
        _read_training_outputs(spark, source), *_CLASS_COLUMNS, probability
    )
    losses = class_weighted_loss(
        samples,
        *_CLASS_COLUMNS,
        "probability",
        N_CLASSES,
        ["run_id"],
        by=["epoch_no", "stage"]
    )
    return losses.drop("n_correct")


@job
def run_regression_losses(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean squared error and Huber loss for regression runs."""
    samples = get_regression_samples(
        _read_training_outputs(spark, source), "outputs", "targets"
    )
    return regression_losses(samples, "outputs", "targets", N_TARGETS, by=STAGE_KEYS)


def _read_training_outputs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "training_outputs")


def _confusion_counts(spark: SparkSession, source: str) -> DataFrame:
    samples = get_classification_samples(
        _read_training_outputs(spark, source), *_CLASS_COLUMNS
    )
    return confusion_counts(samples, *_CLASS_COLUMNS, by=STAGE_KEYS)
