"""Learning curves. Epoch metrics are averaged over batches, or over samples if `weighted`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.losses import huber_loss
from fitwright.operators.history import epoch_means, improving_epochs
from fitwright.operators.splitting import TEST, TRAIN
from fitwright.plans.runs.outputs import (
    N_TARGETS,
    STAGE_KEYS,
    get_classification_samples,
    get_regression_samples,
)
from fitwright.sources.tables import read_table


@job
def run_epoch_curves(
    spark: SparkSession, source: str, *, weighted: bool = False
) -> DataFrame:
    """Compute train and test loss and accuracy per epoch for classification runs."""
    accuracy_col = F.col("is_correct").cast("int").alias("accuracy")
    log_df = read_table(spark, source, "training_outputs")
    samples = get_classification_samples(log_df, "batch_no", "loss", accuracy_col)
    return _build_learning_curves(samples, ["loss", "accuracy"], weighted)


@job
def run_regression_curves(
    spark: SparkSession, source: str, *, weighted: bool = False
) -> DataFrame:
    """Compute train and test Huber loss per epoch for regression runs."""
    loss = huber_loss("outputs", "targets", N_TARGETS).alias("loss")
    log_df = read_table(spark, source, "training_outputs")
    return _build_learning_curves(
        get_regression_samples(log_df, "batch_no", loss), ["loss"], weighted
    )


@job
def run_improving_epochs(
    spark: SparkSession, source: str, *, weighted: bool = False
) -> DataFrame:
    """Find each run's checkpoint epochs, where test loss improves, and flag the best epoch."""
    log_df = read_table(spark, source, "training_outputs").filter(
        F.col("stage") == TEST
    )
    samples = get_classification_samples(
        log_df, "batch_no", F.col("loss").alias("test_loss")
    )
    epoch_losses = epoch_means(
        samples, ["run_id", "epoch_no"], "batch_no", ["test_loss"], weighted
    )
    return improving_epochs(epoch_losses, "run_id", "epoch_no", "test_loss")


def _build_learning_curves(
    samples: DataFrame, metrics: Sequence[str], weighted: bool
) -> DataFrame:
    """Pivot train and test means into `<stage>_<metric>` columns, one row per run and epoch."""
    means = epoch_means(samples, STAGE_KEYS, "batch_no", metrics, weighted)
    return means.groupBy("run_id", "epoch_no").agg(
        *(
            F.max(F.when(F.col("stage") == stage, F.col(metric))).alias(
                f"{stage}_{metric}"
            )
            for stage in (TRAIN, TEST)
            for metric in metrics
        )
    )
