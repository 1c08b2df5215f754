"""Filter and deduplicate the training output log.

Rows are projected to the columns a metric needs before deduplication to keep the shuffle small.
The shuffle key is output_id, so a very large run does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.losses import score_loss
from fitwright.functions.vectors import argmax, is_finite_vector
from fitwright.operators.repeats import deduplicate_by_id

N_CLASSES, N_TARGETS = 4, 2
STAGE_KEYS = ("run_id", "epoch_no", "stage")


def get_classification_samples(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select stage keys and `columns` from deduplicated rows with a valid label and finite logits.

    `columns` may also reference predicted_class, is_correct and loss. Supports streaming input.
    """
    has_valid_label = F.col("true_class").between(0, N_CLASSES - 1)
    derived_columns = {
        "predicted_class": argmax("outputs"),
        "is_correct": argmax("outputs") == F.col("true_class"),
        "loss": score_loss("outputs", N_CLASSES, "true_class"),
    }
    valid_df = log_df.filter(has_valid_label & is_finite_vector("outputs", N_CLASSES))
    return _deduplicate_outputs(valid_df.withColumns(derived_columns), columns)


def get_regression_samples(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select stage keys and `columns` from deduplicated rows with finite targets and outputs."""
    is_valid = is_finite_vector("outputs", N_TARGETS) & is_finite_vector(
        "targets", N_TARGETS
    )
    return _deduplicate_outputs(log_df.filter(is_valid), columns)


def _deduplicate_outputs(df: DataFrame, columns: tuple) -> DataFrame:
    return deduplicate_by_id(df.select("output_id", *STAGE_KEYS, *columns), "output_id")
