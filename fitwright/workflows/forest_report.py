"""Train a random forest on a raw table and evaluate it on a held-out test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fitwright.functions.values import as_column, map_values
from fitwright.models.table_forest import TableForest
from fitwright.operators.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from fitwright.operators.splitting import TEST, TRAIN, in_split, train_test_split
from fitwright.sources.workspace import ResultFolder


def write_forest_report(
    df: DataFrame,
    label: str,
    class_names: Sequence[str],
    id_columns: Sequence[str],
    results: ResultFolder,
    test_size: float = 0.2,
    seed: int = 42,
    **forest_options,
) -> DataFrame:
    """Fit a forest to predict `label`, an index into `class_names`, from the other non-ID columns.

    Returns every row's IDs, label, split and `predicted` class, and writes them to `predictions`.
    Also writes the classification `report` and `confusion_matrix` for the test set.
    """
    split_df = train_test_split(df, id_columns, test_size=test_size, seed=seed)
    train_df = split_df.filter(in_split(TRAIN)).drop("split")
    model = TableForest.fit(
        train_df, id_columns, label, len(class_names), seed=seed, **forest_options
    )
    columns = map(as_column, [*id_columns, label, "split", "predicted"])
    predictions = results.write(
        "predictions", model.predict(split_df, "predicted").select(*columns)
    )

    counts = confusion_counts(predictions.filter(in_split(TEST)), label, "predicted")
    results.write("report", classification_report(counts))
    name_columns = {
        f"{prefix}_name": map_values(f"{prefix}_class", dict(enumerate(class_names)))
        for prefix in ("true", "predicted")
    }
    results.write(
        "confusion_matrix",
        confusion_matrix(counts, len(class_names)).withColumns(name_columns),
    )
    return predictions
