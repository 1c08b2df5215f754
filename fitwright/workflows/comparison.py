"""Compare up to four classifiers on the same train/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.models.classifiers import MAX_BINS
from fitwright.models.entropy_tree import EntropyTree
from fitwright.models.table_classifier import (
    MODEL_NAMES,
    TableClassifier,
    fit_classifiers,
)
from fitwright.operators.encoding import Levels
from fitwright.operators.metrics import accuracy
from fitwright.operators.selection import (
    get_columns_of_kind,
    drop_missing,
    get_feature_columns,
    is_complete,
)
from fitwright.operators.splitting import TEST, TRAIN, in_split, train_test_split
from fitwright.session import run_concurrently
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.tables import ensure_parallelism
from fitwright.sources.workspace import ResultFolder, materialize

NEW_SPLIT = "new"


@dataclass(frozen=True)
class CodedTable:
    """A table's complete rows, with the target and all string features label-encoded."""

    rows: DataFrame
    levels: Levels
    id_columns: Sequence[str]
    features: Sequence[str]
    target: str

    @classmethod
    def of(cls, df: DataFrame, target: str, id_columns: Sequence[str]) -> "CodedTable":
        """Encode the complete rows of `df`. All columns except the target and IDs are features."""
        complete_df = drop_missing(df)
        features = get_feature_columns(df, target, exclude=id_columns)
        text_columns = get_columns_of_kind(df, "text", exclude=[*id_columns, target])
        levels = Levels.fit(complete_df, [*text_columns, target])
        return cls(levels.encode(complete_df), levels, id_columns, features, target)

    @property
    def n_classes(self) -> int:
        """The number of distinct target classes."""
        return self.levels.n_levels(self.target)


def get_labeled_nodes(tree: EntropyTree, levels: Levels, target: str) -> DataFrame:
    """Return the tree's nodes with their decoded `majority` class labels."""
    return levels.decode(tree.to_table(), target, {"majority": "majority_code"})


def compare_classifiers(
    df: DataFrame,
    target: str,
    id_columns: Sequence[str],
    results: ResultFolder,
    model_names: Sequence[str] = MODEL_NAMES,
    test_size: float = 0.4,
    n_trees: int = 100,
    seed: int = 0,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit an entropy tree, random forest, boosted trees and kernel SVM on the same training set.

    Returns the IDs, target and split of every complete row, and each model's prediction as
    `<model>_<target>`. Writes the test `accuracy`, the `best_model` and the tree's `tree_nodes`.
    """
    complete_df = materialize(drop_missing(df))
    split_df = train_test_split(complete_df, id_columns, test_size=test_size, seed=seed)
    train_df = split_df.filter(in_split(TRAIN)).drop("split")
    table = CodedTable.of(complete_df, target, id_columns)
    options = {"n_trees": n_trees, "max_bins": max_bins, "seed": seed}
    models = fit_classifiers(
        train_df, target, id_columns, model_names, table.levels, **options
    )
    if "tree" in models:
        results.write(
            "tree_nodes",
            get_labeled_nodes(models["tree"].classifier, table.levels, target),
        )
    predictions = _predict_with_each(models, split_df, target, id_columns)
    best_name = _write_accuracy(
        _unpivot_predictions(predictions, model_names, target),
        model_names,
        target,
        results,
    )
    models[best_name].save(results.subfolder("best_model"))
    return predictions


def choose_best_classifier(
    df: DataFrame,
    target: str,
    id_columns: Sequence[str],
    results: ResultFolder,
    test_size: float = 0.4,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Fit and save all four classifiers, then score every row with the reloaded models.

    Complete rows are split into train and test; the rest go to the `new` split. Returns one row
    per ID and model_name, with `predicted_<target>` and an `is_best` flag based on test accuracy.
    Writes `models/<name>`, their `accuracy`, and the best model's `new_predictions`.
    """
    split_df = train_test_split(
        drop_missing(df), id_columns, test_size=test_size, seed=seed
    )
    train_df = materialize(split_df.filter(in_split(TRAIN)).drop("split"))
    models = fit_classifiers(
        train_df, target, id_columns, MODEL_NAMES, seed=seed, **options
    )

    def save_and_reload(name: str) -> TableClassifier:
        models[name].save(results.subfolder(f"models/{name}"))
        return TableClassifier.load(results.subfolder(f"models/{name}"))

    reloaded = run_concurrently(
        results.spark, [partial(save_and_reload, name) for name in models]
    )
    scoring_df = split_df.unionByName(
        df.filter(~is_complete(df)).withColumn("split", F.lit(NEW_SPLIT))
    )
    predictions = _predict_with_each(
        dict(zip(models, reloaded, strict=True)), scoring_df, target, id_columns
    )
    predictions = _unpivot_predictions(predictions, MODEL_NAMES, target)
    is_best = F.col("model_name") == _write_accuracy(
        predictions, MODEL_NAMES, target, results
    )
    results.write(
        "new_predictions",
        predictions.filter(is_best & in_split(NEW_SPLIT)).drop("split"),
    )
    return predictions.withColumn("is_best", is_best)


def _predict_with_each(
    models: Mapping[str, TableClassifier],
    df: DataFrame,
    target: str,
    id_columns: Sequence[str],
) -> DataFrame:
    df = ensure_parallelism(df)
    prediction_columns = [f"{name}_{target}" for name in models]
    for name, model in zip(prediction_columns, models.values(), strict=True):
        df = model.predict(df, name)
    df = df.withColumn(target, as_column(target).cast("string"))
    return materialize(
        df.select(*map(as_column, [*id_columns, target, "split", *prediction_columns]))
    )


def _unpivot_predictions(
    predictions: DataFrame, model_names: Sequence[str], target: str
) -> DataFrame:
    """Unpivot the per-model prediction columns into one row per ID and model."""
    base_columns = list(map(as_column, predictions.columns[: -len(model_names)]))
    value_columns = [as_column(f"{name}_{target}").alias(name) for name in model_names]
    return predictions.unpivot(
        base_columns, value_columns, "model_name", f"predicted_{target}"
    )


def _write_accuracy(
    predictions: DataFrame,
    model_names: Sequence[str],
    target: str,
    results: ResultFolder,
) -> str:
    """Write test accuracy per model and return the best model's name. Ties go to the first."""
    scores = accuracy(
        predictions.filter(in_split(TEST)),
        target,
        f"predicted_{target}",
        ["model_name"],
    )
    rows = scores.collect()
    accuracy_by_model = {row.model_name: row.accuracy for row in rows}
    best_name = max(model_names, key=lambda name: accuracy_by_model.get(name) or 0)
    accuracy_df = create_local_df(results.spark, rows, scores.schema).coalesce(1)
    results.write(
        "accuracy", accuracy_df.withColumn("is_best", F.col("model_name") == best_name)
    )
    return best_name
