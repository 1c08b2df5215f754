"""Classification pipeline for raw tables: label encoding, imputation, scaling and a classifier."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.models.classifiers import (
    MAX_BINS,
    Forest,
    MarginClassifier,
    fit_boosted_trees,
    fit_kernel_svm,
)
from fitwright.models.entropy_tree import EntropyTree
from fitwright.operators.encoding import Levels
from fitwright.operators.scaling import ScalingParams, Scaler, fit_standard
from fitwright.operators.selection import (
    get_columns_of_kind,
    get_feature_columns,
    require_columns,
)
from fitwright.session import run_concurrently
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.workspace import ResultFolder

_MODEL_CLASSES = {
    "tree": EntropyTree,
    "forest": Forest,
    "boosted": MarginClassifier,
    "svm": MarginClassifier,
}
MODEL_NAMES = tuple(_MODEL_CLASSES)
_METADATA_SCHEMA = "model_name string, text_columns array<string>, target string"


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Label-encodes text columns, then imputes and scales all features.

    Categories not seen during fitting are treated as missing values.
    """

    levels: Levels
    scaler: Scaler

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with doubles and assemble them into a `features` array."""
        feature_columns = list(self.scaler.scales)
        require_columns(df, feature_columns)
        encoded_df = self.levels.encode(df).withColumns(
            {c: as_column(c).cast("double") for c in feature_columns}
        )
        scaled_df = self.scaler.transform(encoded_df)
        return scaled_df.withColumn(
            "features", F.array(*map(as_column, feature_columns))
        )


@dataclass(frozen=True)
class TableClassifier:
    """A fitted model from `MODEL_NAMES` with its preprocessing. See `fit_classifiers`."""

    model_name: str
    features: FeaturePreprocessor
    classes: Levels
    classifier: EntropyTree | Forest | MarginClassifier

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted class as a string column.

        Rows with missing values or unseen categories are kept. A missing column raises an error.
        """
        packed_df = df.withColumn("_row", F.struct(*map(as_column, df.columns)))
        predictions_df = self.classifier.predict(
            self.features.transform(packed_df), "_class"
        )
        decoded_df = self.classes.decode(
            predictions_df, self.classes.columns[0], {"_name": "_class"}
        )
        return decoded_df.select("_row.*", F.col("_name").alias(output_column))

    def save(self, folder: ResultFolder) -> None:
        """Save the classifier, category levels, fill values, scaling parameters and metadata."""
        self.classifier.save(folder.subfolder("classifier"))
        folder.write("levels", self.features.levels.table)
        folder.write("scaling", self.features.scaler.to_table(folder.spark))
        metadata = [
            (self.model_name, self.features.levels.columns, self.classes.columns[0])
        ]
        folder.write(
            "contents", create_local_df(folder.spark, metadata, _METADATA_SCHEMA)
        )

    @classmethod
    def load(cls, folder: ResultFolder) -> "TableClassifier":
        """Load a model written by `save`."""
        (model_name, text_columns, target), levels_df = folder.read(
            "contents"
        ).first(), folder.read("levels")
        preprocessor = FeaturePreprocessor(
            Levels(levels_df, text_columns), Scaler.from_table(folder.read("scaling"))
        )
        classifier = _MODEL_CLASSES[model_name].load(folder.subfolder("classifier"))
        return cls(model_name, preprocessor, Levels(levels_df, [target]), classifier)


def fit_classifiers(
    train_df: DataFrame,
    target: str,
    id_columns: Sequence[str],
    model_names: Sequence[str] = MODEL_NAMES,
    levels: Levels | None = None,
    n_trees: int = 100,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> dict[str, TableClassifier]:
    """Fit several models concurrently to predict `target` from all other non-ID columns.

    Missing values are imputed with the training mean, and the SVM's features are also standardized
    with training statistics. `levels` can supply the encodings for all text columns and the
    target; by default they are fitted on `train_df`.
    """
    if not model_names or not set(model_names) <= set(MODEL_NAMES):
        raise ValueError(f"choose models from {', '.join(MODEL_NAMES)}")
    feature_columns = get_feature_columns(train_df, target, exclude=id_columns)
    text_columns = get_columns_of_kind(train_df, "text", exclude=[*id_columns, target])
    levels = levels or Levels.fit(train_df, [*text_columns, target])
    classes = replace(levels, columns=[target])
    base_preprocessor = FeaturePreprocessor(
        replace(levels, columns=text_columns),
        Scaler(dict.fromkeys(feature_columns, ScalingParams())),
    )
    fitted_params = fit_standard(
        base_preprocessor.transform(train_df), feature_columns, fill=True
    ).scales
    standard_params = {
        name: ScalingParams(*(x or 0.0 for x in params))
        for name, params in fitted_params.items()
    }
    impute_params = {
        name: ScalingParams(params.fill) for name, params in standard_params.items()
    }
    labelled_df = classes.encode(train_df)
    label_args = (target, classes.n_levels(target))

    def fit_model(model_name: str) -> TableClassifier:
        preprocessor = replace(
            base_preprocessor,
            scaler=Scaler(standard_params if model_name == "svm" else impute_params),
        )
        features_df = preprocessor.transform(labelled_df)
        options = {"max_bins": max_bins, "seed": seed}
        match model_name:
            case "tree":
                classifier = EntropyTree.fit(features_df, feature_columns, *label_args)
            case "forest":
                classifier = Forest.fit(
                    features_df, id_columns, *label_args, n_trees, **options
                )
            case "boosted":
                classifier = fit_boosted_trees(
                    features_df, *label_args, n_trees, **options
                )
            case "svm":
                classifier = fit_kernel_svm(
                    features_df, *label_args, [1.0] * len(feature_columns), seed=seed
                )
        return TableClassifier(model_name, preprocessor, classes, classifier)

    models = run_concurrently(
        train_df.sparkSession, [partial(fit_model, name) for name in model_names]
    )
    return dict(zip(model_names, models, strict=True))
