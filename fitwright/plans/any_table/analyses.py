"""Analysis jobs with configurable columns, for tables without a predefined schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitwright.catalog import job
from fitwright.functions.values import as_column
from fitwright.functions.vectors import index_of
from fitwright.models.classifiers import FOREST_DEPTH, MAX_BINS
from fitwright.models.table_classifier import MODEL_NAMES, TableClassifier
from fitwright.operators.components import PrincipalComponents
from fitwright.operators.selection import get_columns_of_kind, require_columns
from fitwright.operators.statistics import histogram
from fitwright.sources.tables import read_any_table
from fitwright.sources.workspace import ResultFolder, materialize
from fitwright.workflows.comparison import compare_classifiers
from fitwright.workflows.forest_report import write_forest_report
from fitwright.workflows.preparation import clean_table, encode_table
from fitwright.workflows.screening import screen_by_volatility


@job
def screen_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    key: str,
    date: str,
    value: str,
    scale: Sequence[str],
    start: str,
    end: str,
    k: int = 10,
) -> DataFrame:
    """Keep the top `k` keys by `value` volatility in a date range; min-max scale `scale` columns.

    Writes the result as CSV to the `scaled` directory.
    """
    df = read_any_table(spark, source)
    scaled_df = screen_by_volatility(df, key, date, value, scale, start, end, k)
    ResultFolder.open(spark, output, "screen_table").write_csv("scaled", scaled_df)
    return scaled_df


@job
def prepare_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    method: str,
    recode: Sequence[str] = (),
    id_columns: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """Handle missing values, recode selected columns and one-hot encode the other categoricals.

    `method` is the missing-value strategy: drop, median or mean. Each `recode` entry lists a
    column's values in code order, starting at 0, e.g. `Sex=male,female`.
    Writes the processed table, `histograms` of the numeric columns, their first two principal
    `components`, and `projection`, the cleaned rows with their component scores.
    """
    mappings = {
        column: {category: code for code, category in enumerate(categories.split(","))}
        for column, _, categories in (entry.partition("=") for entry in recode)
    }
    cleaned_df = materialize(
        clean_table(read_any_table(spark, source), method, mappings, id_columns)
    )
    results = ResultFolder.open(spark, output, "prepare_table")
    if numeric_columns := get_columns_of_kind(
        cleaned_df, "numeric", exclude=id_columns
    ):
        pca = PrincipalComponents.fit(
            cleaned_df, numeric_columns, k=min(len(numeric_columns), 2)
        )
        results.write("components", pca.to_table(spark))
        results.write("projection", pca.transform(cleaned_df))
        results.write("histograms", histogram(cleaned_df, numeric_columns))
    return encode_table(cleaned_df, results, source.rstrip("/"), id_columns, wide)


@job
def compare_table_classifiers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target: str,
    id_columns: Sequence[str],
    models: Sequence[str] = MODEL_NAMES,
    test_size: float = 0.4,
    n_trees: int = 100,
    max_bins: int = MAX_BINS,
    seed: int = 0,
) -> DataFrame:
    """Compare classifiers that predict `target` from all other columns except the unique IDs.

    Rows with missing values are dropped and string columns are label-encoded. Writes `accuracy`,
    `best_model` and `tree_nodes`.
    """
    df = read_any_table(spark, source)
    results = ResultFolder.open(spark, output, "compare_table_classifiers")
    options = {
        "test_size": test_size,
        "n_trees": n_trees,
        "max_bins": max_bins,
        "seed": seed,
    }
    return compare_classifiers(df, target, id_columns, results, models, **options)


@job
def classify_table(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Add a `predicted` column using the classifier that a comparison job saved to `model`."""
    classifier = TableClassifier.load(ResultFolder(spark, model))
    return classifier.predict(read_any_table(spark, source), "predicted")


@job
def report_table_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target: str,
    classes: Sequence[str],
    id_columns: Sequence[str],
    test_size: float = 0.2,
    n_trees: int = 100,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = 42,
) -> DataFrame:
    """Train and evaluate a random forest on the rows whose `target` is in `classes`.

    Missing values are imputed and string columns are one-hot encoded. Writes `predictions` as
    indices into `classes`, plus the `report` and `confusion_matrix` for the test set.
    """
    df = read_any_table(spark, source)
    require_columns(df, [target])
    encoded_df = df.withColumn(target, index_of(classes, target))
    labeled_df = materialize(encoded_df.filter(as_column(target).isNotNull()))
    results = ResultFolder.open(spark, output, "report_table_forest")
    options = {"n_trees": n_trees, "max_depth": max_depth, "max_bins": max_bins}
    return write_forest_report(
        labeled_df, target, classes, id_columns, results, test_size, seed, **options
    )
