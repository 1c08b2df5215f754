"""PCA projections and histograms for plotting the preprocessed passenger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.operators.components import PrincipalComponents
from fitwright.operators.selection import get_columns_of_kind
from fitwright.operators.statistics import histogram
from fitwright.plans.passengers.preparation import clean_passengers
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder


@job
def passenger_pca_projection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    method: str = "median"
) -> DataFrame:
    """Project passengers of known sex onto the first two principal components, keeping the label.

    PCA is fitted on all numeric columns, including the label. Writes the loadings to `components`.
    """
    cleaned_df = clean_passengers(read_table(spark, source, "passengers"), method)
    numeric_cols = _get_numeric_columns(cleaned_df)
    features_df = cleaned_df.filter(F.col("sex").isNotNull()).fillna(0, numeric_cols)
    pca = PrincipalComponents.fit(features_df, numeric_cols, k=2)
    results = ResultFolder.open(spark, output, "passenger_pca_projection")
    results.write("components", pca.to_table(spark))
    return pca.transform(features_df).select("passenger_id", "pc1", "pc2", "survived")


@job
def passenger_histograms(
    spark: SparkSession, source: str, *, method: str = "median", n_bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of passenger counts for each numeric column."""
    cleaned_df = clean_passengers(read_table(spark, source, "passengers"), method)
    bins = histogram(cleaned_df, _get_numeric_columns(cleaned_df), n_bins)
    return bins.withColumnRenamed("n_rows", "n_passengers")


@job
def passenger_pca_after_drop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run PCA after dropping rows with missing values. Labels stay aligned with their rows."""
    return passenger_pca_projection(spark, source, output, method="drop")


@job
def passenger_pca_after_mean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run PCA after imputing missing numeric values with column means."""
    return passenger_pca_projection(spark, source, output, method="mean")


@job
def passenger_histograms_after_drop(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms after dropping rows with missing values."""
    return passenger_histograms(spark, source, method="drop")


@job
def passenger_histograms_after_mean(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms after imputing missing numeric values with column means."""
    return passenger_histograms(spark, source, method="mean")


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return get_columns_of_kind(df, "numeric", exclude=["passenger_id"])
