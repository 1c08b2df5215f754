"""Build numeric features for each customer from raw subscriber records."""

from pyspark.sql import Column, DataFrame, SparkSession

from fitwright.catalog import job
from fitwright.functions.values import map_values, parse_amount
from fitwright.operators.encoding import Levels, OneHot
from fitwright.operators.scaling import fit_standard
from fitwright.operators.selection import (
    get_columns_of_kind,
    nullify_non_finite,
    require_columns,
)
from fitwright.operators.splitting import TEST, TRAIN, in_split, train_test_split
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder, materialize

CHURN_CODES = {"No": 0, "Yes": 1}
NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
_NON_FEATURE_COLUMNS = ("customer_id", "churn")


def clean_customers(subscribers: DataFrame) -> DataFrame:
    """Parse total_charges as a number, replace non-finite values with null and deduplicate rows."""
    require_columns(subscribers, ["customer_id", "total_charges"])
    parsed_df = subscribers.withColumn("total_charges", parse_amount("total_charges"))
    return materialize(nullify_non_finite(parsed_df).distinct())


def churned() -> Column:
    """Encode the churn label as 0 or 1, or null if the value is not recognized."""
    return map_values("churn", CHURN_CODES)


@job
def churn_feature_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a feature matrix with numeric columns, one-hot `indicators` and a binary target.

    Writes each indicator's name and array index to the `indicators` table.
    """
    customers = clean_customers(read_table(spark, source, "subscribers"))
    encoder = OneHot(Levels.fit(customers.drop(*_NON_FEATURE_COLUMNS)))
    results = ResultFolder.open(spark, output, "churn_feature_matrix")
    results.write("indicators", encoder.indicators())
    numeric_columns = get_columns_of_kind(customers, "numeric")
    target = churned().alias("churned")
    return encoder.as_array(customers).select(
        "customer_id", *numeric_columns, "indicators", target
    )


@job
def subscriber_fitted_scaling(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit mean imputation and standardization on labelled customers and transform all customers.

    Writes the fitted `scaler`, which can be loaded with `Scaler.from_table` to transform new data.
    """
    raw_df = read_table(spark, source, "subscribers").select(
        *_NON_FEATURE_COLUMNS, *NUMERIC_COLUMNS
    )
    customers = clean_customers(raw_df).withColumn("in_fit", churned().isNotNull())
    scaler = fit_standard(customers.filter("in_fit"), NUMERIC_COLUMNS, fill=True)
    results = ResultFolder.open(spark, output, "subscriber_fitted_scaling")
    results.write("scaler", scaler.to_table(spark))
    scaled_df = scaler.transform(customers, suffix="_z")
    return scaled_df.select(
        "customer_id", "in_fit", *(f"{name}_z" for name in NUMERIC_COLUMNS)
    )


@job
def subscriber_train_test_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split customers into sets of exact size and write the full records to `train` and `test`."""
    customers = materialize(read_table(spark, source, "subscribers").distinct())
    split_df = train_test_split(
        customers, ["customer_id"], test_size=test_size, seed=seed
    )
    results = ResultFolder.open(spark, output, "subscriber_train_test_split")
    for split_name in (TRAIN, TEST):
        results.write(split_name, split_df.filter(in_split(split_name)).drop("split"))
    return split_df.select("customer_id", "split")
