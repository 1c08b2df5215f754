"""Training data preparation for used cars: scaling, splitting and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.models.splits import split_gains
from fitwright.operators.scaling import fit_standard
from fitwright.operators.selection import drop_missing
from fitwright.operators.splitting import assign_batches, stable_split
from fitwright.sources.sample_matrices import to_labeled_samples, read_labeled
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder

# The regressor predicts TARGET_COLUMNS from CONDITION_COLUMNS and CATEGORICAL_COLUMNS. The
# classifier predicts the seller from NUMERIC_COLUMNS and CLASSIFIER_CATEGORICAL_COLUMNS.
CATEGORICAL_COLUMNS = ("brand", "fuel", "transmission", "seller")
CLASSIFIER_CATEGORICAL_COLUMNS = ("brand", "fuel", "transmission")
CONDITION_COLUMNS = ("model_year", "km_driven")
TARGET_COLUMNS = ("owner_count", "selling_price")
NUMERIC_COLUMNS = CONDITION_COLUMNS + TARGET_COLUMNS
PREDICTION_ALIASES = {
    "predicted_owner_count": "predicted_owners",
    "predicted_selling_price": "predicted_price",
}


@job
def car_standardized_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return category codes and standardized features and targets for each complete car record."""
    cars_df = drop_missing(read_table(spark, source, "used_cars"))
    scaled_df = fit_standard(cars_df, NUMERIC_COLUMNS).transform(cars_df, suffix="_z")
    codes = F.array(*(f"{name}_code" for name in CATEGORICAL_COLUMNS)).alias("codes")
    return scaled_df.select("car_id", codes, *(f"{name}_z" for name in NUMERIC_COLUMNS))


@job
def car_matrix_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write complete car records to the `samples` feature matrix and reload it as network input."""
    cars_df = drop_missing(read_table(spark, source, "used_cars"))
    code_columns = [f"{name}_code" for name in CATEGORICAL_COLUMNS]
    results = ResultFolder.open(spark, output, "car_matrix_round_trip")
    results.write(
        "samples",
        to_labeled_samples(
            cars_df, ["car_id"], [*code_columns, *CONDITION_COLUMNS], TARGET_COLUMNS
        ),
    )
    samples_df = read_labeled(
        spark, results.path("samples"), n_categorical=len(code_columns)
    )
    return samples_df.select("car_id", "codes", "numbers", "targets")


@job
def car_stable_split(
    spark: SparkSession, source: str, *, train_size: float = 0.7, seed: int = 0
) -> DataFrame:
    """Split cars into train and test sets, keeping assignments stable as the table grows."""
    cars_df = read_table(spark, source, "used_cars").select("car_id")
    return stable_split(cars_df, ["car_id"], train_size, seed)


@job
def car_epoch_batches(
    spark: SparkSession,
    source: str,
    *,
    epochs: int = 3,
    batch_size: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Assign cars to mini-batches, reshuffling for each epoch."""
    cars_df = read_table(spark, source, "used_cars").select("car_id")
    batches_df = assign_batches(
        cars_df, ["car_id"], batch_size, range(1, epochs + 1), seed
    )
    return batches_df.select("epoch_no", "car_id", "place", "batch_no")


@job
def car_split_gains(spark: SparkSession, source: str) -> DataFrame:
    """Find the threshold of each numeric feature that best separates the seller types."""
    gains_df = split_gains(
        read_table(spark, source, "used_cars"), NUMERIC_COLUMNS, "seller_code"
    )
    return gains_df.withColumnRenamed("n_rows", "n_cars")
