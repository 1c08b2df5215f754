"""Batch scoring with saved car networks. `weights` can point to a table saved by a training job."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.catalog import job
from fitwright.networks.table_network import TableNetwork, load_scaler
from fitwright.operators.embeddings import embed_categories
from fitwright.operators.lookups import with_name
from fitwright.operators.selection import drop_missing
from fitwright.plans.cars.samples import (
    CATEGORICAL_COLUMNS,
    CLASSIFIER_CATEGORICAL_COLUMNS,
    CONDITION_COLUMNS,
    PREDICTION_ALIASES,
    NUMERIC_COLUMNS,
    TARGET_COLUMNS,
)
from fitwright.sources.tables import read_code_list, read_repartitioned, read_table
from fitwright.sources.weights import load_weights, read_weights, build_embedding_table
from fitwright.sources.workspace import ResultFolder

REGRESSOR = "car_regressor"
CLASSIFIER = "car_classifier"


@job
def car_category_embeddings(
    spark: SparkSession, source: str, *, weights: str | None = None
) -> DataFrame:
    """Build each car's regressor input: scaled numeric features, then categorical embeddings."""
    weights_df = read_weights(spark, source, weights)
    scaler_stats = load_weights(weights_df, REGRESSOR, ["input.mean", "input.std"])
    scaler = load_scaler(scaler_stats, "input", CONDITION_COLUMNS)
    embeddings = {
        f"{c}_code": build_embedding_table(weights_df, REGRESSOR, f"embed.{c}")
        for c in CATEGORICAL_COLUMNS
    }
    cars_df = drop_missing(read_table(spark, source, "used_cars"), CONDITION_COLUMNS)
    scaled_features = [scaler.column(name) for name in CONDITION_COLUMNS]
    return embed_categories(cars_df, scaled_features, embeddings).select(
        "car_id", "features"
    )


@job
def car_price_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    weights: str | None = None,
) -> DataFrame:
    """Predict each car's owner count and price, returning null if a feature is missing.

    Writes `predictions`.
    """
    tensors = load_weights(read_weights(spark, source, weights), REGRESSOR)
    model = TableNetwork.stored(
        tensors, CONDITION_COLUMNS, CATEGORICAL_COLUMNS, TARGET_COLUMNS
    )
    predictions_df = model.estimate(
        read_repartitioned(spark, source, "used_cars"), tensors, ["car_id"]
    )
    results = ResultFolder.open(spark, output, "car_price_scoring")
    return results.write(
        "predictions", predictions_df.withColumnsRenamed(PREDICTION_ALIASES)
    )


@job
def car_seller_scoring(
    spark: SparkSession, source: str, *, weights: str | None = None
) -> DataFrame:
    """Predict each car's seller type, returning null if a feature is missing."""
    tensors = load_weights(read_weights(spark, source, weights), CLASSIFIER)
    model = TableNetwork.stored(
        tensors, NUMERIC_COLUMNS, CLASSIFIER_CATEGORICAL_COLUMNS
    )
    predictions_df = model.classify(
        read_repartitioned(spark, source, "used_cars"), tensors, ["car_id"]
    )
    seller_lookup = read_code_list(spark, source, "seller")
    decoded_df = with_name(
        predictions_df, seller_lookup, "predicted_code", "predicted_name"
    )
    return decoded_df.select(
        "car_id", "predicted_code", "predicted_name", "probability"
    )
