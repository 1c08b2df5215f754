"""Price prediction for car listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.networks.price_model import PriceModel
from fitwright.networks.training import Schedule
from fitwright.operators.ordering import latest_per_key
from fitwright.operators.splitting import TRAIN, in_split, train_test_split
from fitwright.plans.listings.ingestion import (
    LISTING_RECENCY,
    get_accepted_lines,
    parse_listings,
    get_rejected_lines,
)
from fitwright.sources.tables import read_repartitioned
from fitwright.sources.workspace import ResultFolder, materialize

UNPRICED = "unpriced"


@job
def listing_price_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    epochs: int = 999,
    batch_size: int = 64,
    learning_rate: float = 0.003,
    max_steps: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Train an embedding network on 70% of the priced listings and predict every listing's price.

    Writes the `model`, the loss `history`, and the `unpriced` listings with their predictions as
    CSV. Rejected lines go to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "listing_price_prediction")
    listings = _get_latest_listings(_load_valid_lines(spark, source, results))
    has_price = F.col("price_eur").isNotNull()
    priced_df = train_test_split(
        listings.filter(has_price), ["sample_id"], train_size=0.7, seed=seed
    )
    schedule = Schedule(
        epochs, batch_size, learning_rate, max_steps=max_steps, seed=seed
    )
    model = _fit_and_save(priced_df, schedule, results)

    split_df = priced_df.unionByName(
        listings.filter(~has_price).withColumn("split", F.lit(UNPRICED))
    )
    predictions = materialize(model.estimate(split_df).drop("n_unseen"))
    results.write_csv(
        "unpriced", predictions.filter(in_split(UNPRICED)).drop("split", "price_eur")
    )
    return predictions.select("sample_id", "price_eur", "split", "predicted_price")


@job
def listing_saved_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    epochs: int = 999,
    batch_size: int = 64,
    learning_rate: float = 0.003,
    seed: int = 0,
) -> DataFrame:
    """Train on all priced listings, save the `model`, then reload it to score every valid line.

    Writes `estimates` and the loss `history`. Rejected lines go to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "listing_saved_model_scoring")
    lines = _load_valid_lines(spark, source, results)
    priced_df = _get_latest_listings(lines).filter(F.col("price_eur").isNotNull())
    schedule = Schedule(epochs, batch_size, learning_rate, seed=seed)
    _fit_and_save(priced_df.withColumn("split", F.lit(TRAIN)), schedule, results)
    return _write_price_estimates(results.subfolder("model"), lines, results)


@job
def score_listings(
    spark: SparkSession, source: str, output: str | None = None, *, model: str
) -> DataFrame:
    """Score every valid line with a previously trained model loaded from the `model` path.

    Writes predictions to `estimates` and rejected lines to `quarantine`.
    """
    results = ResultFolder.open(spark, output, "score_listings")
    lines = _load_valid_lines(spark, source, results)
    return _write_price_estimates(ResultFolder(spark, model), lines, results)


def _load_valid_lines(
    spark: SparkSession, source: str, results: ResultFolder
) -> DataFrame:
    parsed_df = parse_listings(read_repartitioned(spark, source, "listing_lines"))
    results.write("quarantine", get_rejected_lines(parsed_df))
    return get_accepted_lines(parsed_df)


def _get_latest_listings(lines: DataFrame) -> DataFrame:
    lines_with_id = lines.filter(F.col("sample_id").isNotNull())
    latest_df = latest_per_key(lines_with_id, ["sample_id"], LISTING_RECENCY)
    return materialize(latest_df.drop(*LISTING_RECENCY))


def _fit_and_save(
    priced_df: DataFrame, schedule: Schedule, results: ResultFolder
) -> PriceModel:
    model, fit_result = PriceModel.fit(priced_df, "sample_id", "price_eur", schedule)
    results.write(
        "history", fit_result.history_table(results.spark).drop("accuracy", "confusion")
    )
    model.save(results.subfolder("model"))
    return model


def _write_price_estimates(
    model_folder: ResultFolder, lines: DataFrame, results: ResultFolder
) -> DataFrame:
    predictions = PriceModel.load(model_folder).estimate(lines)
    columns = ["line_id", "sample_id", "price_eur", "n_unseen", "predicted_price"]
    return results.write("estimates", predictions.select(*columns))
