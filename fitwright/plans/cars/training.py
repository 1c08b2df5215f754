"""Car network training. Rows with missing values or unknown codes are quarantined in `set_aside`."""

from collections import deque
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import all_of
from fitwright.networks.checkpoints import Checkpoints
from fitwright.networks.scoring import classify
from fitwright.networks.table_network import TableNetwork
from fitwright.networks.training import Schedule, Trainer
from fitwright.operators.metrics import (
    confusion_counts,
    confusion_matrix,
    macro_f1,
    add_class_names,
)
from fitwright.operators.selection import is_complete
from fitwright.operators.splitting import (
    TRAIN,
    in_split,
    stratified_split,
    train_test_split,
)
from fitwright.plans.cars.samples import (
    CATEGORICAL_COLUMNS,
    CLASSIFIER_CATEGORICAL_COLUMNS,
    CONDITION_COLUMNS,
    PREDICTION_ALIASES,
    NUMERIC_COLUMNS,
    TARGET_COLUMNS,
)
from fitwright.plans.cars.scoring import CLASSIFIER, REGRESSOR
from fitwright.sources.tables import code_list_sizes, read_code_list, read_table
from fitwright.sources.weights import build_weights_table
from fitwright.sources.workspace import ResultFolder

TRAIN_SIZE = 0.7


@job
def car_price_regressor_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    epochs: int = 999,
    batch_size: int = 16,
    learning_rate: float = 0.001,
    max_steps: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Train a network to predict a car's owner count and price, then score all valid records.

    Writes the loss `history` and the `weights` with their scaling statistics.
    """
    results = ResultFolder.open(spark, output, "car_price_regressor_training")
    model, examples_df = _prepare_regression(spark, source, results, seed)
    schedule = Schedule(
        epochs, batch_size, learning_rate, max_steps=max_steps, seed=seed
    )
    trainer = Trainer(model.network, examples_df, ["car_id"], schedule)
    fit_result = trainer.fit()

    results.write(
        "history", fit_result.history_table(spark).drop("accuracy", "confusion")
    )
    results.write(
        "weights",
        build_weights_table(spark, REGRESSOR, model.with_scaling(fit_result.weights)),
    )
    predictions_df = model.estimate(
        trainer.examples, fit_result.weights, ["car_id", *TARGET_COLUMNS, "split"]
    )
    return predictions_df.withColumnsRenamed(PREDICTION_ALIASES)


@job
def car_seller_classifier_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    epochs: int = 999,
    batch_size: int = 16,
    learning_rate: float = 0.001,
    max_steps: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Train a network to predict a car's seller type, then score all valid records.

    Writes the `history` of loss, accuracy and macro F1, the final `confusion_matrices`, and the
    `weights` with their scaling statistics.
    """
    results = ResultFolder.open(spark, output, "car_seller_classifier_training")
    cars_df, cardinalities = _load_valid_cars(spark, source, results)
    split_df = stratified_split(cars_df, ["car_id"], "seller_code", TRAIN_SIZE, seed)
    feature_cardinalities = {
        name: cardinalities[name] for name in CLASSIFIER_CATEGORICAL_COLUMNS
    }
    n_classes = cardinalities["seller"]
    train_df = split_df.filter(in_split(TRAIN))
    model = TableNetwork.classifier(
        train_df, NUMERIC_COLUMNS, feature_cardinalities, "seller_code", n_classes
    )
    schedule = Schedule(epochs, batch_size, learning_rate, "sgd", max_steps, seed=seed)
    trainer = Trainer(model.network, model.examples(split_df), ["car_id"], schedule)
    fit_result = trainer.fit()

    results.write("history", _with_macro_f1(fit_result.history_table(spark), n_classes))
    results.write(
        "weights",
        build_weights_table(spark, CLASSIFIER, model.with_scaling(fit_result.weights)),
    )
    passthrough_columns = ["car_id", "seller_code", "split"]
    predictions_df = classify(
        trainer.examples,
        model.network,
        fit_result.weights,
        passthrough_columns,
        labelled=True,
    )
    saved_df = results.write("predictions", predictions_df)
    counts_df = confusion_counts(
        saved_df, "seller_code", "predicted_code", by=["split"]
    )
    matrices_df = confusion_matrix(counts_df, n_classes, by=["split"])
    seller_lookup = read_code_list(spark, source, "seller")
    decoded_df = add_class_names(
        matrices_df, "true_class", "predicted_class", seller_lookup
    )
    results.write("confusion_matrices", decoded_df)
    return saved_df


@job
def car_training_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_name: str = "rehearsal",
    epochs: int = 4,
    stop_after: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Test checkpoint recovery by comparing an uninterrupted run with a stopped and resumed one.

    The resumed run restores its network, scaling, schedule and split from `checkpoints/<run name>`
    alone. Checkpoints from a different seed or dataset are rejected, so those need a new run name.
    Returns both loss histories side by side. They match if checkpoints capture the full state.
    """
    results = ResultFolder.open(spark, output, "car_training_resume")
    model, examples_df = _prepare_regression(spark, source, results, seed)
    schedule = Schedule(
        epochs, batch_size=16, learning_rate=0.001, remeasure=True, seed=seed
    )
    trainer = Trainer(model.network, examples_df, ["car_id"], schedule)
    baseline_df = trainer.fit().history_table(spark)

    checkpoints = Checkpoints(results.subfolder("checkpoints"), run_name)
    deque(
        islice(checkpoints.resume(trainer, model.with_scaling({})), stop_after),
        maxlen=0,
    )
    resumed_df = resume_car_training(spark, source, results.root, run_name=run_name)

    join_keys = ["epoch_no", "stage"]
    aliases = {"n_samples": "n_cars", "loss": "straight_loss"}
    baseline_loss_df = baseline_df.select(*join_keys, *aliases).withColumnsRenamed(
        aliases
    )
    return baseline_loss_df.join(
        resumed_df.select(*join_keys, F.col("loss").alias("resumed_loss")),
        join_keys,
        "full",
    )


@job
def resume_car_training(
    spark: SparkSession, source: str, output: str, *, run_name: str
) -> DataFrame:
    """Resume regressor training from `checkpoints/<run name>` in `output` and run to completion.

    Returns the full loss history, starting from the first epoch.
    """
    results = ResultFolder.open(spark, output, "resume_car_training")
    checkpoints = Checkpoints(results.subfolder("checkpoints"), run_name)
    schedule, tensors = checkpoints.newest()
    model = TableNetwork.stored(
        tensors, CONDITION_COLUMNS, CATEGORICAL_COLUMNS, TARGET_COLUMNS
    )
    cars_df, _ = _load_valid_cars(spark, source, results)
    split_df = train_test_split(
        cars_df, ["car_id"], train_size=TRAIN_SIZE, seed=schedule.seed
    )
    trainer = Trainer(model.network, model.examples(split_df), ["car_id"], schedule)
    deque(checkpoints.resume(trainer, model.with_scaling({})), maxlen=0)
    return checkpoints.of_epoch(checkpoints.complete_epochs()[-1]).read("history")


def _load_valid_cars(
    spark: SparkSession, source: str, results: ResultFolder
) -> tuple[DataFrame, dict[str, int]]:
    """Return complete rows with known codes, and each categorical column's cardinality.

    Rejected rows are written to `set_aside` with a `reason`.
    """
    cars_df = read_table(spark, source, "used_cars")
    cardinalities = code_list_sizes(spark, source, CATEGORICAL_COLUMNS)
    has_valid_codes = all_of(
        F.col(f"{name}_code").between(0, size - 1)
        for name, size in cardinalities.items()
    )
    reason = F.when(~is_complete(cars_df), "incomplete").when(
        ~has_valid_codes, "unlisted_code"
    )
    results.write(
        "set_aside", cars_df.withColumn("reason", reason).filter(reason.isNotNull())
    )
    return cars_df.filter(is_complete(cars_df) & has_valid_codes), cardinalities


def _prepare_regression(
    spark: SparkSession, source: str, results: ResultFolder, seed: int
) -> tuple[TableNetwork, DataFrame]:
    cars_df, cardinalities = _load_valid_cars(spark, source, results)
    split_df = train_test_split(cars_df, ["car_id"], train_size=TRAIN_SIZE, seed=seed)
    model = TableNetwork.regressor(
        split_df.filter(in_split(TRAIN)),
        CONDITION_COLUMNS,
        cardinalities,
        TARGET_COLUMNS,
    )
    return model, model.examples(split_df)


def _with_macro_f1(history_df: DataFrame, n_classes: int) -> DataFrame:
    join_keys = ["epoch_no", "stage"]
    cells_df = history_df.select(
        *join_keys, F.posexplode("confusion").alias("cell", "n_samples")
    )
    counts_df = cells_df.withColumns(
        {
            "true_class": F.floor(F.col("cell") / n_classes).cast("int"),
            "predicted_class": F.col("cell") % n_classes,
        }
    )
    return history_df.join(
        macro_f1(counts_df, by=join_keys).drop("n_classes"), join_keys, "left"
    )
