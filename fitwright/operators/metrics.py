"""Evaluation metrics for predictions, computed overall or grouped by the `by` columns.

Every metric starts with a partial aggregate, so only counts and sums are shuffled, and a group
may be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitwright.functions.losses import (
    huber_loss,
    probability_loss,
    score_loss,
    squared_loss,
)
from fitwright.functions.values import ColumnOrName, as_column, ratio
from fitwright.operators.lookups import lookup, with_name


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_samples, n_correct and accuracy (n_correct / n_samples)."""
    n_samples = F.count("*")
    n_correct = F.count_if(as_column(label) == as_column(prediction))
    return df.groupBy(*by).agg(
        n_samples.alias("n_samples"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_samples).alias("accuracy"),
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the sparse confusion matrix as true_class, predicted_class and n_samples.

    This is the input to `confusion_matrix`, `classification_report` and `macro_f1`.
    """
    cell = [
        as_column(label).alias("true_class"),
        as_column(prediction).alias("predicted_class"),
    ]
    return df.groupBy(*by, *cell).agg(F.count("*").alias("n_samples"))


def confusion_matrix(
    counts: DataFrame, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the dense confusion matrix for classes 0 to `n_classes` - 1, with percent_of_total.

    Percentages are rounded to integers using half-even rounding.
    """
    cell = F.struct(
        F.col("true_class").cast("int"), F.col("predicted_class").cast("int")
    )
    matrices = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(cell, "n_samples"))).alias("cells"),
        F.sum("n_samples").alias("total"),
    )
    all_classes = F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
    n_samples = F.nvl(F.try_element_at("cells", cell), F.lit(0))
    return (
        matrices.withColumn("true_class", all_classes)
        .withColumn("predicted_class", all_classes)
        .select(
            *by,
            "true_class",
            "predicted_class",
            n_samples.alias("n_samples"),
            F.bround(ratio(100 * n_samples, "total"))
            .cast("int")
            .alias("percent_of_total"),
        )
    )


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per true or predicted class. 0 / 0 yields 0."""
    n = F.col("n_samples")
    zero = F.lit(0).cast("bigint")
    correct = F.when(F.col("true_class") == F.col("predicted_class"), n).otherwise(zero)

    def pack(
        label: str, support: Column, n_predicted: Column, n_correct: Column
    ) -> Column:
        return F.struct(
            F.col(label).alias("label"),
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
        )

    partials = F.array(
        pack("true_class", n, zero, correct), pack("predicted_class", zero, n, zero)
    )
    totals = [
        F.sum(name).alias(name) for name in ("support", "n_predicted", "n_correct")
    ]
    return (
        counts.select(*by, F.inline(partials))
        .groupBy(*by, "label")
        .agg(*totals)
        .withColumns(
            {
                "precision_score": ratio("n_correct", "n_predicted"),
                "recall_score": ratio("n_correct", "support"),
                "f1_score": ratio(
                    2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
                ),
            }
        )
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one `entry` per class, plus 'accuracy', 'macro avg' and 'weighted avg' summaries."""
    scores = ("precision_score", "recall_score", "f1_score")
    support = F.col("support")
    total = F.sum("support")

    def build_row(name: Column, score_fn, n_samples: Column) -> Column:
        values = [score_fn(F.col(score)).alias(score) for score in scores]
        return F.struct(name.alias("entry"), *values, n_samples.alias("support"))

    classes = F.collect_list(
        build_row(F.col("label").cast("string"), lambda score: score, support)
    )
    summaries = F.array(
        build_row(F.lit("accuracy"), lambda _: ratio(F.sum("n_correct"), total), total),
        build_row(F.lit("macro avg"), F.avg, total),
        build_row(
            F.lit("weighted avg"),
            lambda score: ratio(F.sum(score * support), total),
            total,
        ),
    )
    entries = F.when(total > 0, F.concat(classes, summaries)).alias("entries")
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(entries)
        .select(*by, F.inline("entries"))
    )


def macro_f1(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean F1 over the `n_classes` classes with at least one true positive.

    Because the other classes are skipped, this can exceed the report's 'macro avg'.
    """
    nonzero_f1 = F.when(F.col("n_correct") > 0, F.col("f1_score"))
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(
            F.count(nonzero_f1).cast("int").alias("n_classes"),
            F.avg(nonzero_f1).alias("macro_f1"),
        )
    )


def regression_losses(
    df: DataFrame,
    outputs: ColumnOrName,
    targets: ColumnOrName,
    width: int,
    by: Sequence[str] = (),
    delta: float = 1.0,
) -> DataFrame:
    """Compute n_samples, mse and huber, averaging losses over rows and their `width` outputs."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_samples"),
        F.avg(squared_loss(outputs, targets, width)).alias("mse"),
        F.avg(huber_loss(outputs, targets, width, delta)).alias("huber"),
    )


def cross_entropy(
    df: DataFrame, label: str, logits: str, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_samples and the unweighted mean cross_entropy from logits."""
    loss = score_loss(logits, n_classes, label)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_samples"), F.avg(loss).alias("cross_entropy")
    )


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Compute n_rows and class_weight (N / n_rows) per class, excluding rows with a null label."""
    counts = (
        df.filter(as_column(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "class_weight", counts.agg(F.sum("n_rows")).scalar() / F.col("n_rows")
    )


def class_weighted_loss(
    df: DataFrame,
    label: str,
    prediction: str,
    probability: ColumnOrName,
    n_classes: int,
    weigh_within: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cross-entropy weighted by inverse class frequency, with n_samples and n_correct.

    Class frequencies are computed per `weigh_within` group, such as a run or a model, and results
    are reported for each of its `by` groups. The mean is over all cells of the one-hot label
    matrix, so `weighted_loss` is also divided by `n_classes`. Weights are applied to per-class
    sums to avoid a second pass over the rows.
    """
    group_keys = [*weigh_within, *by]
    class_totals = df.groupBy(*group_keys, label).agg(
        F.count("*").alias("n"),
        F.count_if(as_column(label) == as_column(prediction)).alias("n_correct"),
        F.sum(probability_loss(probability)).alias("loss"),
    )
    n_total = F.sum("n").over(Window.partitionBy(*weigh_within))
    n_in_class = F.sum("n").over(Window.partitionBy(*weigh_within, label))
    return (
        class_totals.withColumn("weighted", F.col("loss") * n_total / n_in_class)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_samples"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("weighted") / (F.sum("n") * n_classes)).alias("weighted_loss"),
        )
    )


def token_weights(vocabulary: DataFrame, count_column: str) -> DataFrame:
    """Add each token's loss_weight, 1 minus its relative frequency. Treat null counts as 0."""
    total = vocabulary.agg(F.sum(as_column(count_column).cast("double"))).scalar()
    return vocabulary.withColumn("loss_weight", 1 - ratio(count_column, total))


def token_loss(
    predictions: DataFrame, weights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_targets, token-weighted cross-entropy and accuracy for next-token predictions.

    `predictions` has target_code, target_probability and predicted_code for every non-padding
    token, and `weights` has code and loss_weight.
    """
    target_weights = weights.select(F.col("code").alias("target_code"), "loss_weight")
    loss = F.col("loss_weight") * probability_loss("target_probability")
    is_correct = F.col("predicted_code") == F.col("target_code")
    return (
        lookup(predictions, target_weights, "target_code")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_targets"),
            F.avg(loss).alias("weighted_loss"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def add_class_names(
    df: DataFrame, label: str, prediction: str, names: DataFrame
) -> DataFrame:
    """Add real_name, predicted_name and is_correct columns for displaying predictions."""
    named = with_name(
        with_name(df, names, label, "real_name"), names, prediction, "predicted_name"
    )
    return named.withColumn("is_correct", as_column(label) == as_column(prediction))
