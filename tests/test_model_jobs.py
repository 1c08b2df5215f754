"""Test the classical modelling jobs with their default settings, evaluated on held-out rows."""

from math import ceil
from pathlib import Path

import pandas as pd
import pytest

from fitwright.plans.any_table.analyses import classify_table
from fitwright.plans.flowers import species
from fitwright.plans.market import decisions
from fitwright.plans.subscribers import churn
from tests import brute_force
from tests.support import (
    collect_sorted_rows,
    started_jobs,
    read_stored_rows,
    write_as_csv,
)

WEATHER_FEATURES = ["outlook", "temperature", "humidity", "wind"]


@pytest.fixture(scope="module")
def finished(spark, tables, tmp_path_factory):
    jobs = [
        comparison_from_csv,
        best_of_small_ensembles,
        species.flower_entropy_tree,
        species.flower_entropy_forest,
        species.flower_boosted_trees,
        churn_report_from_csv,
        churn.churn_saved_model_scoring,
    ]
    with started_jobs(spark, tables, jobs, tmp_path_factory) as wait_for_job:
        yield wait_for_job


def comparison_from_csv(spark, tables, output):
    source = write_as_csv(tables, "market_days", Path(output), encoding="utf-8-sig")
    return decisions.market_classifier_comparison(spark, source, output)


def best_of_small_ensembles(spark, tables, output):
    return decisions.market_best_model_scoring(spark, tables, output, n_trees=10)


def churn_report_from_csv(spark, tables, output):
    source = write_as_csv(tables, "subscribers", Path(output))
    return churn.churn_forest_report(spark, source, output)


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_exported_tree_matches_reference_implementation(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    days = [
        day
        for day in read_stored_rows(tables_dir, "market_days")
        if None not in day.values()
    ]
    levels = {name: sorted({day[name] for day in days}) for name in WEATHER_FEATURES}
    samples = [
        (tuple(levels[n].index(day[n]) for n in WEATHER_FEATURES), day["decision"])
        for day in days
    ]
    nodes_df = decisions.market_tree_export(spark, tables_dir)
    assert collect_sorted_rows(
        nodes_df, "node_path", "feature", "threshold", "n_days"
    ) == [
        (
            path,
            None if feature_index is None else WEATHER_FEATURES[feature_index],
            threshold,
            n_samples,
        )
        for path, feature_index, threshold, n_samples in brute_force.tree_nodes(samples)
    ]
    labels = [label for _, label in samples]
    root = nodes_df.where("node_path = 'T'").first()
    assert root.entropy == pytest.approx(brute_force.entropy(labels))
    assert (
        root.n_majority
        == labels.count(root.majority)
        == max(map(labels.count, set(labels)))
    )


def test_compares_four_classifiers_on_csv_input(spark, finished):
    result_df, output = finished(comparison_from_csv)
    source = str(output / "market_days.csv")
    days_pdf = result_df.toPandas()
    test_pdf = days_pdf.query("split == 'test'")
    saved_accuracy = pd.read_parquet(output / "accuracy").set_index("model_name")[
        "accuracy"
    ]
    assert len(test_pdf) == ceil(0.4 * len(days_pdf))
    for name, min_accuracy in {
        "tree": 0.85,
        "forest": 0.85,
        "boosted": 0.85,
        "svm": 0.75,
    }.items():
        assert (
            saved_accuracy[name]
            == (test_pdf[f"{name}_decision"] == test_pdf["decision"]).mean()
            >= min_accuracy
        )
    assert set(pd.read_parquet(output / "tree_nodes")["majority"]) == {"No", "Yes"}

    rescored_pdf = classify_table(
        spark, source, model=str(output / "best_model")
    ).toPandas()
    best_model = (
        pd.read_parquet(output / "accuracy").query("is_best")["model_name"].item()
    )
    joined_pdf = days_pdf.merge(rescored_pdf, on="day_id")
    assert saved_accuracy[best_model] == saved_accuracy.max() and joined_pdf[
        "predicted"
    ].equals(joined_pdf[f"{best_model}_decision"])


def test_saved_classifiers_score_all_rows_and_best_model_is_flagged(tables, finished):
    result_df, output = finished(best_of_small_ensembles)
    predictions_pdf = result_df.toPandas()
    days_pdf = pd.read_parquet(f"{tables}/market_days.parquet")
    incomplete_ids = set(days_pdf["day_id"][days_pdf.isna().any(axis=1)])
    assert (
        len(predictions_pdf) == 4 * len(days_pdf)
        and predictions_pdf["predicted_decision"].notna().all()
    )
    assert set(predictions_pdf.query("split == 'new'")["day_id"]) == incomplete_ids

    test_pdf = predictions_pdf.query("split == 'test'")
    accuracies = (
        (test_pdf["predicted_decision"] == test_pdf["decision"])
        .groupby(test_pdf["model_name"])
        .mean()
    )
    accuracies = accuracies[["tree", "forest", "boosted", "svm"]]
    assert (accuracies >= [0.85, 0.85, 0.85, 0.75]).all()
    assert set(predictions_pdf.query("is_best")["model_name"]) == {accuracies.idxmax()}
    saved_pdf = pd.read_parquet(output / "new_predictions")
    assert set(saved_pdf["day_id"]) == incomplete_ids and set(
        saved_pdf["model_name"]
    ) == {accuracies.idxmax()}


@pytest.mark.parametrize(
    "job",
    [
        species.flower_entropy_tree,
        species.flower_entropy_forest,
        species.flower_boosted_trees,
    ],
)
def test_flower_classifiers_meet_accuracy_thresholds(job, finished):
    result_df, output = finished(job)
    flowers_pdf = result_df.toPandas()
    flowers_pdf["correct"] = (
        flowers_pdf["species_code"] == flowers_pdf["predicted_code"]
    )
    train_pdf = flowers_pdf.query("split == 'train'")
    test_pdf = flowers_pdf.query("split == 'test'")
    assert len(test_pdf) == ceil(0.4 * len(flowers_pdf))
    saved_accuracy = pd.read_parquet(output / "accuracy")["accuracy"].item()
    assert saved_accuracy == test_pdf["correct"].mean() >= 0.9
    assert test_pdf.groupby("species_code")["correct"].mean().min() >= 0.8
    assert train_pdf["correct"].mean() >= 0.95


def test_churn_report_matches_predictions(tables, finished):
    result_df, output = finished(churn_report_from_csv)
    customers_pdf = result_df.toPandas()
    test_pdf = customers_pdf.query("split == 'test'")
    report = pd.read_parquet(output / "report").set_index("entry")["f1_score"]
    matrix_pdf = pd.read_parquet(output / "confusion_matrix")
    cells_pdf = matrix_pdf.set_index(["true_name", "predicted_name"])
    n_true_positives = (test_pdf["churned"] & test_pdf["predicted"]).sum()

    assert len(test_pdf) == ceil(0.2 * len(customers_pdf))
    assert (
        report["accuracy"]
        == (test_pdf["churned"] == test_pdf["predicted"]).mean()
        >= 0.78
    )
    assert (
        report["1"]
        == 2
        * n_true_positives
        / (test_pdf["churned"].sum() + test_pdf["predicted"].sum())
        >= 0.68
    )
    assert cells_pdf.loc[("Churn", "Churn"), "n_samples"] == n_true_positives
    all_customer_ids = {
        row["customer_id"] for row in read_stored_rows(tables, "subscribers")
    }
    assert len(customers_pdf) + len(pd.read_parquet(output / "unlabelled")) == len(
        all_customer_ids
    )


def test_saved_churn_model_scores_new_input(spark, tables, finished):
    scores_df, output = finished(churn.churn_saved_model_scoring)
    churn_by_contract = dict(
        scores_df.groupBy("contract").avg("churn_probability").collect()
    )
    assert churn_by_contract["Monthly"] - churn_by_contract["24 months"] >= 0.25

    model_path = str(output / "model")
    assert set(collect_sorted_rows(scores_df)) < set(
        collect_sorted_rows(churn.score_subscribers(spark, tables, model=model_path))
    )
    missing_column_path = str(output / "lacking.parquet")
    spark.read.parquet(f"{tables}/subscribers.parquet").drop("tenure").write.parquet(
        missing_column_path
    )
    with pytest.raises(ValueError, match="lacks the columns tenure"):
        churn.score_subscribers(spark, missing_column_path, model=model_path)
