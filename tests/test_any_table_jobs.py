"""CLI tests for jobs that accept tables without a declared schema, using synthetic CSV files."""

import numpy as np
import pandas as pd
import pytest

from fitwright.__main__ import main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    def run_job(command: str, table: pd.DataFrame) -> pd.DataFrame:
        table.to_csv(tmp_path / "my.csv", index=False)
        main(
            [
                *command.split(),
                "--input",
                str(tmp_path / "my.csv"),
                "--output",
                str(tmp_path),
            ]
        )
        return pd.read_parquet(tmp_path / "result")

    return run_job


@pytest.fixture(scope="module")
def people():
    rng = np.random.default_rng(0)
    size = rng.normal(size=300)
    colour = rng.choice(["red", "green", "blue"], 300)
    return pd.DataFrame(
        {
            "Row.Id": np.arange(300),
            "size.cm": np.where(rng.random(300) < 0.03, np.nan, size),
            "Sex": rng.choice(["male", "female"], 300),
            "Member": rng.random(300) < 0.5,
            "Colour": colour,
            "Stays": np.where((size > 0) | (colour == "red"), "Yes", "No"),
        }
    )


def test_screening_matches_pandas(run):
    days = pd.date_range("2021-09-28", "2021-10-06").strftime("%Y-%m-%d")
    prices = pd.DataFrame(
        [
            (f"F{n}", day, 50.0 + n * step)
            for n in range(5)
            for step, day in enumerate(days)
        ],
        columns=["symbol", "day", "close"],
    )
    options = "--key symbol --date day --value close --scale close --k 2"
    result = run(f"screen_table {options} --start 2021-10-01 --end 2021-10-05", prices)
    closes = prices.query("symbol >= 'F3' and '2021-10-01' <= day <= '2021-10-05'")[
        "close"
    ]
    expected = (closes - closes.min()) / (closes.max() - closes.min())
    assert result.sort_values(["symbol", "day"])["close"].tolist() == expected.tolist()


def test_preprocessing_matches_pandas(run, people, tmp_path):
    options = "--method median --recode Sex=male,female --id-columns Row.Id --wide"
    result = run(f"prepare_table {options}", people).sort_values(
        "Row.Id", ignore_index=True
    )
    imputed = people.fillna({"size.cm": people["size.cm"].median()})
    recoded = imputed.assign(Sex=imputed["Sex"].map({"male": 0, "female": 1}))
    expected = pd.get_dummies(recoded, drop_first=True, dtype=int)
    pd.testing.assert_frame_equal(result, expected, check_dtype=False)
    assert (tmp_path / "processed_my.csv/_SUCCESS").exists()
    assert len(pd.read_parquet(tmp_path / "histograms")) == 2 * 30
    assert pd.read_parquet(tmp_path / "projection")["pc1"].mean() == pytest.approx(0)


def test_compares_selected_classifiers_on_numeric_target(run, people, tmp_path):
    numeric_target_df = people.assign(Stays=people["Stays"].map({"No": 7, "Yes": 10}))
    options = "--target Stays --id-columns Row.Id --models tree boosted --n-trees 3"
    result = run(f"compare_table_classifiers {options}", numeric_target_df)
    assert list(result) == ["Row.Id", "Stays", "split", "tree_Stays", "boosted_Stays"]
    assert len(result) == len(people.dropna()) and set(result["tree_Stays"]) == {
        "7",
        "10",
    }
    assert pd.read_parquet(tmp_path / "accuracy")["accuracy"].min() > 0.9


def test_forest_report_keeps_rows_with_missing_values(run, people, tmp_path):
    options = "--target Stays --classes No Yes --id-columns Row.Id --n-trees 20"
    assert len(run(f"report_table_forest {options}", people)) == len(people)
    report = pd.read_parquet(tmp_path / "report").set_index("entry")
    assert report.loc["accuracy", "f1_score"] > 0.9


@pytest.mark.parametrize("feature", ["size.cm", "Colour"])
def test_supports_numeric_only_and_categorical_only_features(run, people, feature):
    options = "--target Stays --classes No Yes --id-columns Row.Id --n-trees 2"
    assert (
        len(run(f"report_table_forest {options}", people[["Row.Id", feature, "Stays"]]))
        == 300
    )
    prepared = run(
        "prepare_table --method mean --id-columns Row.Id", people[["Row.Id", feature]]
    )
    assert prepared.shape == (300, 2)
