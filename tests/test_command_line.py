from pathlib import Path

import pandas as pd
import pytest

from fitwright.__main__ import build_parser, main
from fitwright.catalog import all_jobs
from tests.support import write_as_csv


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert len(all_jobs()) > 80 and all(name in help_text for name in all_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_parser_exits_on_missing_required_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args("prepare_passengers --input a --output b".split())


def test_job_reads_csv_and_writes_to_output_directory(spark, tiny_tables, tmp_path):
    csv_path = write_as_csv(tiny_tables, "fund_prices", tmp_path)
    options = "--start 2021-07-01 --end 2021-07-30 --n-funds 2".split()
    main(
        [
            "fund_volatility_screen",
            "--input",
            csv_path,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    result = pd.read_parquet(tmp_path / "result")
    assert result["fund_symbol"].nunique() == 2
    assert {day.month for day in result["price_date"]} == {7}
    assert (tmp_path / "fund_prices.csv").exists()
