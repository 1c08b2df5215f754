"""Tests for the reports and the pipeline, run against sample tables and empty tables."""

from hashlib import sha256
from zlib import crc32

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fitwright.llm import queries
from fitwright.llm.__main__ import main
from fitwright.plans import sql_definition
from fitwright.session import run_concurrently
from tests.llm import brute_force
from tests.support import assert_same_table, run_sql, read_stored_rows

REPORTS = [corpus_pipeline.run, *queries.REPORTS]


def run_all(spark, input_dir: str) -> dict:
    jobs = [
        lambda report=report: report(spark, input_dir).toArrow() for report in REPORTS
    ]
    return dict(zip(REPORTS, run_concurrently(spark, jobs), strict=True))


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_all(spark, tables)


@pytest.fixture(scope="module")
def docs(tables):
    return [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tables, "documents")
    ]


def index_by_doc_id(table, *columns) -> dict:
    return {
        row["doc_id"]: tuple(row[name] for name in columns) for row in table.to_pylist()
    }


def join_labels(table, tables: str) -> pd.DataFrame:
    return table.to_pandas().merge(pd.read_parquet(f"{tables}/labels.parquet"))


@pytest.mark.parametrize(
    "report", [queries.exact_duplicate_groups, queries.repeated_word_removal]
)
def test_report_matches_sql_definition(results, tables, report):
    assert_same_table(results[report], run_sql(sql_definition(report), tables))


def test_cli_writes_report(results, tables, tmp_path):
    main(
        ["exact_duplicate_groups", "--input", tables, "--output", str(tmp_path / "out")]
    )
    assert_same_table(
        pq.read_table(tmp_path / "out"), results[queries.exact_duplicate_groups]
    )


def test_repeated_byte_removal_matches_brute_force(results, docs):
    assert index_by_doc_id(
        results[queries.repeated_byte_removal], "kept_sha256", "n_spans", "n_removed"
    ) == {
        doc_id: (
            sha256(kept_bytes).hexdigest(),
            len(spans),
            sum(end - start for start, end in spans),
        )
        for doc_id, (kept_bytes, spans) in brute_force.without_repeated_bytes(
            docs, 50
        ).items()
    }


def test_near_duplicate_components_match_brute_force(results, docs):
    actual = index_by_doc_id(results[queries.near_duplicate_components], "component_id")
    assert actual == {
        doc_id: (component_id,)
        for doc_id, component_id in brute_force.components(docs, 4).items()
    }


def test_language_model_beats_baseline_on_held_out_documents(results, docs):
    table = results[queries.language_model_scores]
    train_docs = [doc for doc in docs if crc32(str(doc[0]).encode()) % 7 != 2]
    expected = brute_force.score_with_add_one_smoothing(train_docs, docs)
    for doc_id, actual in index_by_doc_id(
        table, "n_tokens", "n_known", "base_score"
    ).items():
        assert actual == pytest.approx(expected[doc_id])
    totals_pdf = table.to_pandas().groupby("held_out").sum()
    assert set(table["train_tokens"].to_pylist()) == {totals_pdf.loc[False, "n_tokens"]}
    assert totals_pdf.loc[True, "score"] > totals_pdf.loc[True, "base_score"]


def test_flags_exactly_the_documents_containing_benchmark_items(results, tables, docs):
    items = [row["text"].lower() for row in read_stored_rows(tables, "benchmark")]
    expected = {
        doc_id: (any(item in text.lower() for item in items),) for doc_id, text in docs
    }
    assert (
        index_by_doc_id(results[queries.benchmark_contamination], "contaminated")
        == expected
    )


def test_quality_predictions_agree_with_unseen_labels(results, tables):
    labeled_pdf = join_labels(results[queries.quality_scores], tables)
    assert labeled_pdf.query("quality == 1")["kept"].mean() >= 0.99
    assert labeled_pdf.query("quality == 0")["kept"].mean() <= 0.1


def test_toxicity_f1_meets_threshold_on_held_out_documents(results, tables):
    held_out_pdf = join_labels(results[queries.toxicity_scores], tables).query(
        "held_out"
    )
    n_true_positives = (held_out_pdf["toxic"] & held_out_pdf["predicted"]).sum()
    assert (
        2
        * n_true_positives
        / (held_out_pdf["toxic"].sum() + held_out_pdf["predicted"].sum())
        >= 0.7
    )


def test_page_extraction_removes_markup_and_footers(results, tables):
    pages_pdf = results[queries.page_main_texts].to_pandas()
    assert len(pages_pdf) == len(read_stored_rows(tables, "pages"))
    assert (pages_pdf["text"].str.len() == pages_pdf["n_chars"]).all() and pages_pdf[
        "n_chars"
    ].min() > 0
    assert not pages_pdf["text"].str.contains("</|©|track[(]").any()


def test_source_mix_allocates_full_word_budget(results):
    by_source = results[queries.source_mix].to_pandas().groupby("source")
    targets = by_source["target"].max()
    assert targets.sum() == pytest.approx(by_source["size"].sum().sum())
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert by_source["taken"].sum().tolist() == pytest.approx(
        targets.tolist(), rel=0.05
    )


def test_pipeline_keeps_most_documents_and_removes_near_duplicates(results, docs):
    output_texts = {
        doc_id: text
        for doc_id, (text,) in index_by_doc_id(
            results[corpus_pipeline.run], "text"
        ).items()
    }
    assert (
        len(docs) / 2
        < len(output_texts)
        == len(set(brute_force.components(output_texts.items(), 5).values()))
    )


def test_empty_tables_produce_empty_results(spark, results, tables, tmp_path):
    for name in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    for report, table in run_all(spark, str(tmp_path)).items():
        assert (table.num_rows, table.column_names) == (0, results[report].column_names)
