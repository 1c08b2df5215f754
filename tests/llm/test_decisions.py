import pytest

from fitwright.llm.decisions import drop_documents, deduplicate_kept_documents
from fitwright.operators import lookups
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import documents
from tests.support import physical_plan, collect_sorted_rows

DECISION_SCHEMA = "doc_id bigint, kept boolean"


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, -1])
def test_decisions_apply_to_all_duplicate_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (4, "d")]
    docs_df = documents(spark, [*rows, (None, "e")])
    decisions_df = create_local_df(
        spark, [(doc_id, doc_id < 3) for doc_id, _ in rows], DECISION_SCHEMA
    )
    deduped_df = deduplicate_kept_documents(docs_df, decisions_df)
    filtered_df = drop_documents(docs_df, decisions_df.filter("not kept"))
    assert deduped_df.dtypes == filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (1, "a", "clash"),
        (2, None, "clash"),
    ]
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[:3]


def test_documents_with_unique_ids_are_not_shuffled(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    deduped_df = deduplicate_kept_documents(
        docs_df, create_local_df(spark, [(1, True), (2, False)], DECISION_SCHEMA)
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,)]
    assert "hashpartitioning" not in physical_plan(deduped_df)


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_kept_documents(
        documents(spark, []), create_local_df(spark, [], DECISION_SCHEMA)
    ).isEmpty()
