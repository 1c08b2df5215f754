"""Apply ID-level keep/drop decisions to documents, whose text is expensive to shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.tasks import checkpoint_to_storage
from fitwright.operators.lookups import filter_by_keys, lookup


def drop_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is non-null and not in `to_drop`, unchanged.

    No text is shuffled as long as the set of dropped IDs is small enough to broadcast.
    """
    return _exclude_ids(docs, checkpoint_to_storage(to_drop.select("doc_id")))


def deduplicate_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row for each kept document.

    `decisions` has `doc_id` and `kept` for every row of `docs` with a non-null ID. Rows with the
    same ID are duplicates: if any is dropped, all are. Only duplicates are sorted to pick one row.
    """
    by_id = decisions.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicated = checkpoint_to_storage(by_id.filter("not kept or n > 1"))
    unique_docs = _exclude_ids(docs, dropped_or_duplicated.select("doc_id"))
    if (duplicates := dropped_or_duplicated.filter("kept")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, duplicates, "doc_id").dropDuplicates(["doc_id"])
    )


def _exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup(docs.filter(F.col("doc_id").isNotNull()), ids, "doc_id", "left_anti")
