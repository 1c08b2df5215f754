import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fitwright.llm import exact_dedup
from fitwright.llm.exact_dedup import find_exact_duplicates
from fitwright.operators import lookups
from tests.llm.corpora import documents
from tests.support import physical_plan, collect_sorted_rows, settings_of

LONG_TEXT = "long " * 200_000
TEXTS = {
    1: "a b",
    2: "a\tb",
    3: "\na\v\fb\r",
    4: "a\xa0b",
    5: None,
    6: "",
    7: " ",
    8: "A b",
}
TEXTS |= {
    9: "é é",
    10: "é\té",
    11: LONG_TEXT,
    12: LONG_TEXT + "er",
    13: LONG_TEXT + " ",
}
KEEP_IDS = {
    1: 3,
    2: 3,
    3: 3,
    4: 4,
    5: 7,
    6: 7,
    7: 7,
    8: 8,
    9: 9,
    10: 9,
    11: 13,
    12: 12,
    13: 13,
}


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, lambda content: F.length(content) % 2]
)
def test_keeps_longest_text_then_lowest_id_despite_hash_collisions(spark, digest):
    groups_df = find_exact_duplicates(
        documents(spark, TEXTS.items()), digest=digest, n_salts=3
    )
    keep_ids = list(KEEP_IDS.values())
    assert collect_sorted_rows(groups_df.drop("digest")) == [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in KEEP_IDS.items()
    ]


def test_hot_key_is_counted_across_partitions_without_python_udfs(
    spark, many_partitions
):
    text = F.when(F.col("id") % 3 == 0, "hot text").otherwise(
        F.col("id").cast("string")
    )
    docs_df = spark.range(0, 3000, 1, 12).select("id", text).toDF("doc_id", "text")
    groups_df = find_exact_duplicates(docs_df)
    hot_group_df = groups_df.where("doc_id % 3 = 0").drop("doc_id", "kept").distinct()
    assert collect_sorted_rows(hot_group_df) == [
        (0, 1000, sha256(b"hottext").hexdigest())
    ]
    assert groups_df.where("kept").count() == 2001
    assert not re.search("Python|Arrow|Pandas", physical_plan(groups_df))


def test_hot_key_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    text = F.when(F.col("id") % 3 == 0, "hot text").otherwise(
        F.col("id").cast("string")
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = find_exact_duplicates(
            spark.range(9000).select("id", text).toDF("doc_id", "text")
        )
        by_partition = groups_df.groupBy(F.spark_partition_id())
        partition_counts = collect_sorted_rows(
            by_partition.agg(F.count_if("kept"), F.count("*"))
        )
    assert sum(n_kept for _, n_kept, _ in partition_counts) == 6001
    assert max(n_rows for _, _, n_rows in partition_counts) < 9000 / 5


def test_counts_duplicate_rows_and_ignores_null_ids(spark):
    groups_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (1, "a"), (None, "a ")])
    )
    assert collect_sorted_rows(groups_df.drop("digest")) == [(1, 1, 2, True)] * 2
