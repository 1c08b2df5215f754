"""Exact deduplication using only Spark built-ins, robust to skew from heavily duplicated texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.tasks import select_id_and_text, checkpoint_to_storage
from fitwright.operators.lookups import lookup

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    # Literal replacement operates on bytes and is much faster than a regex.
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    n_salts: int = 256,
) -> DataFrame:
    """Group documents with identical normalized text and select one to keep per group.

    Returns one row per document with doc_id, keep_id, group_size, kept and digest. The canonical
    document has the longest original text in code points, with ties broken by smallest id.

    Aggregation runs in three steps: per task, per (digest, salt), and across salts. Each task
    therefore shuffles a text once regardless of its frequency, and the final step sees at most
    `n_salts` rows per text. Every grouping key includes the full normalized text, so collisions in
    a weak `digest` never merge different texts. Only groups with multiple rows are joined back to
    their members, and the largest groups are salted again for that join.

    Null texts are treated as empty. Duplicate rows each count toward group_size and get the same
    result. Rows with a null id are dropped, extra columns are ignored, and empty input returns an
    empty DataFrame.
    """
    normalized_docs = select_id_and_text(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        normalize(F.col("text")).alias("content"),
    )
    normalized_docs = normalized_docs.withColumn("digest", digest(F.col("content")))
    groups = checkpoint_to_storage(
        _aggregate_duplicate_groups(normalized_docs, n_salts)
    )
    duplicate_groups = groups.filter("group_size > 1").withColumn(
        "n_rows", F.col("group_size")
    )

    # Unless there are hash collisions, join on the digest alone to avoid reshuffling the text.
    join_keys = ["digest"]
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        join_keys.append("content")
        candidates = normalized_docs.select(
            F.col("doc_id").alias("keep_id"), *join_keys
        )
        duplicate_groups = checkpoint_to_storage(
            lookup(
                candidates, duplicate_groups, ["keep_id", "digest"], "inner"
            ).distinct()
        )
    members = lookup(
        normalized_docs.select("doc_id", *join_keys),
        duplicate_groups,
        join_keys,
        frequency="n_rows",
    )
    keep_id = F.nvl("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.nvl("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "digest",
    )


def _aggregate_duplicate_groups(docs: DataFrame, n_salts: int) -> DataFrame:
    """Compute digest, keep_id and group_size per group. The result is independent of salting."""
    # Salt by partition id so that each task's partial aggregate fully deduplicates its rows.
    salted = docs.withColumn("salt", F.spark_partition_id() % n_salts)
    sort_key = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(sort_key).alias("claim"), F.count("*").alias("group_size")
    )
    groups = partial_groups.groupBy("digest", "content").agg(
        F.min("claim")["doc_id"].alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    return groups.drop("content")
