"""Per-document reports that run each operator on its full table with production settings.

`source` is the directory containing the `documents`, `pages`, `benchmark` and `labels` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.llm.decontamination import flag_contaminated
from fitwright.llm.exact_dedup import find_exact_duplicates
from fitwright.llm.html_extraction import extract_main_text
from fitwright.llm.language_model import BloomLanguageModel
from fitwright.llm.mixing import cyclic_weights, plan_mix
from fitwright.llm.near_dedup import ChosenPathJoin, find_near_duplicates
from fitwright.llm.quality import QualityClassifier
from fitwright.llm.substring_dedup import remove_repeated_words
from fitwright.llm.suffix_dedup import remove_repeated_bytes
from fitwright.llm.toxicity import ToxicityModel
from fitwright.sources.tables import read_side_table, read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a bigram model trained with one of seven folds held out."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, n_folds=7)
    model = BloomLanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table(spark, source, "documents")
    return flag_contaminated(docs, read_side_table(spark, source, "benchmark"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a quality classifier weakly supervised by heuristics."""
    docs = read_table(spark, source, "documents")
    return QualityClassifier.fit(docs).score(docs)


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least 0.8 on 4-word shingles."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicates(docs, ChosenPathJoin(shingle_words=4, threshold=0.8))


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a mix that preserves the corpus size, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, source, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    groups = find_exact_duplicates(read_table(spark, source, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def repeated_byte_removal(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, source, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, n_folds=4)
    model = ToxicityModel.fit(
        docs, read_side_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_word_removal(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences found earlier in the corpus."""
    deduplicated = remove_repeated_words(
        read_table(spark, source, "documents"), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPORTS = (
    toxicity_scores,
    near_duplicate_components,
    language_model_scores,
    benchmark_contamination,
    quality_scores,
    page_main_texts,
    source_mix,
    exact_duplicate_groups,
    repeated_byte_removal,
    repeated_word_removal,
)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
