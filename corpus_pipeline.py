"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last return a subset of their input rows unchanged, preserving any extra columns
regardless of name. Rows with a null ID are dropped, null text is treated as empty, and empty input
produces empty output. Rows with the same ID are treated as duplicates of one document.

    spark-submit corpus_pipeline.py <table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright import get_spark
from fitwright.llm.decisions import drop_documents, deduplicate_kept_documents
from fitwright.llm.decontamination import find_leaks
from fitwright.llm.exact_dedup import find_exact_duplicates
from fitwright.llm.mixing import apply_mix, cyclic_weights, plan_mix
from fitwright.llm.near_dedup import ChosenPathJoin, find_near_duplicates
from fitwright.llm.quality import QualityClassifier
from fitwright.llm.queries import SOURCE_WEIGHTS
from fitwright.llm.tasks import checkpoint_to_storage
from fitwright.sources.tables import read_side_table, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects or that have no words."""
    quality_score = QualityClassifier.fit(docs).probability(F.col("text"))
    return docs.filter(F.col("doc_id").isNotNull() & (quality_score >= 0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return deduplicate_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return deduplicate_kept_documents(
        docs, find_near_duplicates(docs, ChosenPathJoin(shingle_words=5, threshold=0.8))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_documents(
        docs, find_leaks(docs, read_side_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Adds `copy_no`."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a new folder for the mixed corpus")
    args = parser.parse_args()
    run(get_spark("corpus_pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
