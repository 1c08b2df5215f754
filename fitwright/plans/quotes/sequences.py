"""Conversion of tokenized sentences to model inputs and decoded text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.operators.metrics import token_weights
from fitwright.operators.ordering import limit_rows
from fitwright.operators.sequences import (
    count_tokens,
    decode_tokens,
    has_targets,
    next_token_pairs,
    pad_pairs,
    to_sequences,
    to_token_rows,
)
from fitwright.sources.tables import read_code_list, read_table
from fitwright.sources.workspace import checkpoint


@job
def quote_trial_subset(
    spark: SparkSession, source: str, *, n_rows: int = 600
) -> DataFrame:
    """Select the `n_rows` sentences with the lowest IDs for a trial run; 0 selects all rows."""
    subset_df = limit_rows(
        _read_sentences(spark, source), n_rows, ["sentence_id"], rank="row_no"
    )
    return subset_df.select("sentence_id", "row_no", "tokens")


@job
def quote_padded_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Build input and next-token target sequences, padded to the longest sentence."""
    return pad_pairs(next_token_pairs(_read_sentences(spark, source)))


@job
def quote_token_rows(
    spark: SparkSession, source: str, *, verify: bool = True
) -> DataFrame:
    """Explode sentences into one row per non-padding input token with its target.

    If `verify` is set, rebuilds the sentences from these rows and raises ValueError on a mismatch.
    """
    sentences = _read_sentences(spark, source).filter(has_targets())
    token_rows = to_token_rows(sentences, ["sentence_id"])
    if verify:
        rebuilt_df = to_sequences(token_rows, ["sentence_id"]).withColumnRenamed(
            "tokens", "rebuilt"
        )
        joined_df = sentences.join(rebuilt_df, "sentence_id", "full")
        if not joined_df.filter(
            ~F.col("tokens").eqNullSafe(F.col("rebuilt"))
        ).isEmpty():
            raise ValueError(
                "the token rows do not restore the sentences; are their ids unique?"
            )
    return token_rows


@job
def quote_decoded_text(spark: SparkSession, source: str) -> DataFrame:
    """Decode each sentence to text and count the token IDs that do not map to a word."""
    sentences = _read_sentences(spark, source)
    vocabulary = read_code_list(spark, source, "word")
    decoded_df = decode_tokens(
        sentences, ["sentence_id"], "tokens", vocabulary, "sentence_text"
    )
    return decoded_df.drop("tokens")


@job
def token_loss_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute the corpus frequency and loss weight of each vocabulary word."""
    token_counts = count_tokens(
        _read_sentences(spark, source), read_code_list(spark, source, "word")
    )
    word_counts = token_counts.select("code", "code_name", "word_count").toDF(
        "word_code", "word", "word_count"
    )
    return token_weights(checkpoint(word_counts), "word_count")


def _read_sentences(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "quote_sentences").select("sentence_id", "tokens")
