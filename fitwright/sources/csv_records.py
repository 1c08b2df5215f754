"""Read a large CSV file in parallel, even if its quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because it cannot tell from one line whether that
line starts inside a quoted field. A line does so if and only if an odd number of preceding lines
have unbalanced quotes, and that count can be computed per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitwright.functions.csv_text import (
    has_unbalanced_quotes,
    parse_csv_fields,
    strip_carriage_return,
)
from fitwright.sources.workspace import materialize


def read_csv_in_splits(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame | None:
    """Read all non-header records as string columns, with null for missing values.

    Returns None if no file is large enough to split. Also returns None if a file violates RFC 4180
    or its fields do not match `columns`, leaving Spark's reader to accept or reject it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        has_unbalanced_quotes("value").cast("int").alias("flips"),
    )
    if lines.filter("block > 0").isEmpty():
        return None
    lines = materialize(_with_quote_state(lines))
    open_quote, close_quote = (
        F.repeat(F.lit('"'), F.expr(f"int({n} % 2)")) for n in ("before", "after")
    )
    balanced_line = strip_carriage_return(F.concat(open_quote, "value", close_quote))
    if not lines.filter(parse_csv_fields(balanced_line).isNull()).isEmpty():
        return None

    records = materialize(_assemble_records(lines))
    fields = F.col("fields")
    is_invalid_header = F.col("is_header") & (fields != F.lit(list(columns)))
    if not records.filter(
        is_invalid_header | (F.size(fields) != len(columns))
    ).isEmpty():
        return None
    field_exprs = (fields[index].alias(name) for index, name in enumerate(columns))
    return records.filter("not is_header").select(*field_exprs)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble records and parse their `fields`. Only multiline records are reshuffled."""
    is_complete_record = F.expr("before % 2 = 0 and after % 2 = 0")
    fragments = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))[
        "value"
    ]
    multiline_df = (
        lines.filter(~is_complete_record)
        .groupBy("file", F.expr("before div 2"))
        .agg(
            F.array_join(fragments, "\n").alias("value"),
            F.max("is_header").alias("is_header"),
        )
    )
    records = lines.filter(is_complete_record).unionByName(
        multiline_df, allowMissingColumns=True
    )
    text = strip_carriage_return("value")
    return records.filter(text != "").select(
        "is_header", parse_csv_fields(text).alias("fields")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add per-file running counts of lines with unbalanced quotes `before` and `after` each line."""
    file_window = Window.partitionBy("file").orderBy("block")
    prior_count = (F.sum("flips").over(file_window) - F.col("flips")).alias("carried")
    block_counts = lines.groupBy("file", "block").agg(F.sum("flips").alias("flips"))
    indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
    indexed_df = indexed_df.join(
        block_counts.select("file", "block", prior_count), ["file", "block"]
    )
    block_window = Window.partitionBy("file", "block").orderBy("place")
    running_count = F.col("carried") + F.sum("flips").over(block_window)
    numbered_df = indexed_df.withColumns(
        {"after": running_count, "line_no": F.row_number().over(block_window)}
    )
    return numbered_df.selectExpr(
        *("file", "block", "line_no", "value", "after"),
        "after - flips as before",
        "block = 0 and line_no = 1 as is_header",
    )
