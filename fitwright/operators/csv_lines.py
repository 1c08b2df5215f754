"""Parse a table of raw CSV lines (file_name, 1-based line_no, raw_line) into typed rows.

Lines are parsed in their existing partitions, so one huge file causes no more task skew than many
small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitwright.functions.csv_text import (
    TYPE_PATTERNS,
    matches_type,
    parse_csv_fields,
    strip_carriage_return,
)
from fitwright.functions.vectors import array_literal, elements

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
BYTE_ORDER_MARK = "\ufeff"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line, adding its `status`, a `reason` (null if accepted) and its typed fields.

    Headers and blank lines are marked as skipped. A line is rejected if it has malformed quoting,
    the wrong number of fields, or a value that does not match its field's type.
    """
    line = strip_carriage_return("raw_line")
    is_blank = line.isNull() | (line == "")
    skip_reason = F.when(F.col("line_no") == 1, "header").when(is_blank, "blank")
    parsed = (
        lines.withColumn("_skip_reason", skip_reason)
        .select("*", _evaluate_once(parse_csv_fields(line), "_fields"))
        .withColumns(dict(zip(schema.names, elements("_fields", len(schema)))))
    )

    reject_reason = F.when(F.col("_fields").isNull(), "broken_quoting")
    reject_reason = reject_reason.when(
        F.size("_fields") != len(schema), "wrong_field_count"
    )
    for field in schema:
        is_valid = matches_type(field.name, field.dataType.simpleString())
        reject_reason = reject_reason.when(~is_valid, f"bad_{field.name}")
    validated = parsed.select(
        "*", _evaluate_once(F.coalesce("_skip_reason", reject_reason), "reason")
    )

    is_accepted = F.col("reason").isNull()
    status = F.when(is_accepted, ACCEPTED).when(
        F.col("_skip_reason").isNull(), REJECTED
    )
    return validated.select(
        *lines.columns,
        status.otherwise(SKIPPED).alias("status"),
        "reason",
        *(
            F.when(is_accepted, F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema
        ),
    )


def mismatched_headers(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return file_name and header for files whose header does not exactly match `names`."""
    header = F.regexp_replace(
        strip_carriage_return("raw_line"), f"^{BYTE_ORDER_MARK}", ""
    )
    actual_names = parse_csv_fields("header")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", header.alias("header")
    )
    return headers.filter(~actual_names.eqNullSafe(array_literal(names, "string")))


def infer_file_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type for each file and field that fits all well-formed records.

    Returns file_name, field_no (1-based), field_name, inferred_type, n_records and n_missing.
    A field whose values are all missing defaults to double.
    """
    fields = (
        lines.filter(F.col("line_no") > 1)
        .select(
            "file_name",
            _evaluate_once(
                parse_csv_fields(strip_carriage_return("raw_line")), "fields"
            ),
        )
        .filter(F.size("fields") == len(names))
        .select("file_name", F.posexplode("fields").alias("place", "text"))
    )
    n_records = F.count("*")
    n_values = F.count("text")
    inferred = F.when(n_values == 0, "double")
    for type_name in TYPE_PATTERNS:
        inferred = inferred.when(F.bool_and(matches_type("text", type_name)), type_name)
    field_name = array_literal(names, "string")[F.col("place")]
    return (
        fields.groupBy("file_name", "place")
        .agg(
            (F.col("place") + 1).alias("field_no"),
            field_name.alias("field_name"),
            inferred.otherwise("string").alias("inferred_type"),
            n_records.alias("n_records"),
            (n_records - n_values).alias("n_missing"),
        )
        .drop("place")
    )


def _evaluate_once(value: Column, name: str) -> Column:
    """Wrap `value` in a single-row generator so Spark does not inline it into later filters."""
    return F.explode(F.array(value)).alias(name)
