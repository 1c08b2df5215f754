"""Strict parsing and validation of CSV lines stored in a column.

Spark's `from_csv` silently repairs malformed quoting and pads short records. Ingestion must reject
such lines, so this module validates them against the RFC 4180 grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitwright.functions.values import ColumnOrName, as_column

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Regex for each data type, narrowest type first. Any value is a valid string.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]{1,18}(\.[0-9]+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}

# Possessive quantifiers keep matching linear and avoid stack overflow on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Remove one trailing carriage return, if present."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_unbalanced_quotes(line: ColumnOrName) -> Column:
    """Check for an odd number of quotes, meaning the line starts or ends inside a quoted field."""
    line = as_column(line)
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, with null for missing values. Return null for malformed quoting."""
    line = as_column(line)
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    is_valid = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.transform(
        F.when(is_plain, F.split(line, ",")).when(is_valid, fields), _unquote_field
    )


def _unquote_field(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), null_if_missing(inner)).otherwise(
        null_if_missing(field)
    )


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def matches_type(text: ColumnOrName, type_name: str) -> Column:
    """Check whether the text is null or matches the pattern for `type_name`."""
    if type_name == "string":
        return F.lit(True)
    text = as_column(text)
    return text.isNull() | text.rlike(TYPE_PATTERNS[type_name])
