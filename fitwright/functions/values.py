"""Scalar column helpers for missing values, date and amount parsing, and value mapping."""

from collections.abc import Iterable, Mapping
from functools import reduce
from math import inf
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with `existing_names`, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def all_of(conditions) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def sum_of(terms) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(add, terms)


def is_finite(column: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    number = as_column(column)
    # Spark sorts NaN above infinity, so the upper-bound check rejects it too.
    return number.isNotNull() & (number > -inf) & (number < inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into aggregates."""
    return F.when(is_finite(column), as_column(column))


def parse_date(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date in exact yyyy-MM-dd format. Invalid input yields null, or raises if `strict`."""
    text = as_column(column).cast("string")
    # The cast validates digits and calendar dates, but accepts signs, spaces, times and year 0000.
    # These comparisons reject them several times faster than a regular expression.
    has_valid_format = all_of(
        [
            F.octet_length(text) == 10,
            text >= "0001",
            *(F.substring(text, position, 1) == "-" for position in (5, 8)),
            F.ascii(F.substring(text, 10, 1)).between(ord("0"), ord("9")),
        ]
    )
    date = F.when(has_valid_format, text.try_cast("date"))
    if not strict:
        return date
    parse_error = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), text))
    return F.when(text.isNotNull(), F.coalesce(date, parse_error))


def format_year_month(column: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(column).cast("string"), 1, 7)


def parse_amount(column: ColumnOrName) -> Column:
    """Parse a plain decimal number, allowing surrounding spaces. Invalid input yields null."""
    text = as_column(column).cast("string")
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def map_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map values by exact match. Values not in `mapping` become null."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), as_column(column))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 for a zero denominator or a null operand."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(denominator)), F.lit(0.0)
    )


def sample_stddev(column: ColumnOrName) -> Column:
    """Compute the sample stddev: null for fewer than two values, exactly 0 if all are equal."""
    value = as_column(column)
    return F.when(F.count(value) > 1, _zero_if_constant(value, F.stddev_samp(value)))


def population_stddev(column: ColumnOrName) -> Column:
    """Compute the population stddev: exactly 0 if all values are equal."""
    value = as_column(column)
    return _zero_if_constant(value, F.stddev_pop(value))


def _zero_if_constant(value: Column, stddev: Column) -> Column:
    # Merging partial aggregates introduces floating-point error even when all values are equal.
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(stddev)
