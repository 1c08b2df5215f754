import csv
import io
from datetime import date
from math import exp, inf, log, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fitwright.functions import csv_text, values, vectors


@pytest.fixture(scope="module")
def apply(spark):
    """Return a function that evaluates an expression on column `x` for each input, in order."""

    def evaluate(expression, inputs, input_type):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_non_finite_values_become_null(apply):
    inputs = [1.5, nan, inf, -inf, None]
    assert apply(values.finite_or_null("x"), inputs, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(values.finite_or_null("x"), [-(2**63)], "bigint") == [-(2**63)]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(apply):
    malformed = [
        "2021-02-29",
        "2021-1-05",
        " 2021-01-05",
        "2021-01-05T00",
        "2021-01-05\n",
        None,
    ]
    malformed += ["2021-01-5 ", "2021-01-5T", "2021-01- 5"]
    malformed += ["+021-01-05", "-021-01-05", "0000-01-05"]
    malformed += [
        "2021- 1-05",
        "2021-1 -05",
        "2021-1T-05",
        " 021-01-05",
        "\x7f021-01-05",
    ]
    parsed = apply(values.parse_date("x"), ["2020-02-29", *malformed], "string")
    assert parsed == [date(2020, 2, 29)] + [None] * len(malformed)


def test_strict_date_parsing_raises_except_for_null(apply):
    assert apply(values.parse_date("x", strict=True), [None], "string") == [None]
    with pytest.raises(SparkRuntimeException, match="not a yyyy-MM-dd date: soon"):
        apply(values.parse_date("x", strict=True), ["soon"], "string")


def test_parse_amount_accepts_only_plain_decimals(apply):
    inputs = [" 12.50 ", "-3", " ", "1,204.50", "1e3", ".5"]
    assert apply(values.parse_amount("x"), inputs, "string") == [
        12.5,
        -3.0,
        None,
        None,
        None,
        None,
    ]


def test_unmapped_values_become_null(apply):
    recoded = values.map_values("x", {"No": 0, "Yes": 1})
    assert apply(recoded, ["Yes", "No", "yes", None], "string") == [1, 0, None, None]


def test_stddev_of_constant_column_is_zero_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).select(F.lit(0.1 + 0.7).alias("x"))
    stddevs = df.agg(values.sample_stddev("x"), values.population_stddev("x")).first()
    assert tuple(stddevs) == (0.0, 0.0)


def test_supports_column_names_with_dots_and_backticks(spark):
    df = spark.createDataFrame([(1.0,)], ["size (c.m.) `x`"])
    assert df.select(values.finite_or_null(df.columns[0])).first()[0] == 1.0


def test_argmax_returns_first_index_on_ties(apply):
    assert apply(
        vectors.argmax("x"), [[1.0, 3.0, 3.0], [-0.0, 0.0]], "array<double>"
    ) == [1, 0]


def test_softmax_is_numerically_stable_for_large_logits(apply):
    logits = [[5000.0, 5001.0, -5000.0]]
    (probs,) = apply(vectors.softmax("x", 3), logits, "array<double>")
    (log_probs,) = apply(vectors.softmax("x", 3, log=True), logits, "array<double>")
    assert probs == pytest.approx([1 / (1 + exp(1)), 1 / (1 + exp(-1)), 0.0])
    assert log_probs[2] == pytest.approx(-10001 - log(1 + exp(-1)))


def test_one_hot_label_keeps_all_classes(apply):
    encoded = apply(vectors.one_hot_label("x", 3), [0, 2, 3, -1, None], "int")
    assert encoded == [[1, 0, 0], [0, 0, 1], None, None, None]


def test_pad_right_does_not_truncate(apply):
    padded = apply(vectors.pad_right("x", 2), [[], [7], [7, 8, 9]], "array<bigint>")
    assert padded == [[0, 0], [7, 0], [7, 8, 9]]


@pytest.mark.parametrize("line", ['a,"b', 'a,b"c', '"a"b,c', ' "a",b', "a\rb"])
def test_parse_csv_fields_returns_null_for_malformed_quoting(apply, line):
    assert apply(csv_text.parse_csv_fields("x"), [line], "string") == [None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \n\\é'), min_size=2, max_size=5), min_size=1, max_size=30
    )
)
def test_parse_csv_fields_round_trips_stdlib_csv_output(apply, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[field or None for field in record] for record in records]
    assert (
        apply(csv_text.parse_csv_fields("x"), map(to_csv_line, records), "string")
        == expected
    )
