"""Column expressions for arrays of scores, encodings and embeddings.

Functions that take a `width` unroll into one expression per element. Unlike higher-order array
functions, these expressions support whole-stage code generation.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitwright.functions.values import (
    ColumnOrName,
    all_of,
    as_column,
    is_finite,
    sum_of,
)

# Wavelength base for sinusoidal positional encoding (Vaswani et al., 2017).
POSITION_BASE = 10000.0


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def index_of(values: Sequence[str], column: ColumnOrName) -> Column:
    """Return a value's 0-based index in a short list of distinct strings, or null if absent."""
    index_json = json.dumps({value: index for index, value in enumerate(values)})
    index_map = F.from_json(F.lit(index_json), "map<string, bigint>")
    return F.try_element_at(index_map, as_column(column).cast("string"))


def elements(vector: ColumnOrName, width: int) -> list[Column]:
    """Return the first `width` elements as separate columns, with null for out-of-range indices."""
    return [F.get(as_column(vector), index) for index in range(width)]


def has_no_nulls(vector: ColumnOrName) -> Column:
    """Check that an integer array is non-null and contains no nulls."""
    # With no match, array_contains returns null iff the array contains a null. The probe has the
    # narrowest type, so the array is never cast, and is copied only if it has the probe or a null.
    values = as_column(vector)
    probe = F.lit(-1).cast("tinyint")
    null_check = F.array_contains(F.array_remove(values, probe), probe)
    return F.nvl(
        ~F.array_contains(values, probe) | null_check.isNotNull(), F.lit(False)
    )


def is_finite_vector(vector: ColumnOrName, width: int) -> Column:
    """Check that an array consists of exactly `width` finite numbers."""
    return all_of(map(is_finite, elements(vector, width))) & (
        F.size(as_column(vector)) == width
    )


def argmax(scores: ColumnOrName) -> Column:
    """Return the 0-based index of the maximum score, taking the first on ties."""
    scores = as_column(scores)
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_probability(scores: ColumnOrName, width: int, place: Column | int) -> Column:
    """Return the log-softmax value at the 0-based index `place`.

    The maximum score is subtracted first to avoid overflow on large scores.
    """
    max_score = F.array_max(as_column(scores))
    sum_exp = sum_of(F.exp(score - max_score) for score in elements(scores, width))
    return F.get(as_column(scores), place) - max_score - F.log(sum_exp)


def softmax(scores: ColumnOrName, width: int, log: bool = False) -> Column:
    """Convert `width` scores to probabilities, or to log probabilities if `log` is set."""
    log_probs = [log_probability(scores, width, index) for index in range(width)]
    return F.array(*(log_probs if log else map(F.exp, log_probs)))


def indicator_array(place: ColumnOrName, width: Column | int) -> Column:
    """One-hot encode a 0-based index as `width` elements; all zeros if null or out of range."""
    place = as_column(place)
    index = place.cast("int")
    one_hot = F.concat(_zeros(index), F.array(F.lit(1)), _zeros(width - 1 - index))
    return F.when(place.between(0, width - 1), one_hot).otherwise(_zeros(F.lit(width)))


def one_hot_label(label: ColumnOrName, n_classes: int) -> Column:
    """One-hot encode a class label without dropping a category. Unknown classes yield null."""
    return F.when(
        as_column(label).between(0, n_classes - 1), indicator_array(label, n_classes)
    )


def pad_right(vector: ColumnOrName, length: Column | int, value: int = 0) -> Column:
    """Right-pad an array to `length`. Longer arrays are not truncated."""
    vector = as_column(vector)
    return F.concat(vector, F.array_repeat(F.lit(value), length - F.size(vector)))


def positional_encoding(position: ColumnOrName, width: int) -> Column:
    """Return the sinusoidal encoding of a 0-based position: sine at even indices, cosine at odd."""
    position = as_column(position)
    frequencies = [
        POSITION_BASE ** (-(index - index % 2) / width) for index in range(width)
    ]
    return F.transform(
        array_literal(frequencies, "double"),
        lambda freq, index: F.when(index % 2 == 0, F.sin(position * freq)).otherwise(
            F.cos(position * freq)
        ),
    )


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0), count)
