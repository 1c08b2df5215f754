"""Label encoding and one-hot encoding for string columns of any cardinality.

The dictionary stays in a distributed table because a high-cardinality column, such as names, has
about one level per row. MLlib's `StringIndexer` would collect all levels on the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column
from fitwright.functions.vectors import array_literal, indicator_array, index_of
from fitwright.operators.lookups import ROW_OVERHEAD_BYTES, lookup
from fitwright.operators.ordering import add_row_numbers
from fitwright.operators.selection import (
    get_columns_of_kind,
    require_columns,
    unpivot_columns,
)

# Dictionaries up to this size are inlined in the query plan as literals to avoid a join.
INLINE_BYTES = 2048
MAX_DENSE_INDICATORS = 1000


class _Size(NamedTuple):
    n_levels: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class Levels:
    """Label encoder that maps each column's distinct values to 0-based codes in code point order.

    `table` has the columns column_name, level_text, level_code and n_rows.
    """

    table: DataFrame
    columns: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> "Levels":
        """Fit the levels of `columns` (default: all string columns), ignoring nulls."""
        columns = tuple(get_columns_of_kind(df, "text") if columns is None else columns)
        counts = (
            unpivot_columns(df, columns, "string").groupBy("column_no", "value").count()
        )
        levels = counts.select(
            array_literal(columns, "string")[F.col("column_no")].alias("column_name"),
            F.col("value").alias("level_text"),
            F.col("count").alias("n_rows"),
        )
        indexed = add_row_numbers(
            levels, ["level_text"], "level_code", within=["column_name"]
        )
        return cls(
            indexed.select("column_name", "level_text", "level_code", "n_rows"), columns
        )

    def n_levels(self, column: str) -> int:
        """Return the number of levels in a column."""
        return self._sizes[column].n_levels

    def encode(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace strings with their codes, or add the codes as new columns if `suffix` is set.

        Nulls and values not seen during fitting are encoded as null.
        """
        require_columns(df, self.columns)
        codes = {}
        for index, name in enumerate(self.columns):
            if name in self._inlined:
                codes[name + suffix] = index_of(self._inlined[name], name)
                continue
            entries = self._entries(name).select(
                F.col("level_text").try_cast(df.schema[name].dataType).alias(name),
                F.col("level_code").alias(f"_code{index}"),
                F.col("n_rows").alias("_n_rows"),
            )
            df = lookup(
                df,
                entries,
                name,
                n_bytes=self._sizes[name].n_bytes,
                frequency="_n_rows",
            )
            codes[name + suffix] = F.col(f"_code{index}")
        return df.withColumns(codes).drop(
            *(f"_code{i}" for i in range(len(self.columns)))
        )

    def decode(
        self, df: DataFrame, column: str, code_columns: Mapping[str, str]
    ) -> DataFrame:
        """Decode a fitted column's codes. `code_columns` maps output names to code columns."""
        if column in self._inlined:
            levels = array_literal(self._inlined[column], "string")
            indices = {
                name: as_column(code).cast("int") for name, code in code_columns.items()
            }
            return df.withColumns(
                {name: F.get(levels, index) for name, index in indices.items()}
            )
        for name, code in code_columns.items():
            entries = self._entries(column).select(
                F.col("level_code").alias(code), F.col("level_text").alias("_text")
            )
            joined = lookup(df, entries, code, n_bytes=self._sizes[column].n_bytes)
            df = joined.withColumn(name, F.col("_text")).drop("_text")
        return df

    def _entries(self, column: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column)

    @cached_property
    def _sizes(self) -> Mapping[str, _Size]:
        entry_bytes = (
            F.octet_length("level_text").cast("bigint") + 16 + ROW_OVERHEAD_BYTES
        )
        entries = self.table.filter(F.col("column_name").isin(list(self.columns)))
        rows = (
            entries.groupBy("column_name")
            .agg(F.count("*"), F.sum(entry_bytes))
            .collect()
        )
        return dict.fromkeys(self.columns, _Size()) | {
            name: _Size(*size) for name, *size in rows
        }

    @cached_property
    def _inlined(self) -> Mapping[str, list[str]]:
        levels = {
            name: []
            for name in self.columns
            if self._sizes[name].n_bytes <= INLINE_BYTES
        }
        rows = self.table.filter(F.col("column_name").isin(list(levels))).collect()
        for row in sorted(rows, key=lambda row: row.level_code):
            levels[row.column_name].append(row.level_text)
        return levels


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder with one slot per level, numbered consecutively across the fitted columns.

    With `drop_first`, each column's first level gets no indicator. That level, nulls and unseen
    values are all encoded as zeros.
    """

    levels: Levels
    drop_first: bool = True

    @property
    def width(self) -> int:
        """The number of indicators."""
        return sum(self._widths.values())

    def indicators(self) -> DataFrame:
        """Return each indicator's slot, column_name, level_text and name (`<column>_<value>`)."""
        names = array_literal(self.levels.columns, "string")
        offsets = F.map_from_arrays(
            names, array_literal(self._offsets.values(), "bigint")
        )
        index = F.col("level_code") - int(self.drop_first)
        return self.levels.table.filter(index >= 0).select(
            (offsets[F.col("column_name")] + index).alias("slot"),
            "column_name",
            "level_text",
            F.concat_ws("_", "column_name", "level_text").alias("indicator_name"),
        )

    def as_slots(self, df: DataFrame) -> DataFrame:
        """Replace each column with `<column>_slot`, the index of its active indicator or null.

        This sparse format keeps rows narrow regardless of cardinality.
        """
        slots = {
            f"{name}_slot": F.when(self._place(name) >= 0, self._place(name) + offset)
            for name, offset in self._offsets.items()
        }
        return self.levels.encode(df).withColumns(slots).drop(*self.levels.columns)

    def as_array(self, df: DataFrame, output_column: str = "indicators") -> DataFrame:
        """Add a dense 0/1 array containing all indicators in slot order."""
        indices = F.array(*(self._place(f"{column}_level") for column in self._widths))
        widths = array_literal(self._widths.values(), "int")
        indicators = F.flatten(
            F.zip_with(indices.cast("array<bigint>"), widths, indicator_array)
        )
        encoded = self.levels.encode(df, suffix="_level")
        return encoded.select(
            *map(as_column, df.columns), indicators.alias(output_column)
        )

    def as_columns(
        self, df: DataFrame, max_width: int = MAX_DENSE_INDICATORS
    ) -> DataFrame:
        """Drop the fitted columns and append one 0/1 column per indicator (wide format).

        Name collisions, checked case-insensitively as in Spark, are resolved by appending the slot.
        """
        if self.width > max_width:
            raise ValueError(
                f"{self.width:,} indicators are too many for columns; use as_slots"
            )
        passthrough = [name for name in df.columns if name not in self.levels.columns]
        used_names = {name.lower() for name in passthrough}
        indicators = []
        for slot, column, level, name in sorted(self.indicators().collect()):
            while name.lower() in used_names:
                name = f"{name}_{slot}"
            used_names.add(name.lower())
            indicators.append(
                as_column(column).eqNullSafe(level).cast("int").alias(name)
            )
        return df.select(*map(as_column, passthrough), *indicators)

    def _place(self, code_column: str) -> Column:
        return as_column(code_column) - int(self.drop_first)

    @cached_property
    def _widths(self) -> Mapping[str, int]:
        dropped = int(self.drop_first)
        return {
            name: max(self.levels.n_levels(name) - dropped, 0)
            for name in self.levels.columns
        }

    @cached_property
    def _offsets(self) -> Mapping[str, int]:
        return dict(zip(self._widths, accumulate(self._widths.values(), initial=0)))
