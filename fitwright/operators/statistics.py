"""Column profiling and summary statistics. Each operator shares its scans across all columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import (
    as_column,
    finite_or_null,
    population_stddev,
    sample_stddev,
)
from fitwright.functions.vectors import array_literal
from fitwright.operators.medians import compute_medians
from fitwright.operators.selection import (
    get_columns_of_kind,
    drop_missing,
    is_complete,
    is_present,
    get_type_kind,
    unpivot_columns,
)

# A HyperLogLog sketch with 2 ** 16 registers has a standard error of 0.4%.
LEVEL_SKETCH_BITS = 16


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's position, kind and missing count, plus row counts, in a single scan."""
    n_rows = F.count("*")
    n_complete_rows = F.count_if(is_complete(df))
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(get_type_kind(field.dataType)).alias("kind"),
            n_rows.alias("n_rows"),
            F.count_if(~is_present(df, field.name)).alias("n_missing"),
            n_complete_rows.alias("n_complete_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return aggregate_to_rows(df, column_profiles)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean, exact median, population stddev and range of finite values per column."""
    medians = compute_medians(df, columns)

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            (F.count("*") - F.count(value)).alias("n_missing"),
            F.avg(value).alias("mean_value"),
            F.lit(medians[name]).cast("double").alias("median_value"),
            population_stddev(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return aggregate_to_rows(df, [build_stats_struct(name) for name in columns])


def aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Evaluate aggregate structs with the same schema in one pass, returning one row per struct."""
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def group_volatility(
    df: DataFrame, keys: Sequence[str], value_col: str, count_alias: str
) -> DataFrame:
    """Compute the count and sample stddev (`volatility`) of finite values per non-null key."""
    finite_value = finite_or_null(value_col)
    return (
        drop_missing(df, keys)
        .groupBy(*map(as_column, keys))
        .agg(
            F.count(finite_value).alias(count_alias),
            sample_stddev(finite_value).alias("volatility"),
        )
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-missing values of a column, such as a target's classes."""
    return df.filter(is_present(df, column)).select(as_column(column)).distinct()


def estimate_levels(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate cardinality of each string column.

    Tasks exchange only fixed-size sketches, so even high-cardinality values are never shuffled.
    """

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which are a valid category.
        value_hash = F.when(as_column(name).isNotNull(), F.xxhash64(as_column(name)))
        sketch = F.hll_sketch_agg(value_hash, LEVEL_SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(as_column(name)).alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_levels"),
        )

    return aggregate_to_rows(
        df, [estimate_cardinality(name) for name in get_columns_of_kind(df, "text")]
    )


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes the maximum. A constant column uses its value +/- 0.5 as the range, and a
    column with no values produces no rows.
    """
    values = [finite_or_null(name).cast("double") for name in columns]
    ranges = df.agg(*(F.struct(F.min(value), F.max(value)) for value in values)).first()
    margins = [0.5 if low == high else 0.0 for low, high in ranges]
    column_no = F.col("column_no")
    bin_no = F.col("bin_no")
    margin = array_literal(margins, "double")[column_no]
    low = array_literal([bounds[0] for bounds in ranges], "double")[column_no] - margin
    high = array_literal([bounds[1] for bounds in ranges], "double")[column_no] + margin

    raw_bin_no = F.floor(F.try_divide(n_bins * (F.col("value") - low), high - low))
    counts_df = (
        unpivot_columns(df, columns, "double")
        .groupBy(
            column_no,
            F.least(raw_bin_no, F.lit(n_bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(column_no)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "count"))).alias(
                "counts"
            )
        )
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == n_bins, high).otherwise(
            low + (high - low) * index / n_bins
        )

    all_bins = F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    return counts_df.withColumn("bin_no", all_bins).select(
        array_literal(columns, "string")[column_no].alias("column_name"),
        bin_no,
        get_bin_edge(bin_no).alias("bin_low"),
        get_bin_edge(bin_no + 1).alias("bin_high"),
        F.nvl(F.try_element_at("counts", bin_no), F.lit(0)).alias("n_rows"),
    )
