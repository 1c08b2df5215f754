"""Summary statistics for the price and volume columns of the unfiltered feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import finite_or_null, is_finite
from fitwright.operators.scaling import fit_fill
from fitwright.operators.statistics import aggregate_to_rows, column_stats
from fitwright.plans.funds.bars import PRICE_COLUMNS
from fitwright.sources.tables import read_table
from fitwright.sources.workspace import ResultFolder

NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")


@job
def fund_price_column_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-column statistics for imputation and scaling, including the exact median."""
    return column_stats(read_table(spark, source, "fund_prices"), NUMERIC_COLUMNS)


@job
def fund_price_approx_median_fill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing values with single-pass approximate medians and summarize each column.

    Each approximate median is a value from its column, so the `filled` table keeps all data types.
    """
    raw_df = read_table(spark, source, "fund_prices")
    imputer = fit_fill(raw_df, "approximate_median", NUMERIC_COLUMNS)
    fill_values = {
        name: F.lit(scale.fill).cast("double") for name, scale in imputer.scales.items()
    }
    imputed_cols = {
        name: F.nvl(finite_or_null(name), value.cast(raw_df.schema[name].dataType))
        for name, value in fill_values.items()
    }
    results = ResultFolder.open(spark, output, "fund_price_approx_median_fill")
    results.write("filled", raw_df.withColumns(imputed_cols))

    def summarize_imputation(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_finite(name)).alias("n_values"),
            F.count_if(~is_finite(name)).alias("n_filled"),
            fill_values[name].alias("fill_value"),
            F.avg(imputer.column(name)).alias("mean_after"),
        )

    return aggregate_to_rows(
        raw_df, [summarize_imputation(name) for name in NUMERIC_COLUMNS]
    )
