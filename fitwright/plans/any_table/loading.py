"""CSV ingestion with schema inference, plus control totals for reconciling the load."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.catalog import job
from fitwright.functions.values import as_column
from fitwright.session import run_concurrently
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.tables import parse_csv, read_table
from fitwright.sources.workspace import ResultFolder

EXPORTED_TABLES = ("fund_prices", "passengers", "market_days", "subscribers", "stories")


@job
def load_csv(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    *,
    table_name: str = "table",
) -> DataFrame:
    """Load a CSV file or directory with a header, inferring the schema from all rows.

    Writes the typed table to `loaded/<table name>` and returns its `control_totals`.
    """
    results = ResultFolder.open(spark, output, "load_csv")
    loaded_df = results.write(f"loaded/{table_name}", parse_csv(spark, path))
    return control_totals(loaded_df).select(F.lit(table_name).alias("table_name"), "*")


@job
def csv_inferred_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Export tables to CSV and reload each with `load_csv`, without the original schema.

    Writes `exported/<name>.csv` and `loaded/<name>`. A rerun overwrites both.
    """
    results = ResultFolder.open(spark, output, "csv_inferred_load")

    def export_and_load(name: str) -> DataFrame:
        results.write_csv(f"exported/{name}.csv", read_table(spark, source, name))
        return load_csv(
            spark, results.path(f"exported/{name}.csv"), results.root, table_name=name
        )

    reports = run_concurrently(
        spark, [partial(export_and_load, name) for name in tables]
    )
    return reduce(DataFrame.unionByName, reports)


def control_totals(df: DataFrame) -> DataFrame:
    """Return inferred_type, n_values, n_missing, n_distinct and control_total for each column.

    The control total is the sum for numeric columns, the count of true values for booleans, and
    the total length in code points for strings.
    """
    cells = [
        _build_cell_struct(i, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)
    ]
    grouped_values = df.select(F.inline(F.array(*cells))).groupBy(
        "column_no", "value", "amount"
    )
    # Add a placeholder row with a null count per column so that empty tables are still reported.
    placeholders_df = create_local_df(
        df.sparkSession, [(i,) for i in range(len(cells))], "column_no int"
    )
    totals_df = (
        grouped_values.agg(F.count("*").alias("n"))
        .unionByName(placeholders_df.coalesce(1), allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))).alias("n_values"),
            F.sum(F.when(F.col("amount").isNull(), F.col("n"))).alias("n_missing"),
            F.count("amount").alias("n_distinct"),
            F.sum(F.col("amount") * F.col("n")).alias("control_total"),
        )
    )
    names = F.lit(df.columns)
    dtypes = F.lit([dtype for _, dtype in df.dtypes])
    return totals_df.select(
        F.get(names, "column_no").alias("column_name"),
        F.get(dtypes, "column_no").alias("inferred_type"),
        *totals_df.drop("column_no").columns,
    ).fillna(0)


def _build_cell_struct(column_no: int, name: str, dtype: str) -> Column:
    """Build a struct of a cell's amount and, where distinct counts need it, its string value."""
    value = as_column(name)
    amount = F.length(value) if dtype == "string" else value
    distinct_key = F.lit(None) if dtype == "double" else value
    return F.struct(
        F.lit(column_no).alias("column_no"),
        distinct_key.cast("string").alias("value"),
        amount.cast("double").alias("amount"),
    )
