"""Build feature vectors from stored categorical embeddings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import ColumnOrName, as_column
from fitwright.operators.lookups import lookup


def embed_categories(
    df: DataFrame,
    numeric_cols: Sequence[ColumnOrName],
    embeddings: Mapping[str, DataFrame],
    output_col: str = "features",
) -> DataFrame:
    """Add an array column of `numeric_cols` followed by each categorical column's embedding.

    `embeddings` maps each code column to a (code, vector) lookup table. Rows with a code that has
    no embedding are dropped.
    """
    features = [F.array(*map(as_column, numeric_cols)).cast("array<double>")]
    embedded = df
    for index, (column, table) in enumerate(embeddings.items()):
        lookup_df = table.select("code", "vector").toDF(column, f"_vector{index}")
        embedded = lookup(embedded, lookup_df, column, "inner")
        features.append(F.col(f"_vector{index}"))
    return embedded.select(
        *map(as_column, df.columns), F.concat(*features).alias(output_col)
    )
