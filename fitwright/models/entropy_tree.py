"""A fully grown decision tree with exact entropy splits.

Rows are first aggregated into cells: distinct feature vectors with their class counts. The root and
every node with many cells are split by distributed aggregations, one level at a time. Once a node's
cells fit in a single task, that task builds its subtree (following PLANET, Panda et al., 2009).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.values import as_column, sum_of
from fitwright.functions.vectors import argmax, array_literal
from fitwright.models.splits import (
    GAIN_TOLERANCE,
    MAX_CLASSES,
    best_splits,
    weighted_entropy,
    count_columns,
    total_count,
)
from fitwright.operators.arrow_tasks import to_matrix
from fitwright.operators.lookups import (
    BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    lookup,
    estimate_size_bytes,
)
from fitwright.operators.selection import drop_missing
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.workspace import ResultFolder, checkpoint, materialize

ROOT = "T"
MAX_TASK_CELLS = 50_000
# A task keeps a running count for every cell, feature and class.
MAX_TASK_COUNTS = 10_000_000
MAX_SUBTREE_TASKS = 20_000

_NODE_SCHEMA = (
    "node_path string, column_no int, threshold double, class_counts array<bigint>"
)


@dataclass(frozen=True)
class EntropyTree:
    """A decision tree stored as a DataFrame of nodes. A node's path is T, then L or R per level."""

    nodes: DataFrame
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        n_classes: int,
        max_task_cells: int = MAX_TASK_CELLS,
    ) -> "EntropyTree":
        """Split until every leaf is pure or has one cell, even when information gain is zero.

        Labels are class indices below `n_classes`. Rows with any other label or a missing value
        are ignored.
        """
        if n_classes > MAX_CLASSES:
            raise ValueError(f"a tree can tell at most {MAX_CLASSES:,} classes apart")
        count_cols = count_columns(max(n_classes, 1))
        max_task_cells = min(
            max_task_cells, MAX_TASK_COUNTS // (len(features) * len(count_cols))
        )
        valid_df = drop_missing(df, features).where(
            as_column(label).between(0, n_classes - 1)
        )
        counts = valid_df.groupBy(*map(as_column, features)).agg(
            *(
                F.count_if(as_column(label) == code).alias(name)
                for code, name in enumerate(count_cols)
            )
        )
        root = F.lit(ROOT).alias("node_path")
        cells = counts.select(
            root, _feature_array(features).alias("values"), *count_cols
        )
        # The root is never built in a single task, so no task ever holds the whole table.
        node_dfs, cell_limit = [], 1
        while cells is not None:
            finished, cells = _grow_level(materialize(cells), count_cols, cell_limit)
            node_dfs = node_dfs + finished
            cell_limit = max_task_cells
        return cls(checkpoint(reduce(DataFrame.unionByName, node_dfs)), tuple(features))

    def to_table(self) -> DataFrame:
        """Return one summary row per node. Feature, threshold and children are null for leaves."""
        counts = F.col("class_counts")
        n_rows = F.col("n_rows")
        is_split = F.col("column_no").isNotNull()
        return self.nodes.withColumn("n_rows", total_count(counts)).select(
            "node_path",
            array_literal(self.features, "string")[F.col("column_no")].alias("feature"),
            "threshold",
            (weighted_entropy(counts, n_rows) / n_rows).alias("entropy"),
            "n_rows",
            "class_counts",
            argmax("class_counts").alias("majority_code"),
            F.array_max("class_counts").alias("n_majority"),
            F.when(is_split, F.concat("node_path", F.lit("L"))).alias("left_child"),
            F.when(is_split, F.concat("node_path", F.lit("R"))).alias("right_child"),
        )

    def predict(
        self, df: DataFrame, output_col: str, max_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Add the majority class of each row's leaf. Missing values take the right branch.

        A tree within `max_bytes` is broadcast. A larger one is traversed with one join per level.
        """
        rules = self.nodes.withColumn("majority", argmax("class_counts")).drop(
            "class_counts"
        )
        if estimate_size_bytes(rules) <= max_bytes:
            return df.withColumn(
                output_col, _make_tree_predictor(rules)(_feature_array(self.features))
            )

        rules = rules.select(
            F.col("node_path").alias("_path"), F.struct("*").alias("_rule")
        )
        rule = F.col("_rule")
        scored = df.withColumns({"_path": F.lit(ROOT), output_col: F.lit(0)})
        for depth in range(rules.agg(F.max(F.length("_path"))).first()[0]):
            joined = lookup(
                scored, rules.where(F.length("_path") == depth + 1), "_path"
            )
            branch = _branch_direction(
                _feature_array(self.features), rule["column_no"], rule["threshold"]
            )
            updates = {
                output_col: F.coalesce(rule["majority"], as_column(output_col)),
                "_path": F.when(
                    rule["column_no"].isNotNull(), F.concat("_path", branch)
                ),
            }
            scored = checkpoint(joined.withColumns(updates).drop("_rule"))
        return scored.drop("_path")

    def save(self, folder: ResultFolder) -> None:
        """Save the nodes and feature names to `folder`."""
        folder.write("nodes", self.nodes)
        names_df = create_local_df(
            folder.spark, [(self.features,)], "names array<string>"
        )
        folder.write("features", names_df)

    @classmethod
    def load(cls, folder: ResultFolder) -> "EntropyTree":
        """Load a tree written by `save`."""
        return cls(folder.read("nodes"), tuple(folder.read("features").first().names))


def _feature_array(features: Sequence[str]) -> Column:
    nan = F.lit(float("nan"))
    return F.array(
        *(F.coalesce(as_column(name).cast("double"), nan) for name in features)
    )


def _branch_direction(values: Column, column_no: Column, threshold: Column) -> Column:
    return F.when(F.get(values, column_no) <= threshold, "L").otherwise("R")


def _grow_level(
    cells: DataFrame, count_cols: list[str], max_task_cells: int
) -> tuple[list[DataFrame], DataFrame | None]:
    """Grow one tree level from `cells`. Return the finished nodes and the next level's cells."""
    totals = [F.sum(name) for name in count_cols]
    is_leaf = (F.count("*") == 1) | (F.array_max(F.array(*totals)) == sum_of(totals))
    size = (
        F.when(is_leaf, "leaf")
        .when(F.count("*") <= max_task_cells, "small")
        .otherwise("large")
    )
    class_counts = F.array(*totals).alias("class_counts")
    nodes = cells.groupBy("node_path").agg(class_counts, size.alias("size"))
    node_bytes = F.length("node_path") + ROW_OVERHEAD_BYTES + 8 * (len(count_cols) + 3)
    summary = nodes.groupBy("size").agg(F.count("*"), F.sum(node_bytes)).collect()
    n_nodes = {size: count for size, count, _ in summary}
    bytes_by_size = {size: n_bytes for size, _, n_bytes in summary}

    def filter_nodes(size: str) -> DataFrame:
        return nodes.where(F.col("size") == size).drop("size")

    def filter_cells(size: str) -> DataFrame:
        if set(bytes_by_size) == {size}:
            return cells
        paths = filter_nodes(size).select("node_path")
        return lookup(cells, paths, "node_path", "left_semi", bytes_by_size[size])

    no_split = {
        "column_no": F.lit(None).cast("int"),
        "threshold": F.lit(None).cast("double"),
    }
    finished = [filter_nodes("leaf").withColumns(no_split)]
    if "small" in bytes_by_size:
        subtree_cells = filter_cells("small").select(
            "node_path", "values", F.array(*count_cols).alias("counts")
        )
        # An explicit count prevents AQE from coalescing these small but compute-heavy partitions.
        n_partitions = min(n_nodes["small"] + 5, MAX_SUBTREE_TASKS)
        subtrees = subtree_cells.repartition(n_partitions, "node_path").groupBy(
            "node_path"
        )
        finished.append(subtrees.applyInPandas(_grow_subtree, _NODE_SCHEMA))
    if "large" not in bytes_by_size:
        return finished, None

    counts = (
        filter_cells("large")
        .select(
            "node_path", *count_cols, F.posexplode("values").alias("column_no", "value")
        )
        .groupBy("node_path", "column_no", "value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    best_splits_df = best_splits(counts, "node_path", len(count_cols))
    splits = checkpoint(best_splits_df.select("node_path", "column_no", "threshold"))
    finished.append(filter_nodes("large").join(splits, "node_path"))
    joined = lookup(cells, splits, "node_path", "inner", bytes_by_size["large"])
    branch = _branch_direction(F.col("values"), F.col("column_no"), F.col("threshold"))
    children = joined.withColumn("node_path", F.concat("node_path", branch))
    return finished, children.select(cells.columns)


def _grow_subtree(cells: pd.DataFrame) -> pd.DataFrame:
    """Build one node's subtree in memory, using the same split criteria as `best_splits`."""
    stack = [
        (
            cells["node_path"].iloc[0],
            np.stack(cells["values"]),
            np.stack(cells["counts"]),
        )
    ]
    nodes = []
    while stack:
        path, values, counts = stack.pop()
        totals = counts.sum(axis=0)
        if len(values) == 1 or np.count_nonzero(totals) == 1:
            nodes.append((path, None, None, totals))
            continue
        order = values.argsort(axis=0).T
        sorted_values = np.take_along_axis(values.T, order, axis=1)
        left = counts[order].cumsum(axis=1)[:, :-1]
        child_entropy = (
            _weighted_entropy(left) + _weighted_entropy(totals - left)
        ) / totals.sum()
        child_entropy[sorted_values[:, :-1] == sorted_values[:, 1:]] = np.inf
        column_no, split_idx = np.argwhere(
            child_entropy <= child_entropy.min() + GAIN_TOLERANCE
        )[0]
        lower, upper = sorted_values[column_no, split_idx : split_idx + 2]
        midpoint = lower / 2 + upper / 2
        nodes.append((path, column_no, midpoint if midpoint < upper else lower, totals))
        goes_left = values[:, column_no] <= lower
        for branch, mask in (("L", goes_left), ("R", ~goes_left)):
            stack.append((path + branch, values[mask], counts[mask]))
    return pd.DataFrame(
        nodes, columns=["node_path", "column_no", "threshold", "class_counts"]
    )


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Compute the entropy of class counts along the last axis, weighted by their total."""
    totals = counts.sum(axis=-1, keepdims=True)
    return (counts * np.log2(totals / np.maximum(counts, 1))).sum(axis=-1)


def _make_tree_predictor(rules: DataFrame):
    """Broadcast the tree and return an Arrow UDF that predicts a class from a feature array."""
    rows = sorted(
        rules.select("node_path", "column_no", "threshold", "majority").collect()
    )
    paths, columns, thresholds, majority_classes = zip(*rows or [(ROOT, None, None, 0)])
    index_by_path = {path: i for i, path in enumerate(paths)}
    broadcast_tree = rules.sparkSession.sparkContext.broadcast(
        (
            np.array([-1 if column is None else column for column in columns]),
            np.array(thresholds, dtype=np.float64),
            np.array(
                [
                    [index_by_path.get(path + branch, 0) for branch in "LR"]
                    for path in paths
                ]
            ),
            np.array(majority_classes, dtype=np.int32),
        )
    )

    @F.arrow_udf("int")
    def predict_class(features: pa.Array) -> pa.Array:
        column, threshold, children, majority = broadcast_tree.value
        values = to_matrix(features)
        node_idx = np.zeros(len(features), dtype=np.int64)
        active_rows = np.arange(len(features))
        while len(active_rows := active_rows[column[node_idx[active_rows]] >= 0]):
            current_nodes = node_idx[active_rows]
            goes_left = (
                values[active_rows, column[current_nodes]] <= threshold[current_nodes]
            )
            node_idx[active_rows] = np.where(goes_left, *children[current_nodes].T)
        return pa.array(majority[node_idx])

    return predict_class
