"""Distributed random forest training and scoring, with the trees stored in a DataFrame.

Large nodes are split using histograms aggregated across the cluster, one level of all trees at a
time. Only these few top-level splits (`crown`) are collected to the driver. The rows of each
smaller node are shuffled to a single task, which builds its subtree (based on PLANET, Panda et al.,
2009). Scoring shuffles rows to the subtrees in the same way, so the full forest is never collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, inf, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fitwright.functions.values import unique_column_name
from fitwright.models.bins import Bins, feature_entries, fit_bins
from fitwright.models.forest_nodes import (
    LEAF,
    PATH_BITS,
    Splits,
    TreeRules,
    depth_of,
    left_child,
    root_of,
)
from fitwright.operators.arrow_tasks import to_arrow, to_matrix
from fitwright.operators.lookups import ROW_OVERHEAD_BYTES, lookup
from fitwright.sources.small_tables import to_struct_type, create_local_df
from fitwright.sources.workspace import ResultFolder, checkpoint, materialize

MAX_SUBTREE_ROWS = 250_000
# A task holds a cumulative count for every row, sampled feature and class.
MAX_TASK_COUNTS = 10_000_000
# A visit is one row passing through one tree.
VISITS_PER_TASK = 2_000_000
SUBTREES_PER_TASK = 80
BLOCK_BYTES = 2**21
# There can be one score per input row, and broadcasting collects them on the driver.
MAX_BROADCAST_SCORES = 10_000

_SUBTREE_SCHEMA = "node bigint, depth int, splits binary, counts binary"
_TOP_SPLITS_SCHEMA = "node bigint, feature int, last_bin int"
_RULES_SCHEMA = """
    thresholds array<array<double>>, n_classes int, n_trees int, impurity string, max_depth int,
    seed bigint"""


@dataclass(frozen=True)
class ForestTrees:
    """A fitted forest, stored as top-level splits (`crown`) and a DataFrame of subtrees.

    `subtrees` has one row per frontier node of `crown`, in the format of `TreeRules.grow`.
    """

    rules: TreeRules
    crown: Splits
    subtrees: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        ids: Sequence[Column],
        label: Column,
        n_classes: int,
        max_bins: int,
        **options,
    ) -> "ForestTrees | None":
        """Fit the trees, passing `options` to `TreeRules`. Return None if `df` is empty."""
        train_df = df.select(
            F.xxhash64(*ids, feature_entries(df), label).alias("key"),
            feature_entries(df).alias("entries"),
            label.cast("int").alias("label"),
        )
        values = F.col("entries.values")
        max_abs = F.greatest(F.array_max(values), -F.array_min(values), F.lit(0.0))
        is_valid = F.col("label").between(0, n_classes - 1) & (max_abs < float("inf"))
        summary = train_df.agg(
            F.count("*"), F.count_if(is_valid), F.max("entries.width")
        )
        n_rows, n_valid, n_features = summary.first()
        if not n_rows:
            return None
        if n_valid < n_rows:
            raise ValueError(
                f"a forest needs finite features and labels from 0 to {n_classes - 1}"
            )
        rules = TreeRules(
            fit_bins(train_df, n_rows, n_features, max_bins), n_classes, **options
        )
        binned_df = train_df.select(
            "key", rules.bins.codes(F.col("entries")).alias("codes"), "label"
        )
        blocks = _blocks(
            binned_df.repartition(_n_readers(n_rows), "key").sortWithinPartitions("key")
        )

        top_splits, leaves, small_nodes = _grow_top_levels(blocks, rules, n_rows)
        subtrees = create_local_df(df.sparkSession, leaves, _SUBTREE_SCHEMA).coalesce(1)
        if small_nodes:
            schema = "node bigint, codes binary, labels binary, weights binary"
            samples_df = _map_records(
                blocks,
                partial(_emit_node_samples, rules, top_splits, small_nodes),
                schema,
            )
            shuffled_df = _repartition_by_key(
                samples_df, sum(small_nodes.values()), "node"
            )
            fitted_subtrees = _map_records(
                shuffled_df, partial(_grow_subtrees, rules), _SUBTREE_SCHEMA
            )
            subtrees = subtrees.union(fitted_subtrees)
        return cls(rules, top_splits, materialize(subtrees))

    @property
    def trees(self) -> list[Row]:
        """One (`tree`, `depth`) row per tree, sorted by tree index."""
        by_tree = self.subtrees.groupBy(F.shiftright("node", PATH_BITS).alias("tree"))
        return sorted(by_tree.agg(F.max("depth").alias("depth")).collect())

    def probabilities(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add class probabilities averaged over the trees. Rows with equal bins are scored once."""
        rules = self.rules
        top_splits = self.crown
        join_key = unique_column_name("_codes", df.columns)
        binned_df = df.withColumn(join_key, rules.bins.codes(feature_entries(df)))
        distinct_df = checkpoint(
            binned_df.select(F.col(join_key).alias("codes")).distinct()
        )
        n_rows = distinct_df.count()
        blocks = _blocks(distinct_df.repartition(_n_readers(n_rows), "codes"))

        n_visits = n_rows * rules.n_trees
        schema = "node bigint, block bigint, codes binary"
        routed_df = _map_records(
            blocks, partial(_route_to_subtrees, rules, top_splits), schema
        )
        scoring_df = self.subtrees.unionByName(routed_df, allowMissingColumns=True)
        # Spread a large forest over enough tasks even when there are few rows to score.
        workload = max(n_visits, len(top_splits) * VISITS_PER_TASK // SUBTREES_PER_TASK)
        # Nulls sort first, so each subtree precedes its routed rows and each block its votes.
        scoring_df = _repartition_by_key(scoring_df, workload, "node", "block")
        votes = _map_records(
            scoring_df,
            partial(_predict_subtrees, rules),
            "block bigint, node bigint, votes binary",
        )
        blocks_and_votes = blocks.unionByName(votes, allowMissingColumns=True)
        scores = _repartition_by_key(
            blocks_and_votes, n_visits, "block", "node"
        ).mapInArrow(
            lambda batches: _count_votes(rules, top_splits, _iter_records(batches)),
            "codes array<bigint>, shares array<double>",
        )
        scores = materialize(scores).toDF(join_key, output_column)
        n_bytes = n_rows * (
            ROW_OVERHEAD_BYTES + 8 * (6 + rules.bins.n_words + rules.n_classes)
        )
        if n_rows > MAX_BROADCAST_SCORES:
            # Scores compress so well that Spark would auto-broadcast them without the merge hint.
            scores, n_bytes = scores.hint("merge"), inf
        return lookup(binned_df, scores, join_key, n_bytes=n_bytes).drop(join_key)

    def save(self, folder: ResultFolder) -> None:
        """Write the `subtrees`, `crown` and `rules` tables."""
        folder.write("subtrees", self.subtrees)
        split_rows = [(node, *split) for node, split in self.crown.items()]
        folder.write(
            "crown", create_local_df(folder.spark, split_rows, _TOP_SPLITS_SCHEMA)
        )
        options = (
            getattr(self.rules, name)
            for name in to_struct_type(_RULES_SCHEMA).names[1:]
        )
        rule_rows = [(self.rules.bins.thresholds, *options)]
        folder.write("rules", create_local_df(folder.spark, rule_rows, _RULES_SCHEMA))

    @classmethod
    def load(cls, folder: ResultFolder) -> "ForestTrees":
        """Load a forest written by `save`."""
        thresholds, *options = folder.read("rules").first()
        top_splits = {
            node: tuple(split) for node, *split in folder.read("crown").collect()
        }
        return cls(
            TreeRules(Bins(thresholds), *options), top_splits, folder.read("subtrees")
        )


def _grow_top_levels(
    blocks: DataFrame, rules: TreeRules, n_rows: int
) -> tuple[Splits, list, dict]:
    """Split all large nodes. Return the splits, leaf rows and sizes of the remaining nodes."""
    row_size = max(rules.n_drawn * rules.n_classes, rules.bins.n_words)
    max_rows = min(MAX_SUBTREE_ROWS, MAX_TASK_COUNTS // row_size)
    top_splits, leaves, small_nodes = {}, {}, {}
    # Always treat roots as large so that no single task holds the whole dataset.
    large_nodes = {root_of(tree): n_rows for tree in range(rules.n_trees)}
    while large_nodes:
        schema = "node bigint, cells binary, weights binary"
        histograms = _map_records(
            blocks, partial(_build_histograms, rules, top_splits, large_nodes), schema
        )
        shuffled_df = _repartition_by_key(
            histograms,
            len(large_nodes) * _n_readers(n_rows) * rules.bins.n_bins,
            "node",
        )
        schema = f"{_TOP_SPLITS_SCHEMA}, sides array<array<bigint>>"
        best_splits = _map_records(
            shuffled_df, partial(_choose_splits, rules), schema
        ).collect()
        # On a tiny dataset, a tree's bootstrap sample may be empty.
        leaves |= dict.fromkeys(
            set(large_nodes) - {row.node for row in best_splits}, [0] * rules.n_classes
        )
        large_nodes = {}
        for node, feature, last_bin, child_counts in best_splits:
            if feature == LEAF:
                leaves[node] = child_counts[1]
                continue
            top_splits[node] = feature, last_bin
            for child, counts in enumerate(child_counts, start=left_child(node)):
                if rules.may_split(np.array(counts), depth_of(child)):
                    (large_nodes if sum(counts) > max_rows else small_nodes)[child] = (
                        sum(counts)
                    )
                else:
                    leaves[child] = counts
    leaf_marker = np.full(2, LEAF, np.int32).tobytes()
    leaf_rows = [
        (n, depth_of(n), leaf_marker, np.int64(counts).tobytes())
        for n, counts in leaves.items()
    ]
    return top_splits, leaf_rows, small_nodes


def _iter_node_samples(
    rules: TreeRules, crown: Splits, nodes: dict, blocks: Iterable[dict]
):
    """Yield (node, codes, sampled row indices, labels, weights) per block and node in `nodes`."""
    trees = sorted({node >> PATH_BITS for node in nodes})
    for block in blocks:
        codes = _codes(rules, [block])
        labels = _concat_buffers([block], "labels", np.int32)
        for tree in trees:
            weights = rules.bootstrap(tree, block["block"] + np.arange(len(labels)))
            for node, rows in rules.descend(
                crown, tree, codes, np.flatnonzero(weights > 0)
            ):
                if node in nodes:
                    yield node, codes, rows, labels, weights


def _build_histograms(
    rules: TreeRules, crown: Splits, nodes: dict, blocks: Iterable[dict]
):
    for node, codes, rows, *sample in _iter_node_samples(rules, crown, nodes, blocks):
        yield node, *rules.histogram(
            np.array([node]), np.zeros_like(rows), codes, rows, *sample
        )


def _choose_splits(rules: TreeRules, histograms: Iterable[dict]):
    for node, partial_histograms in groupby(histograms, itemgetter("node")):
        weights = np.zeros(
            rules.n_drawn * rules.bins.n_bins * rules.n_classes, np.int64
        )
        for hist in partial_histograms:
            weights[_concat_buffers([hist], "cells", np.int64)] += _concat_buffers(
                [hist], "weights", np.int64
            )
        cells = np.flatnonzero(weights)
        best_split = rules.choose(np.array([node]), cells, weights[cells])
        yield node, *(values[0].tolist() for values in best_split)


def _emit_node_samples(
    rules: TreeRules, crown: Splits, nodes: dict, blocks: Iterable[dict]
):
    label_dtype = np.min_scalar_type(rules.n_classes)
    for node, codes, rows, labels, weights in _iter_node_samples(
        rules, crown, nodes, blocks
    ):
        yield node, codes.take(rows, axis=0), labels[rows].astype(label_dtype), weights[
            rows
        ]


def _grow_subtrees(rules: TreeRules, parcels: Iterable[dict]):
    for node, group in groupby(parcels, itemgetter("node")):
        records = list(group)
        labels = _concat_buffers(records, "labels", np.min_scalar_type(rules.n_classes))
        yield node, *rules.grow(
            node,
            _codes(rules, records),
            labels,
            _concat_buffers(records, "weights", np.uint8),
        )


def _iter_frontier_rows(
    rules: TreeRules, crown: Splits, codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for tree in range(rules.n_trees):
        yield from rules.descend(crown, tree, codes, np.arange(len(codes)))


def _route_to_subtrees(rules: TreeRules, crown: Splits, blocks: Iterable[dict]):
    for block in blocks:
        codes = _codes(rules, [block])
        for node, rows in _iter_frontier_rows(rules, crown, codes):
            yield node, block["block"], codes.take(rows, axis=0)


def _predict_subtrees(rules: TreeRules, records: Iterable[dict]):
    for node, group in groupby(records, itemgetter("node")):
        subtree = [next(group)]
        splits = _concat_buffers(subtree, "splits", np.int32).reshape(-1, 2)
        counts = _concat_buffers(subtree, "counts", np.int64).reshape(
            -1, rules.n_classes
        )
        for batch in _batch_by_size(
            group, lambda record: len(record["codes"]) * rules.n_classes
        ):
            end_offsets = np.cumsum([len(_codes(rules, [record])) for record in batch])
            votes = rules.vote(splits, counts, _codes(rules, batch))
            for record, record_votes in zip(batch, np.split(votes, end_offsets)):
                yield record["block"], node, record_votes


def _count_votes(rules: TreeRules, crown: Splits, records: Iterable[dict]):
    """Aggregate each block's votes into class probabilities.

    Votes arrive in `_iter_frontier_rows` order, so they do not need to carry row indices.
    """
    for _, group in groupby(records, itemgetter("block")):
        codes = _codes(rules, [next(group)])
        votes = np.zeros((len(codes), rules.n_classes))
        for (_, rows), record in zip(
            _iter_frontier_rows(rules, crown, codes), group, strict=True
        ):
            node_votes = _concat_buffers([record], "votes", np.float32).reshape(
                len(rows), rules.n_classes
            )
            votes[rows] = votes.take(rows, axis=0) + node_votes
        votes[~votes.any(axis=1), 0] = 1
        probabilities = votes / votes.sum(axis=1, keepdims=True)
        yield pa.record_batch(
            {"codes": to_arrow(codes), "shares": to_arrow(probabilities)}
        )


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack the `codes` and optional `label` of consecutive rows into binary block records.

    The `block` column holds the ID of the block's first row.
    """

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.concat_batches, _batch_by_size(batches, lambda batch: batch.nbytes)
        ):
            labels = (
                chunk["label"].to_numpy().tobytes()
                if "label" in chunk.schema.names
                else b""
            )
            codes = to_matrix(chunk["codes"]).tobytes()
            yield pa.record_batch(
                {"block": chunk["row"][:1], "codes": [codes], "labels": [labels]}
            )

    indexed_df = rows.withColumn("row", F.monotonically_increasing_id()).drop("key")
    return checkpoint(
        indexed_df.mapInArrow(pack_blocks, "block bigint, codes binary, labels binary")
    )


def _n_readers(n_rows: int) -> int:
    return max(round(sqrt(n_rows / 2000)), ceil(n_rows / VISITS_PER_TASK), 2)


def _repartition_by_key(
    records: DataFrame, n_visits: int, key: str, *order: str
) -> DataFrame:
    """Repartition by `key` and sort each partition by `key` and `order`.

    An explicit partition count stops Spark from coalescing compute-heavy partitions.
    """
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(ceil(n_visits / MAX_SUBTREE_ROWS), 2 * n_cores)
    n_partitions = max(min_partitions, ceil(n_visits / VISITS_PER_TASK), 2)
    return records.repartition(n_partitions, key).sortWithinPartitions(key, *order)


def _map_records(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Stream each partition through `func`, serializing arrays in its output tuples to bytes."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def estimate_bytes(result: tuple) -> int:
        return sum(getattr(value, "nbytes", ROW_OVERHEAD_BYTES) for value in result)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_by_size(func(_iter_records(batches)), estimate_bytes):
            columns = [
                [
                    value.tobytes() if isinstance(value, np.ndarray) else value
                    for value in column
                ]
                for column in zip(*results)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _batch_by_size(items: Iterable, size: Callable) -> Iterator[list]:
    """Group consecutive items into batches of roughly `BLOCK_BYTES` bytes."""
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        if (n_bytes := n_bytes + size(item)) >= BLOCK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if n_bytes:
        yield batch


def _concat_buffers(records: Sequence[dict], column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(record[column] for record in records), dtype)


def _codes(rules: TreeRules, records: Sequence[dict]) -> np.ndarray:
    return _concat_buffers(records, "codes", np.int64).reshape(-1, rules.bins.n_words)
