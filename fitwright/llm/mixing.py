"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source whose target is 1.4 times its size needs one copy of every document and a second with
probability 0.4. Independent Bernoulli sampling would miss the target because of sampling variance.
Pivotal sampling instead randomly transfers probability between two undecided documents, preserving
their expected word counts, until one probability is 0 or 1. The other document is paired again
further up a tree reduction.

The last undecided document of a source cannot be paired and is rounded. The error matters if the
document is very large and its source is small, so the root samples several times and keeps the
result with the lowest rounding error.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from fitwright.llm.tasks import (
    Columns,
    Rows,
    select_id_and_text,
    map_small_groups,
    map_texts,
    numbers,
)
from fitwright.llm.words import Words
from fitwright.operators.lookups import lookup
from fitwright.operators.ordering import add_row_numbers
from fitwright.sources.workspace import materialize

# Probabilities this close to 0 or 1 differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-12
_ROOT_ATTEMPTS = 16
_CANDIDATE_SCHEMA = "doc_id bigint, source_no bigint, size bigint, node bigint, luck bigint, chance double"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, repeating `cycle` over sources by code point, nulls last."""
    sources = (
        select_id_and_text(docs, "source")
        .select(F.col("source").cast("string"))
        .distinct()
    )
    numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight = F.get(weights, (F.col("place") % len(cycle)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return a per-document plan: doc_id, source, size, source_size, target, copies and taken.

    Sizes are word counts. The budget, `budget_share` of all words, is allocated by `weights` (rows
    of source and weight). Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed to the other sources. Documents are sampled whole, and a source's
    sampled word count is within half a document of its target. The result depends on the seed,
    not on partitioning.

    Null is treated as a regular source, and a source without a weight gets no budget. A document
    without words has size 0 and no copies. Duplicate rows are sampled as separate documents. Rows
    with a null id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if budget_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("expected budget_share >= 0, max_copies >= 1 and fan_in >= 2")
    texts = select_id_and_text(docs, F.col("source").cast("string").alias("source"))
    sizes = materialize(
        map_texts(texts, _count_words, "doc_id bigint, source string, size bigint")
    )
    sources = _with_targets(_source_table(sizes, weights), budget_share, max_copies)

    rate = F.least(
        F.nvl(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(max_copies)
    )
    sources = sources.withColumn("rate", rate)
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    candidates = lookup(
        _with_join_key(sizes).drop("source"), _with_join_key(sources), "key"
    ).select(
        "doc_id",
        "source_no",
        "size",
        F.pmod(doc_hash, F.ceil(F.col("n_docs") / fan_in)).alias("node"),
        doc_hash.alias("luck"),
        (F.col("rate") % 1).alias("chance"),
    )
    max_source_docs = sources.agg(F.max("n_docs")).first()[0] or 0
    sampled = lookup(
        _round_in_tree(candidates, max_source_docs, fan_in), sources, "source_no"
    )
    sampled_copies = F.floor("rate") + F.round("chance").cast("bigint")
    copies = F.when(F.col("size") > 0, sampled_copies).otherwise(0)
    return sampled.select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, copy_column: str = "copy_no"
) -> DataFrame:
    """Replicate each document as specified by `plan_mix`, numbering the copies from 1.

    Text is not shuffled as long as the plan is small enough to broadcast and ids are unique. Rows
    that share an id count as copies of one document. An existing `copy_column` is overwritten.
    """
    copies = plan.groupBy("doc_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n")
    )
    copies = materialize(copies.filter("copies > 0"))
    copy_counts = copies.select("doc_id", F.col("copies").alias(copy_column))
    sampled = lookup(docs.drop(copy_column), copy_counts, "doc_id", "inner")
    if not copies.filter("n > 1").isEmpty():
        sampled = sampled.dropDuplicates(["doc_id"])
    return sampled.withColumn(copy_column, F.explode(F.sequence(F.lit(1), copy_column)))


def pivotal_round_pairs(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round at least one probability in each pair to 0 or 1. Pairs are given as two rows.

    Preserves each pair's size-weighted sum and, for uniform `draws`, each probability's mean.
    """
    mass = probs * sizes
    capacity = (1 - probs) * sizes
    gain = np.minimum(capacity[0], mass[1])
    loss = np.minimum(mass[0], capacity[1])
    transfer = np.where(draws * (gain + loss) < loss, gain, -loss)
    updated = probs + np.array([transfer, -transfer]) / sizes
    return np.where(
        np.abs(updated - np.round(updated)) < _ROUNDING_TOLERANCE,
        np.round(updated),
        updated,
    )


def _count_words(rows: Rows) -> Columns:
    sizes = Words.split(rows["text"]).counts
    return {"doc_id": rows["doc_id"], "source": rows["source"], "size": sizes}


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key derived from the source column."""
    return df.withColumn("key", F.nvl(F.concat(F.lit("="), F.col("source")), F.lit("")))


def _source_table(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = (
        _with_join_key(weights)
        .groupBy("key")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = _with_join_key(totals).join(source_weights, "key", "left").drop("key")
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    return materialize(
        add_row_numbers(sources, [F.asc_nulls_last("source")], "source_no")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add target word counts by water-filling: uncapped sources share the remainder by weight."""
    cap = (max_copies * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        remaining = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        updated = sources.agg(F.try_divide(remaining, uncapped_weight)).first()[0]
        if updated is None or updated <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = updated


def _round_in_tree(candidates: DataFrame, n_rows: int, fan_in: int) -> DataFrame:
    """Round all but at most one probability per source using a tree reduction.

    Each node processes about `fan_in` rows and passes at most one undecided row to its parent.
    """
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    levels = []
    while True:
        keyed = candidates.withColumn("group", F.xxhash64("source_no", "node"))
        n_rows = -(-n_rows // fan_in)
        salts = range(len(levels), len(levels) + (_ROOT_ATTEMPTS if n_rows <= 1 else 1))
        rounded = map_small_groups(
            keyed, "group", partial(_round_nodes, salts=salts), _CANDIDATE_SCHEMA
        )
        if n_rows <= 1:
            return reduce(DataFrame.union, levels, rounded)
        rounded = materialize(rounded)
        levels.append(rounded.filter(~is_undecided))
        candidates = rounded.filter(is_undecided).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )


def _round_nodes(rows: Rows, _: np.ndarray, salts: Sequence[int]) -> Columns:
    """Sample once per salt and keep each node's result with the lowest rounding error."""
    names = ("source_no", "node", "size", "luck", "chance", "doc_id")
    rows = rows.sort_by([(name, "descending") for name in names])
    columns = {name: numbers(rows, name) for name in names}
    nodes = parent_indices(run_offsets(columns["source_no"], columns["node"]))
    sizes = columns["size"]
    hashes = columns["luck"].view(np.uint64)
    probs = np.where(sizes > 0, columns["chance"], 0.0)
    trials = np.array(
        [
            _run_pivotal_sampling(probs.copy(), sizes, nodes, mix64(hashes + salt))
            for salt in salts
        ]
    )
    errors = [
        np.bincount(nodes, np.abs(trial - trial.round()) * sizes) for trial in trials
    ]
    return columns | {
        "chance": trials[np.argmin(errors, axis=0)[nodes], np.arange(len(rows))]
    }


def _run_pivotal_sampling(
    probs: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Round pairs of rows adjacent in size until each node has at most one undecided row."""
    while True:
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        positions = concat_ranges(0, np.diff(run_offsets(nodes[undecided])))
        right_indices = np.flatnonzero(positions % 2)
        if not len(right_indices):
            return probs
        pairs = undecided[np.array([right_indices - 1, right_indices])]
        draws = mix64(hashes[pairs[0]] * GOLDEN_GAMMA + hashes[pairs[1]]) / 2.0**64
        probs[pairs] = pivotal_round_pairs(probs[pairs], sizes[pairs], draws)
