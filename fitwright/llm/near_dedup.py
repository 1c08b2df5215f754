"""Find near duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document gets a signature of MinHash tokens. Two documents match at any position with a
probability equal to their Jaccard similarity. Each tree node samples signature positions at random
and partitions its documents into child nodes by their tokens at those positions. Small nodes are
compared exhaustively, first on tokens and then on full shingle sets, so that text is shuffled only
for likely duplicates. Multiple independent trees are used to reach the target recall.

A large cluster of near duplicates would never split, regardless of depth. Oversized nodes are
therefore first linked within random slices. A node then counts as small once few of its documents
are outside its largest known component. Only those documents can still change the result, and each
is compared with every other member.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.components import connected_components
from fitwright.llm.shingle_sets import (
    N_TOKENS,
    SKETCH_SCHEMA,
    min_matching_tokens,
    link_groups,
    screen_groups,
    sketch,
)
from fitwright.llm.tasks import (
    select_id_and_text,
    join_summary,
    map_small_groups,
    map_texts,
    checkpoint_to_storage,
)
from fitwright.operators.lookups import lookup
from fitwright.operators.ordering import top_k_per_group

# Each tree level costs a Spark job, so a level extends the path by several tokens at once.
_TOKENS_PER_LEVEL = 2
# Fraction of the false-negative budget allocated to token screening.
_SCREENING_SHARE = 1e-4
_EDGE_SCHEMA = "doc_id bigint, linked_id bigint"


@dataclass(frozen=True)
class ChosenPathJoin:
    """A chosen-path set similarity join and its parameters.

    `recall` is the probability that a pair at the threshold still shares a node at the deepest
    level. More similar pairs, and the many pairs resolved at earlier levels, are far less likely
    to be missed. A node is small if it has at most `leaf_docs` documents and `leaf_bytes` of text.
    Nodes still oversized after `max_levels` are compared exhaustively, in tiles of that size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_levels: int = 6
    leaf_docs: int = 512
    leaf_bytes: int = 2 * 2**20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("expected a threshold in (0, 1] and a recall in (0, 1)")
        if (
            min(self.shingle_words, self.max_levels, self.leaf_docs, self.leaf_bytes)
            < 1
        ):
            raise ValueError("sizes and levels must be at least 1")

    @property
    def _children(self) -> float:
        """Branching factor at which a pair at the threshold shares one child on average."""
        return self.threshold**-_TOKENS_PER_LEVEL

    def count_trees(self) -> int:
        """Return the number of trees needed for `recall`, using a branching process model."""
        whole, fraction = divmod(self._children, 1)
        survival_prob = 1 / self._children
        for _ in range(self.max_levels - 1):
            survival_prob = (
                1 - (1 - survival_prob) ** whole * (1 - fraction * survival_prob)
            ) / self._children
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall, 1 - survival_prob))
        )

    def components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `connected_components` of distinct sets, given as `SKETCH_SCHEMA` rows."""
        load = F.greatest("n_bytes", F.lit(-(-self.leaf_bytes // self.leaf_docs)))
        members = self._roots(sketches.withColumn("load", load))
        known_components = self._link_crowds(members, texts)
        members = members.drop("node_load").join(known_components, "doc_id", "left")
        members = members.withColumn("component_id", F.nvl("component_id", "doc_id"))

        leaves = []
        for level in range(1, self.max_levels + 1):
            with_stats = checkpoint_to_storage(
                join_summary(members, self._census(members), "node")
            )
            is_leaf = (F.col("outer_slices") == 1) | F.lit(level == self.max_levels)
            leaves.append(with_stats.filter(is_leaf))
            if with_stats.filter(~is_leaf).isEmpty():
                break
            oversized = with_stats.filter(~is_leaf).select(*members.columns)
            members = checkpoint_to_storage(
                self._branch(_join_wide_column(sketches, "tokens", oversized))
            )
        candidates = self._screen(
            self._tiles(reduce(DataFrame.unionByName, leaves)), sketches
        )
        return connected_components(
            self._compare(candidates, texts).union(known_components)
        )

    def _roots(self, sketches: DataFrame) -> DataFrame:
        """Build the first level of every tree, dropping single-document nodes."""
        positions = np.random.default_rng(self.seed).permutation(N_TOKENS)
        positions = np.resize(
            positions, (self.count_trees(), _TOKENS_PER_LEVEL)
        ).tolist()
        nodes = [
            _hash_child_path(F.lit(tree), map(F.lit, indices))
            for tree, indices in enumerate(positions)
        ]
        members = sketches.select(
            "doc_id", "load", F.explode(F.array(*nodes)).alias("node")
        )
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("n_rows"), F.sum("load").alias("node_load")
        )
        return checkpoint_to_storage(
            join_summary(members, node_stats.filter("n_rows > 1"), "node")
        )

    def _branch(self, members: DataFrame) -> DataFrame:
        """Assign members to child nodes, using the parent's hash to sample token positions."""
        draw = F.pmod(F.xxhash64("node", F.lit(self.seed)), F.lit(2**20)) / 2**20
        n_selections = F.floor(draw + self._children).cast("int")
        selected = members.withColumn(
            "selection", F.explode(F.sequence(F.lit(1), n_selections))
        )
        path = F.xxhash64("node", "selection")
        positions = (
            F.pmod(F.hash(path, F.lit(i)), F.lit(N_TOKENS))
            for i in range(_TOKENS_PER_LEVEL)
        )
        return selected.withColumn("node", _hash_child_path(path, positions)).drop(
            "selection", "tokens"
        )

    def _link_crowds(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find components in random slices of oversized nodes, up to two slices per document."""
        member_hash = F.xxhash64("node", "doc_id")
        oversized = members.filter(F.col("node_load") > self.leaf_bytes)
        if oversized.isEmpty():
            return oversized.select(
                "doc_id", F.col("doc_id").alias("component_id")
            ).limit(0)
        sampled = top_k_per_group(oversized, ["doc_id"], [member_hash], 2, "choice")
        tile = F.xxhash64("node", F.pmod(member_hash, self._slices(F.col("node_load"))))
        return connected_components(
            self._compare(sampled.withColumn("tile", tile), texts)
        )

    def _slices(self, load: Column) -> Column:
        return F.ceil(load / self.leaf_bytes)

    def _census(self, members: DataFrame) -> DataFrame:
        """Return each node's largest component and the slice counts inside and outside it.

        Nodes with a single component are dropped.
        """
        components = members.groupBy("node", "component_id").agg(
            F.count("*").alias("n_rows"), F.sum("load").alias("load")
        )
        node_stats = components.groupBy("node").agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.struct("load", "component_id"))["component_id"].alias("largest_id"),
            self._slices(F.max("load")).alias("inner_slices"),
            self._slices(F.sum("load") - F.max("load")).alias("outer_slices"),
        )
        return node_stats.filter("outer_slices > 0")

    def _tiles(self, leaves: DataFrame) -> DataFrame:
        """Pair each slice outside a leaf's largest component with every other slice in the leaf."""
        doc_hash = F.xxhash64("doc_id")
        n_outer = F.col("outer_slices")
        n_inner = F.col("inner_slices")
        in_largest = F.col("component_id") == F.col("largest_id")
        slice_id = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
            F.pmod(doc_hash, n_outer)
        )
        n_partners = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
        partner_id = F.explode(F.sequence(F.lit(0), n_partners - 1))
        paired = leaves.select(
            "doc_id", "node", slice_id.alias("own"), partner_id.alias("partner")
        )
        tile = F.xxhash64(
            "node", F.least("own", "partner"), F.greatest("own", "partner")
        )
        return paired.filter("own != partner").withColumn("tile", tile)

    def _screen(self, tiles: DataFrame, sketches: DataFrame) -> DataFrame:
        """Find candidate groups in each tile by token overlap, deduplicated across trees."""
        min_shared = min_matching_tokens(
            self.threshold, (1 - self.recall) * _SCREENING_SHARE
        )
        with_tokens = _join_wide_column(
            sketches, "token_bytes", tiles.select("tile", "doc_id")
        )
        screen_fn = partial(screen_groups, min_shared=min_shared)
        groups = map_small_groups(
            with_tokens, "tile", screen_fn, "ids array<bigint>"
        ).distinct()
        return groups.select(
            F.xxhash64("ids").alias("tile"), F.explode("ids").alias("doc_id")
        )

    def _compare(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges that span each tile's components, verified on the full shingle sets."""
        with_text = _join_wide_column(texts, "text", tiles.select("tile", "doc_id"))
        exact_threshold = Fraction(self.threshold).limit_denominator(10**6)
        link_fn = partial(
            link_groups, width=self.shingle_words, threshold=exact_threshold
        )
        return map_small_groups(with_text, "tile", link_fn, _EDGE_SCHEMA)


def find_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept per document.

    Each document is represented by its set of word shingles, with ASCII letters lowercased. Two
    documents are linked if their Jaccard similarity is at least the threshold. component_id is the
    smallest id in the connected component, and that document is kept. Identical sets are
    deduplicated before the join, so they need no comparisons.

    A text shorter than one shingle counts as a single shingle. Null texts and texts without words
    are never linked. Duplicate rows get the same result, rows with a null id are dropped, other
    columns are ignored, and empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    sketch_fn = partial(sketch, width=join.shingle_words, seed=join.seed)
    sketches = checkpoint_to_storage(map_texts(texts, sketch_fn, SKETCH_SCHEMA))
    non_empty = sketches.filter("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    sizes = sketches.select("doc_id", "n_shingles", "digest")
    canonical_ids = join_summary(
        sizes, groups.filter("n_rows > 1"), "digest", "left"
    ).drop("digest")
    canonical_ids = checkpoint_to_storage(
        canonical_ids.withColumn("first_id", F.nvl("first_id", "doc_id"))
    )

    duplicate_ids = canonical_ids.filter("doc_id != first_id").select("doc_id")
    components = join.components(
        lookup(non_empty, duplicate_ids, "doc_id", "left_anti"), texts
    )
    labeled = lookup(
        canonical_ids, components.withColumnRenamed("doc_id", "first_id"), "first_id"
    )
    component_id = F.nvl("component_id", "first_id")
    is_kept = (F.col("doc_id") == component_id).alias("kept")
    return labeled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def _join_wide_column(table: DataFrame, column_name: str, keys: DataFrame) -> DataFrame:
    """Join a wide column onto `keys` by doc_id. `table` is shuffled only if `keys` is large."""
    return lookup(
        table.select("doc_id", column_name),
        checkpoint_to_storage(keys.distinct()),
        "doc_id",
        "inner",
    )


def _hash_child_path(path: Column, positions) -> Column:
    return F.xxhash64(path, *(F.get("tokens", position) for position in positions))
