"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.tasks import join_summary, checkpoint_to_storage
from fitwright.operators.lookups import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to `component_id`, its lowest reachable ID.

    The lowest ID in each component is omitted from the output. The edge count never grows, and the
    iteration count is logarithmic in the longest path. Each node's neighbors are reduced to their
    minimum before the shuffle, and edges of high-degree nodes are split across tasks to avoid skew.
    """
    id_cols = edges.columns
    links = edges.select(
        F.greatest(*id_cols).alias("child"), F.least(*id_cols).alias("parent")
    )
    links = links.filter("child > parent")
    while True:
        links = checkpoint_to_storage(links.distinct())
        neighbors = links.toDF("parent", "other").union(links.select("parent", "child"))
        node_stats = neighbors.groupBy("parent").agg(*_min_and_count("other"))
        # A node is not yet part of a star only if it has multiple neighbors and one has a lower ID.
        unconverged = checkpoint_to_storage(
            node_stats.filter("least < parent and n_rows > 1")
        )
        if unconverged.isEmpty():
            return links.toDF("doc_id", "component_id")
        # Large-star: reconnect each unconverged node's larger neighbors to its minimum neighbor.
        links = lookup(links, unconverged, "parent", frequency="n_rows")
        links = links.select("child", F.nvl("least", "parent").alias("parent"))
        # Small-star: keep each node's minimum parent and reconnect its other parents to that one.
        min_parents = (
            links.groupBy("child").agg(*_min_and_count("parent")).filter("n_rows > 1")
        )
        links = join_summary(links, min_parents, "child", "left").select(
            F.expr("if(parent > least, parent, child)").alias("child"),
            F.nvl("least", "parent").alias("parent"),
        )


def _min_and_count(col_name: str) -> list[Column]:
    return [F.min(col_name).alias("least"), F.count("*").alias("n_rows")]
