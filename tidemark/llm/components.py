"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import GroupStats, materialize_and_coalesce

# Each step is (edge endpoint to join on, SQL for the node to relink to that endpoint's minimum neighbour).
_LARGE_STAR = ("low", "high")
_SMALL_STAR = ("high", "if(low = least, high, low)")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node, given integer edges (`a`, `b`).

    The smallest node of each component is omitted. The number of iterations grows with the
    logarithm of the component size, and no step collects a node's neighbours in a single task.
    """
    edges = links.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").filter(
        "high != low"
    )
    for join_col, relinked_node_sql in cycle((_LARGE_STAR, _SMALL_STAR)):
        edges = materialize_and_coalesce(edges.distinct())
        min_neighbours = (
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("least"), F.count("*").alias("n_rows"))
        )
        # Stop once the graph is a star forest: any node with a smaller neighbour has degree 1.
        node_stats = GroupStats(
            min_neighbours, "node", unsettled="count_if(least < node AND n_rows > 1)"
        )
        if not node_stats.measures["unsettled"]:
            return edges.toDF("node", "component")
        joined_edges = node_stats.join(
            edges.withColumn("node", F.col(join_col)), F.struct("high", "low")
        )
        edges = joined_edges.selectExpr(f"{relinked_node_sql} AS high", "least AS low")
