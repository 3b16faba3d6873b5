"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.frames import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `a`-`b` edges with its component: `node`, and `component`, one of
    the component's nodes.

    Each round points every node to the lowest of its neighbours and itself, merges nodes
    that point to the same one, and goes on with the edges between merged nodes. Nodes rank
    by a hash, so that long chains also shrink by a constant share each round. Only edges
    and labels are shuffled. An empty table gives an empty result; self-links give
    components of one.
    """
    ranked = lambda node: F.struct(F.xxhash64(node), F.col(node).alias("node"))
    edges = saved(edges.select("a", "b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(both.groupBy(F.col("a").alias("node")).agg(
            F.least(ranked("node"), F.min(ranked("b")))["node"].alias("next")), "labels")
        if labels is None:
            labels = step.withColumnRenamed("next", "component")
        else:
            labels = saved(
                labels.join(step.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")), "labels")
        edges = saved(
            edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("next_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("next_b")), "b")
            .where("next_a != next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct(), "edges")
    return labels
