"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from salesflow.llm.frames import stage
from salesflow.operators.skew import salted_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum id reachable from it.

    The minimum node of each component is omitted. Edges point from the larger id to the smaller. In each
    iteration, a node's edge to its minimum parent advances to that parent's own (pointer jumping), and its
    other edges are reattached to that parent, until only stars remain. Path lengths halve each iteration.
    Every iteration is materialized, so losing an executor only recomputes part of one iteration.
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        min_parents = stage(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        joined = salted_join(
            edges, min_parents.toDF("parent", "above"), ["parent"], "left"
        ).join(min_parents, "node")
        ancestor = coalesce("above", "parent")
        is_min_parent = col("parent") == col("smallest")
        updated = joined.select(
            when(is_min_parent, col("node"))
            .otherwise(greatest("smallest", ancestor))
            .alias("node"),
            when(is_min_parent, ancestor)
            .otherwise(least("smallest", ancestor))
            .alias("parent"),
            (~is_min_parent | (ancestor != col("parent"))).alias("changed"),
        )
        edges = stage(
            updated.where("node != parent")
            .groupBy("node", "parent")
            .agg(F.max("changed").alias("changed"))
        )
        if edges.where("changed").isEmpty():
            return edges.select("node", col("parent").alias("component"))
