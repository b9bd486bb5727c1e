"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import work_dir


def link_to_smallest(edges: DataFrame) -> DataFrame:
    """Per node ``u`` of edges (u, v): link its neighbours to the smallest of them and itself.

    The smallest ones are stored before the join: Spark splits a hub's edges
    only if neither side comes straight from an aggregation by the join's key.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")).checkpoint()
    linked = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(low.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two columns of one type with a node id in each; nulls are
    ignored.  Returns ``node`` and ``component``, the smallest id that it can
    reach.  Alternates two steps until nothing changes: every node links its
    larger neighbours to its smallest one, then its smaller neighbours.  Each
    step is an aggregation and a join, so a hub's edges are combined within
    tasks and its join partition can be split.  Both are checkpointed in the
    shared folder in every step.
    """
    work_dir(edges.sparkSession)
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = link_to_smallest(both).where("u > v").distinct().checkpoint()
        edges = link_to_smallest(larger).where("u > v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
