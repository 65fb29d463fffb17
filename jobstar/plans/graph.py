"""Connected components, and skill clusters: components of the requirement co-occurrence graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.plans.reports import requirement_cooccurrence
from jobstar.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (smallest node of its component) for every node on an edge.

    Each round hangs a node's larger neighbours, then its smaller ones, on its smallest
    neighbour. Paths shrink to stars in a number of rounds that grows with the logarithm of
    their length, and the rounds go on until no edge changes. Every round is written to the
    shared folder, so the lineage stays short. Edges from a node to itself keep that node.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = materialize(given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "graph-edges")
    alone = links.where(F.col("u") == F.col("v")).select("u")
    links = links.where(F.col("u") != F.col("v"))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(links.select(F.col("v").alias("a"), F.col("u").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("u"), F.col("m").alias("v")).distinct()
        lower = hung.groupBy("u").agg(F.min("v").alias("m"))
        links = materialize(hung.join(lower, "u")
                            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                            .where(F.col("u") != F.col("v")).distinct(), "graph-edges")
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select("v").unionByName(alone.withColumnRenamed("u", "v")).distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(roots.join(nodes.select("node"), "node", "left_anti"))


def skill_clusters(marts: Mapping[str, DataFrame], min_jobs: int = 20) -> DataFrame:
    """Requirement families: components of the graph joining requirements asked for
    together by at least ``min_jobs`` distinct jobs."""
    edges = requirement_cooccurrence(marts, min_jobs).select(F.col("requirement_a").alias("src"),
                                                            F.col("requirement_b").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("requirement_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))
