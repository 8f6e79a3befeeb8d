"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.llm.store import discard, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger neighbours, or its smaller ones and itself, to the smallest of them all."""
    if larger:
        edges = edges.union(edges.select("b", "a").toDF("a", "b"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.filter("b > a" if larger else "b < a").join(smallest, "a")
    linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.union(smallest.select("a", F.col("least").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (two columns of ids): node, component.

    A component is named by its smallest node.  Null ids and links from a node to itself are passed over;
    nodes without another link aren't listed.  The number of passes grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, older = state, edges
        edges = stored(_star(_star(older, larger=True), larger=False), "links")
        discard(older)
    # Every edge now leads from a node to the smallest of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct().toDF("node", "component")
    )
