"""Connected components of an undirected graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b) with the smallest vertex it can reach.

    Alternates two steps until no edge changes: first every larger neighbour of a
    vertex, then every smaller one, is tied to the smallest vertex of the
    neighbourhood. The number of rounds grows with the logarithm of the longest
    path. Each round is a written table; only a row count and a checksum reach
    the caller. Returns (vertex, component) for vertices that have an edge to
    another vertex; rows with a null end and loops are ignored.
    """
    edges = written(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.filter("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = written(smaller.filter("a != b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
