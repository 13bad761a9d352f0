"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): every node above the smallest of its component, as (node, component).

    Alternates two steps that hang nodes on their smallest neighbour (large star, small star) until
    nothing changes, which takes a number of rounds that grows with the logarithm of the graph.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = smallest(both).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.distinct(), "components")
        small = large.join(smallest(large), "a")
        last, edges = edges, materialize(
            small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).distinct(),
            "components",
        )
        discard(large, *([last] if before is not None else []))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
