"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import checkpointed


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Paths shorten by a factor each time, so the number of steps
    grows with the logarithm of the longest path. Each step is written, which cuts the lineage.
    Links with a null end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = checkpointed(edges, "links")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a")
            .where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", "low"))
            .distinct()
        )
        edges = checkpointed(small, "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select("b", F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
