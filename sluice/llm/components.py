"""Connected components of a graph given by its edges, in Spark joins and aggregates.

Each round first ties every node's larger neighbours to its smallest neighbour, then every node's
smaller neighbours to the smallest of them. The number of rounds grows with the logarithm of the
longest chain. Every round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (columns ``a`` and ``b``), where the
    component is its smallest node. Edges may repeat, point either way or join a node to itself."""
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()
    current = edges.filter("a != b")
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        following = stored(small.distinct(), "edges")
        if not _differs(current, following):
            return nodes.join(following.withColumnRenamed("a", "node"), "node", "left").select(
                "node", F.coalesce("b", "node").alias("component"))
        current = following


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of edges differ, by their sizes and the sums of their hashes."""
    def digest(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return digest(a) != digest(b)
