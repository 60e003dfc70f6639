"""Connected components of large graphs, without collecting them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.llm.rows import settle


def _pull(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Move edges to the smallest neighbour of one of their ends.

    With ``both_ways``, every node hands its larger neighbours to its smallest one;
    otherwise it hands over its smaller neighbours and itself.
    """
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = settle(seen.groupBy("a").agg(F.min("b").alias("low"))
                    .select("a", F.least("a", "low").alias("low")))
    if both_ways:
        moved = seen.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
    else:
        moved = (seen.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return settle(moved.where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) but the smallest of its component to that one.

    Alternates between both kinds of moves until nothing changes, which takes a number
    of rounds logarithmic in the longest path. Aggregation is partial before each
    shuffle, so a node with very many edges burdens no single task.
    """
    edges = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        edges = _pull(_pull(edges, True), False)
