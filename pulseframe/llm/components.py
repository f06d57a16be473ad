"""Connected components of a graph whose edges are spread over the cluster.

Alternates two contractions until nothing changes: every node links its larger
neighbours to its smallest neighbour, then its smaller neighbours (and itself)
to the smallest of them. Chains halve in length each time, so the number of
rounds grows with the logarithm of the longest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch


def _downward(df: DataFrame) -> DataFrame:
    return df.filter("node <> toward").distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("toward").alias("node"), F.col("node").alias("toward")))
    smallest = both.groupBy("node").agg(F.least(F.min("toward"), F.col("node")).alias("least"))
    # Only nodes with a smaller neighbour move anything; centres of finished stars stay as they are.
    moving = smallest.filter("least < node").withColumnRenamed("node", "toward")
    moved = edges.join(moving, "toward", "left").select("node", F.coalesce("least", "toward").alias("toward"))
    return _downward(moved)


def _link_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("toward").alias("least"), F.count(F.lit(1)).alias("degree"))
    spread = edges.join(smallest.filter("degree > 1").drop("degree"), "node")
    return _downward(
        smallest.select("node", F.col("least").alias("toward")).unionByName(
            spread.select(F.col("toward").alias("node"), F.col("least").alias("toward"))
        )
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, toward))")).first())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges may repeat, run both ways or join a node to itself; edges with a null end are ignored.
    A node whose only edge is to itself is left out.
    """
    ordered = edges.filter("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("toward")
    )
    current = scratch.keep(_downward(ordered), "edges")
    before = _state(current)
    while before[0]:
        following = scratch.keep(_link_smaller(_link_larger(current)), "edges")
        scratch.drop(current)
        current, after = following, _state(following)
        if after == before:
            break
        before = after
    members = current.select("node", F.col("toward").alias("component"))
    centres = current.select(F.col("toward").alias("node"), F.col("toward").alias("component")).distinct()
    return members.unionByName(centres)
