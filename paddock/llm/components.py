"""Connected components of a graph held as a table of edges, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import discard, stored


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them.

    With ``larger_only`` only neighbours above the node move; otherwise the edges
    already point from larger to smaller and the node moves with them.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(lowest, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps that pull edges toward the smallest neighbour until every
    component is a star.  The number of rounds grows with the logarithm of the
    longest path.  Each round is written to the shared folder, so a lost
    executor replays one round only.  Self-links and repeated edges are ignored,
    except that a node with only a self-link keeps its own component.
    """
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    current = stored(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, last = state, current
        current = stored(_toward_smallest(_toward_smallest(last, True), False))
        discard(last.sparkSession, [last])
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = members.select(F.col("component").alias("node"), "component").distinct()
    named = members.unionByName(centres)
    return named.unionByName(alone.distinct().join(named, "node", "left_anti")
                             .select("node", F.col("node").alias("component")))
