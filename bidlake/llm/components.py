"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.llm.storage import written


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them, the node itself included.

    larger_only moves the neighbours above the node; otherwise those below it and
    the node move. Both keep the components as they are.
    """
    near = edges.union(edges.select("b", "a")).toDF("a", "b") if larger_only else edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every node of links (a, b); root is the least id it can reach.

    Each pass halves the distance of nodes to their root at least, so the number
    of passes grows with the logarithm of a component's size. Links of a node to itself, repeated
    links and nulls are ignored; without links the result is empty.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        edges = written(_towards_least(_towards_least(edges, True), False), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
