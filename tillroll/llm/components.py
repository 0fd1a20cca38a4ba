"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``u``, ``v`` with ``least``: the smallest neighbour of ``u``, or ``u`` itself.

    The minimum is pre-aggregated before it is joined back, so a node with very
    many neighbours doesn't meet in one task.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node on an edge.

    ``edges`` has two columns of comparable values; direction, repeats, loops
    and nulls don't matter, and a node with loops only isn't listed. Each turn
    hangs every node's larger neighbours, then its smaller ones, below the
    smallest; about log(nodes) turns leave one star per component. Turns are
    saved as tables, so a lost executor repeats one turn at most.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(f"`{a}` is not null and `{b}` is not null and u != v").distinct())
    edges, before = checkpointed(edges), None
    while True:
        count = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if count == before or not count[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = count
        both = edges.union(edges.select("v", "u"))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        found = _smallest(large)
        small = found.select("u", F.col("least").alias("v")).union(found.select("v", "least"))
        edges = checkpointed(small.where("u != v").distinct())
