"""Connected components of an undirected graph, labelled by their smallest member.

Alternating star contraction: every edge points from a vertex to a smaller one, and
each round re-hangs edges under the smallest vertex in reach, first seen from the
larger neighbours and then from the smaller ones.  Rounds grow with the logarithm of
the graph's size, not with its diameter.  Both steps are a partially aggregated
minimum per vertex and an equi-join of the edges with those minima, so a hub's edges
are rows that the planner can split over tasks and never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.session import saved


def _smallest_below(edges: DataFrame, vertex: str) -> DataFrame:
    """``(vertex, low)``: the smallest vertex that each vertex of ``edges`` points to."""
    return edges.groupBy(F.col("big").alias(vertex)).agg(F.min("small").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round: hang every edge under the smallest vertex next to its lower end, then its upper end."""
    large = edges.join(_smallest_below(edges, "small"), "small", "left").select(
        "big", F.coalesce("low", "small").alias("small")
    ).distinct()
    lows = _smallest_below(large, "big")
    moved = large.join(lows, "big").where(F.col("small") != F.col("low")).select(
        F.col("small").alias("big"), F.col("low").alias("small")
    )
    return moved.unionByName(lows.withColumnRenamed("low", "small")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("big", "small")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex of ``edges`` that is not itself the smallest of its component.

    ``edges`` has ``(src, dst)`` in either direction, repeats and loops included; rows
    with a null end are no edge.  Each round is written to the checkpoint folder.
    """
    stars = saved(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small"))
        .distinct(),
        "components",
    )
    before = None
    while (now := _fingerprint(stars)) != before and now[0]:
        before = now
        stars = saved(_contract(stars), "components")
    return stars.select(F.col("big").alias("node"), F.col("small").alias("component"))


def coauthor_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(author, component)``: every vertex with the smallest vertex name in its component.

    ``vertices`` has ``node``; ``edges`` has ``(src, dst)`` and is treated as undirected.
    """
    labels = smallest_reachable(edges)
    return vertices.select("node").distinct().join(labels, "node", "left").select(
        F.col("node").alias("author"), F.coalesce("component", "node").alias("component")
    )
