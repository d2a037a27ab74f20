"""Rank estimates from random walks, for graphs too large for many full rounds.

The ranking's fixed point ``r = (1 - d) + d * M r`` (M spreading a node's rank evenly over
its out-edges) equals ``(1 - d)`` times the expected number of visits to a node by walks
started at every ranked node, when each step stops with probability ``1 - d`` and otherwise
follows a uniformly chosen out-edge.

Nodes that lose their rank are taken out first: those that no chain of links from a cycle
reaches.  The others keep their original out-degrees.  Walkers are not rows.  Each node holds a
number of them, and a step sends an edge its share, rounded up or down at random so that it is
right on average.  A step thus costs as much as the edges that still carry walkers.  Its joins are
shuffled ones: a broadcast would pass the walkers through the driver again in each of many steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.session import checkpointed, saved

WALKS_PER_NODE = 1000
DAMPING = 0.85


def lasting_nodes(edges: DataFrame) -> DataFrame:
    """``(node)``: the nodes that keep a rank however many rounds are run."""
    linked = saved(edges.select(F.col("dst").alias("node")).distinct(), "lasting-nodes")
    while True:
        from_linked = edges.join(linked.withColumnRenamed("node", "src").hint("merge"), "src", "left_semi")
        still = saved(from_linked.select(F.col("dst").alias("node")).distinct(), "lasting-nodes")
        if still.count() == linked.count():
            return still
        linked = still


def sampled_pagerank(
    edges: DataFrame, walks: int = WALKS_PER_NODE, damping: float = DAMPING, seed: int = 17
) -> DataFrame:
    """``(node, rank)``: walk-based estimates of the ranking's fixed point, for the nodes that keep a rank."""
    d = float(damping)
    if not 0.0 <= d < 1.0:
        raise ValueError(f"damping must lie in [0, 1), got {damping}")
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    nodes = lasting_nodes(edges)
    kept = saved(
        edges.join(degrees.hint("merge"), "src").join(nodes.withColumnRenamed("node", "src").hint("merge"), "src", "left_semi"), "walk-edges"
    )
    standing = nodes.withColumn("walkers", F.lit(int(walks)).cast("long"))
    visits = standing
    step = 0
    while not standing.isEmpty():
        step += 1
        share = F.floor(F.col("walkers") * F.lit(d) / F.col("degree") + F.rand(seed + step)).cast("long")
        sent = kept.join(standing.withColumnRenamed("node", "src").hint("merge"), "src").select(F.col("dst").alias("node"), share.alias("walkers"))
        standing = checkpointed(sent.where(F.col("walkers") > 0).groupBy("node").agg(F.sum("walkers").alias("walkers")))
        visits = checkpointed(visits.unionByName(standing).groupBy("node").agg(F.sum("walkers").alias("walkers")))
    return visits.select("node", (F.lit(1.0 - d) * F.col("walkers") / F.lit(float(walks))).alias("rank"))
