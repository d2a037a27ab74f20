"""Damped, unnormalised PageRank in which a node that receives nothing drops out.

The recurrence, over a set of distinct edges ``(src, dst)``::

    r[0](v)   = 1.0                                         for every node v
    r[t+1](v) = (1 - d) + d * SUM r[t](u) / outdeg(u)        over edges u -> v with a rank r[t](u)

A node with no such edge has no rank at round t+1 and never gets one back; rank that
reaches a node without out-edges is lost.  Nothing is normalised, and the round count
is exact: there is no convergence test unless :func:`pagerank_until_stable` is used.

Each round is one join of the edges with the previous ranks and one aggregation by
target.  The edges, with their out-degree attached, are hash-partitioned by source and
cached once; the rank vector is cut from its lineage with a reliable checkpoint every
few rounds, so plans stay short and a lost executor costs at most those rounds.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.operators.graph import graph_nodes
from bibrank.session import checkpoint_dir

DAMPING = 0.85
ROUNDS = 100
CHECKPOINT_EVERY = 5
# Edges per partition of the ranking loop; a round shuffles one row per edge at most.
EDGES_PER_PARTITION = 1_000_000
# Fewest partitions of the loop, so small graphs still run in parallel.
MIN_LOOP_PARTITIONS = 4
STABLE_TOLERANCE = 1e-10
MAX_ROUNDS = 1000


def _check_damping(damping: float) -> float:
    d = float(damping)
    if not 0.0 <= d <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")
    return d


def init_ranks(edges: DataFrame) -> DataFrame:
    """``(node, rank)``: every node of the graph, sinks included, at rank 1.0."""
    return graph_nodes(edges).select("node", F.lit(1.0).alias("rank"))


def degree_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(src, dst, out_degree)``, hash-partitioned by ``src``.

    One shuffle: the degree count and the join back both run on the same
    partitioning.  The degree is a double so each share is ``rank / out_degree``.
    """
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_src = edges.repartition(n, "src")
    degree = by_src.groupBy("src").agg(F.count("*").cast("double").alias("out_degree"))
    return by_src.join(degree, "src")


def join_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, rank)``: each out-link with its source's rank; unranked sources drop out."""
    return edges.join(ranks.withColumnRenamed("node", "src"), "src", "inner").select("src", "dst", "rank")


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: a ranked source's rank split equally over its out-links."""
    weighted = degree_edges(edges)
    return weighted.join(ranks.withColumnRenamed("node", "src"), "src", "inner").select(
        "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def damped_rank_sum(contributions: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(node, rank)``: contributions summed per target and damped; one completed round."""
    d = _check_damping(damping)
    teleport = 1.0 - d
    return contributions.groupBy(F.col("dst").alias("node")).agg(
        (F.lit(teleport) + F.lit(d) * F.sum("contribution")).alias("rank")
    )


def _rounds_sql(weighted_view: str, ranks_view: str, rounds: int, damping: float) -> str:
    """One statement applying ``rounds`` rounds to the ranks in ``ranks_view``.

    Each round joins the edges with the previous round's ranks (a shuffled hash join
    building on the ranks) and sums the shares per target, as one nested subquery.  ``weighted_view`` is
    ``(src, dst, out_degree)``, hash-partitioned by ``src`` like the ranks each
    round's aggregation produces, so the join needs no exchange.  (The source column
    keeps its name: renaming it before caching would hide that partitioning from the
    planner.)  A whole block of
    rounds is analysed once, instead of once per DataFrame call.
    """
    teleport = 1.0 - damping
    # Nested subqueries rather than a WITH chain: a block's frame may feed the next
    # block's statement, and plain subqueries nest where CTE definitions would not.
    query = f"SELECT node, rank FROM {ranks_view}"
    for i in range(1, rounds + 1):
        prior = f"prior_{i}"
        query = (
            f"SELECT /*+ SHUFFLE_HASH({prior}) */ w.dst AS node, "
            f"{teleport!r}D + {damping!r}D * SUM({prior}.rank / w.out_degree) AS rank "
            f"FROM {weighted_view} w JOIN ({query}) {prior} ON w.src = {prior}.node GROUP BY w.dst"
        )
    return query


class _Loop:
    """Weighted edges shared by the rounds of one ranking run, and a way to apply rounds."""

    def __init__(self, weighted: DataFrame, view: str, damping: float):
        self.weighted = weighted
        self.view = view
        self.damping = damping

    def advance(self, ranks: DataFrame, rounds: int) -> DataFrame:
        """``ranks`` after ``rounds`` more rounds, as one lazily planned frame."""
        spark = ranks.sparkSession
        start = f"bibrank_ranks_{uuid.uuid4().hex}"
        ranks.select("node", "rank").createOrReplaceTempView(start)
        try:
            return spark.sql(_rounds_sql(self.view, start, rounds, self.damping))
        finally:
            spark.catalog.dropTempView(start)


def loop_partitions(edge_count: int, parallelism: int) -> int:
    """Partitions for the ranking loop, from the size of the graph rather than a fixed setting.

    At least a few partitions (up to the cluster's parallelism) so small graphs still
    run in parallel and stay hash-partitioned; beyond that one per
    ``EDGES_PER_PARTITION`` edges.
    """
    floor = max(1, min(MIN_LOOP_PARTITIONS, parallelism))
    return max(floor, -(-int(edge_count) // EDGES_PER_PARTITION))


@contextmanager
def _loop(edges: DataFrame, damping: float):
    """Prepare the weighted edges and run the body with loop-sized shuffles.

    The edges get their out-degree once, are hash-partitioned by source into as many
    partitions as every round's aggregation produces, and are cached; a lost cache
    block is rebuilt from the (checkpointed) edges.  The shuffle setting is restored
    afterwards.
    """
    spark = edges.sparkSession
    d = _check_damping(damping)
    checkpoint_dir(spark)
    n = loop_partitions(edges.count(), spark.sparkContext.defaultParallelism)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    weighted = degree_edges(edges, n).persist()
    # Materialise the cache now: only a filled cache reports its partitioning to the
    # planner, which is what lets every round join without moving the edges.
    weighted.count()
    view = f"bibrank_edges_{uuid.uuid4().hex}"
    weighted.createOrReplaceTempView(view)
    try:
        yield _Loop(weighted, view, d)
    finally:
        spark.catalog.dropTempView(view)
        weighted.unpersist()
        spark.conf.set(key, previous)


def _save_state(ranks: DataFrame, state_path: str, completed: int) -> None:
    # Appends a partition per completed round; nothing earlier is removed.
    (
        ranks.select("node", "rank", F.lit(completed).cast("int").alias("saved_round"))
        .write.mode("append")
        .partitionBy("saved_round")
        .parquet(state_path)
    )


def run_rounds(
    edges: DataFrame,
    ranks: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    checkpoint_every: int = CHECKPOINT_EVERY,
    state_path: str | None = None,
    first_round: int = 0,
    on_round: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``rounds`` rounds to ``ranks`` over ``edges`` and return the checkpointed result.

    ``first_round`` is the number of rounds ``ranks`` already has behind it; with
    ``state_path`` the ranks are appended there, tagged with the completed round,
    at every checkpoint so that :func:`resume_pagerank` can continue a stopped run.
    ``on_round(t, ranks)`` may replace each round's frame (used for tracing).
    """
    d = _check_damping(damping)
    every = 1 if on_round is not None else max(1, int(checkpoint_every))
    total = max(0, int(rounds))
    with _loop(edges, d) as loop:
        current = ranks
        done = 0
        while done < total:
            step = min(every, total - done)
            current = loop.advance(current, step)
            done += step
            if on_round is not None:
                current = on_round(first_round + done, current)
            else:
                current = current.checkpoint(eager=True)
                if state_path:
                    _save_state(current, state_path, first_round + done)
        if total == 0:
            current = current.checkpoint(eager=True)
        return current


def pagerank(
    edges: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    checkpoint_every: int = CHECKPOINT_EVERY,
    state_path: str | None = None,
) -> DataFrame:
    """``(node, rank)`` after exactly ``rounds`` rounds from rank 1.0; zero rounds returns every node at 1.0."""
    return run_rounds(
        edges,
        init_ranks(edges),
        rounds,
        damping=damping,
        checkpoint_every=checkpoint_every,
        state_path=state_path,
    )


def saved_ranks(state: DataFrame) -> tuple[DataFrame, int]:
    """The latest saved round of a rank state frame ``(node, rank, saved_round)``.

    Returns ``(ranks, saved_round)``; repeated copies of a node's row count once.
    """
    latest = state.agg(F.max("saved_round").alias("r")).first()["r"]
    if latest is None:
        raise ValueError("the rank state holds no saved round")
    ranks = (
        state.where(F.col("saved_round") == latest)
        .groupBy("node")
        .agg(F.any_value("rank").alias("rank"))
    )
    return ranks, int(latest)


def resume_pagerank(
    edges: DataFrame,
    state: DataFrame,
    total_rounds: int = ROUNDS,
    damping: float = DAMPING,
    checkpoint_every: int = CHECKPOINT_EVERY,
    state_path: str | None = None,
) -> DataFrame:
    """Continue a stopped run from its saved ranks until ``total_rounds`` rounds are complete.

    Graph nodes without a saved rank start without one; saved nodes outside the graph
    contribute nothing.  With no rounds left the saved ranks of graph nodes are
    returned.
    """
    ranks, done = saved_ranks(state)
    start = ranks.join(graph_nodes(edges), "node", "left_semi")
    return run_rounds(
        edges,
        start,
        total_rounds - done,
        damping=damping,
        checkpoint_every=checkpoint_every,
        state_path=state_path,
        first_round=done,
    )


def trace_pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(round, node, rank)`` for every round 0..rounds: the whole rank history.

    Every round is checkpointed and the history is a union of those checkpoints, so it
    is read, not recomputed.  Its size is the node count times the rounds, the same
    order as the work of the rounds themselves.
    """
    history = [init_ranks(edges).checkpoint(eager=True).withColumn("round", F.lit(0))]

    def keep(t: int, ranks: DataFrame) -> DataFrame:
        saved = ranks.checkpoint(eager=True)
        history.append(saved.withColumn("round", F.lit(t)))
        return saved

    run_rounds(edges, history[0].drop("round"), rounds, damping=damping, on_round=keep)
    out = history[0]
    for frame in history[1:]:
        out = out.unionByName(frame)
    return out.select(F.col("round").cast("int").alias("round"), "node", "rank")


def survival_by_round(history: DataFrame, rounds: int) -> DataFrame:
    """``(round, nodes, rank_sum)`` for every round 0..rounds: how many nodes keep a rank, and their total."""
    every = history.sparkSession.range(rounds + 1).select(F.col("id").cast("int").alias("round"))
    left = history.groupBy("round").agg(F.count("*").alias("nodes"), F.sum("rank").alias("rank_sum"))
    return every.join(left, "round", "left").select(
        "round", F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"), F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum")
    )


def vanished_nodes(history: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(node, last_round)`` for nodes without a rank after the last round.

    A node that loses its rank never regains it, so its last round is its latest
    appearance in the history.
    """
    last = history.groupBy("node").agg(F.max("round").alias("last_round"))
    return last.where(F.col("last_round") < rounds).select(
        "node", F.col("last_round").cast("int").alias("last_round")
    )


def pagerank_until_stable(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = STABLE_TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> tuple[DataFrame, int]:
    """Rounds until the ranked node set and every rank stay put, at most ``max_rounds``.

    Stops after the first round t >= 1 with the same node set as round t - 1 and no
    rank moving by more than ``tolerance``.  Returns ``(ranks, t)``.  Node sets only
    shrink, so equal counts mean equal sets.  Each round is persisted for its check
    and checkpointed every ``checkpoint_every`` rounds.
    """
    d = _check_damping(damping)
    every = max(1, int(checkpoint_every))
    with _loop(edges, d) as loop:
        previous = init_ranks(edges).checkpoint(eager=True)
        previous_count = previous.count()
        t = 0
        while t < max_rounds:
            t += 1
            current = loop.advance(previous, 1)
            current = current.checkpoint(eager=True) if t % every == 0 else current.persist()
            stats = (
                current.alias("c")
                .join(previous.alias("p"), "node", "inner")
                .agg(
                    F.count("*").alias("n"),
                    F.max(F.abs(F.col("c.rank") - F.col("p.rank"))).alias("delta"),
                )
                .first()
            )
            current_count = current.count()
            stable = (
                current_count == previous_count
                and stats["n"] == current_count
                and (stats["delta"] is None or stats["delta"] <= tolerance)
            )
            if previous.storageLevel.useMemory or previous.storageLevel.useDisk:
                previous.unpersist()
            previous, previous_count = current, current_count
            if stable:
                break
        return previous.checkpoint(eager=True), t
