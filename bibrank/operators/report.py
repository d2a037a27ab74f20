"""Rankings: author and venue halves, total orders with positions, rank text and file output.

Positions are numbered without a single-partition window: rows are range-partitioned
and sorted, each partition numbers its own rows, and a small per-partition count table
(one row per partition and group) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.functions.text import rank_line
from bibrank.operators.joins import bounded_broadcast
from bibrank.session import checkpointed

# Ranks are compared rounded to this many decimals when ordering a report, so that
# values differing only by floating-point noise are ordered by name.
ORDER_DECIMALS = 9
TOP_N = 100
AUTHOR = "author"
VENUE = "venue"
AUTHOR_FOLDER = "ranks_faculty"
VENUE_FOLDER = "ranks_venues"


def author_ranks(ranks: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ranks of nodes spelled exactly like a roster alias (a venue of that spelling included)."""
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("node")))
    return ranks.join(keys, "node", "left_semi")


def venue_ranks(ranks: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ranks of every other node: venues, and canonical names not listed as their own alias."""
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("node")))
    return ranks.join(keys, "node", "left_anti")


def with_kind(ranks: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(node, kind, rank)``: kind is ``author`` for roster aliases, ``venue`` otherwise."""
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("node"), F.lit(True).alias("_alias")))
    return ranks.join(keys, "node", "left").select(
        "node",
        F.when(F.col("_alias"), F.lit(AUTHOR)).otherwise(F.lit(VENUE)).alias("kind"),
        "rank",
    )


def rank_order(rank: str = "rank", node: str = "node", decimals: int | None = ORDER_DECIMALS) -> list[Column]:
    """Descending rank (rounded when ``decimals`` is set), then node by code point."""
    key = F.round(F.col(rank), decimals) if decimals is not None else F.col(rank)
    return [key.desc(), F.col(node).asc()]


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` in ``order``, restarting per ``group`` when given.

    A distributed row number: range-partitioned sort, per-partition local numbers, and
    offsets from a per-partition count table of at most partitions x groups rows.  The
    sorted frame is checkpointed so both uses see the same partition layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([F.col(group).asc()] if group else []) + list(order)
    sorted_rows = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    sorted_rows = checkpointed(sorted_rows)
    grp = [group] if group else []
    counts = sorted_rows.groupBy("_part", *grp).agg(
        F.count("*").alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *grp, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = sorted_rows.join(bounded_broadcast(offsets), ["_part", *grp])
    return joined.withColumn(
        "position", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_seq", "_first", "_offset")


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """``(node, rank, position)`` over all nodes: rank rounded to 9 places descending, then name."""
    return number_rows(ranks, rank_order()).select("node", "rank", "position")


def ranked_report(ranks: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(node, kind, rank, position)``: positions counted separately within authors and venues."""
    return number_rows(with_kind(ranks, aliases), rank_order(), group="kind").select(
        "node", "kind", "rank", "position"
    )


def top_ranks(ranks: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(position, node, rank)`` of the ``n`` best nodes; a distributed top-k, then numbering of n rows."""
    best = ranks.orderBy(*rank_order()).limit(n)
    w = Window.orderBy(*rank_order())
    return best.select(F.row_number().over(w).cast("bigint").alias("position"), "node", "rank")


def format_rank_lines(ranks: DataFrame) -> DataFrame:
    """``(node, line)``: ``node<TAB>rank`` with the rank's shortest round-trip text; copies count once."""
    return ranks.select("node", "rank").distinct().select("node", rank_line().alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``(position, line)`` as one headerless text file in position order, replacing ``folder``.

    A single file has a single writer, which also sorts: it holds one line per ranked
    node, and the sort spills to disk.
    """
    (
        lines.select("position", "line")
        .repartition(1)
        .sortWithinPartitions("position")
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(folder)
    )


def ranked_lines(ranks: DataFrame, exact: bool = True) -> DataFrame:
    """``(position, node, rank, line)`` for one ranking; ``exact`` compares stored doubles, not rounded ones."""
    order = rank_order(decimals=None if exact else ORDER_DECIMALS)
    distinct = ranks.select("node", "rank").distinct()
    return number_rows(distinct, order).select("position", "node", "rank", rank_line().alias("line"))


def write_ranked_tsv(ranks: DataFrame, folder: str) -> DataFrame:
    """Write one ranking as a single ordered text file; returns the written ``(position, line)`` rows."""
    lines = ranked_lines(ranks)
    write_lines(lines, folder)
    return lines.select("position", "line")


def write_rank_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the author and venue rankings of a ``ranked_report`` frame under ``out_dir``.

    Only the two ranking folders are replaced; other files under ``out_dir`` are left
    alone.  Returns ``(folder, position, node, rank, line)`` for the written lines.
    """
    lines = report.select(
        F.when(F.col("kind") == AUTHOR, F.lit(AUTHOR_FOLDER)).otherwise(F.lit(VENUE_FOLDER)).alias("folder"),
        "position",
        "node",
        "rank",
        rank_line().alias("line"),
    )
    root = out_dir.rstrip("/")
    for folder in (AUTHOR_FOLDER, VENUE_FOLDER):
        write_lines(lines.where(F.col("folder") == folder), f"{root}/{folder}")
    return lines
