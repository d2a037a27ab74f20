"""Whole jobs: from records (or raw dump lines) and a roster to written author and venue rankings."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.xml import publication_year
from bibrank.operators import extract, graph, rank, report
from bibrank.session import checkpointed, path_exists
from bibrank.sources import dump_files, dump_scan, roster


# The snapshot month in a record's path.
MONTH_PATTERN = r"dumps/(\d{4}-\d{2})"


@dataclass
class RankingResult:
    """What a ranking job produced: the positioned ranking, the graph and the rejected records."""

    report: DataFrame
    edges: DataFrame
    rejected: DataFrame
    rejected_path: str | None


def graph_from_records(records: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, rejected)`` from scanned records: publication types only, roster names, venue required.

    The edge set is checkpointed, so the ranking loop and every later consumer read it
    instead of re-running the text extraction.
    """
    pubs = extract.select_record_types(records)
    rostered = checkpointed(extract.rostered_records(pubs, aliases))
    kept, rejected = extract.split_missing_venue(rostered)
    edges = checkpointed(graph.build_graph(kept))
    return edges, rejected


def rank_records(
    records: DataFrame,
    roster_lines: DataFrame,
    out_dir: str | None = None,
    rounds: int = rank.ROUNDS,
    damping: float = rank.DAMPING,
    checkpoint_every: int = rank.CHECKPOINT_EVERY,
) -> RankingResult:
    """Rank authors and venues of already scanned records.

    Steps: parse the roster (a malformed line fails the job), keep publication
    records, resolve names, drop and report rostered records without a venue, build
    the graph, run ``rounds`` rounds, and, when ``out_dir`` is given, write
    ``ranks_faculty`` and ``ranks_venues`` there, plus a new folder with the rejected records.
    """
    aliases = checkpointed(roster.load_alias_table(roster_lines))
    edges, rejected = graph_from_records(records, aliases)
    ranks = rank.pagerank(edges, rounds=rounds, damping=damping, checkpoint_every=checkpoint_every)
    ranked = checkpointed(report.ranked_report(ranks, aliases))
    rejected_path = None
    if out_dir:
        report.write_rank_report(ranked, out_dir)
        rejected_path = write_rejected(rejected, out_dir)
    return RankingResult(ranked, edges, rejected, rejected_path)


def write_rejected(rejected: DataFrame, out_dir: str) -> str:
    """Write rostered records without a venue as JSON lines to a new folder under ``out_dir``; returns its path."""
    path = f"{out_dir.rstrip('/')}/rejected_records-{uuid.uuid4().hex[:12]}"
    rejected.write.json(path)
    return path


def records_from_scan(scanned: DataFrame) -> DataFrame:
    """Scanned records as a records frame: ``record_id`` is ``path:end_offset``, unique per record."""
    return scanned.select(
        F.concat_ws(":", "path", F.col("end_offset").cast("string")).alias("record_id"),
        "path",
        "end_offset",
        "record_type",
        "xml",
    )


def rank_corpus(
    lines: DataFrame,
    roster_lines: DataFrame,
    out_dir: str | None = None,
    rounds: int = rank.ROUNDS,
    damping: float = rank.DAMPING,
) -> RankingResult:
    """The whole job from raw dump lines: scan every file, then :func:`rank_records`."""
    scanned = dump_scan.scan_tagged_records(lines)
    return rank_records(records_from_scan(scanned), roster_lines, out_dir, rounds=rounds, damping=damping)


def rank_dump_files(
    spark: SparkSession, dump_path: str, roster_path: str, out_dir: str, rounds: int = rank.ROUNDS
) -> RankingResult:
    """The whole job from storage: a folder of dump files and a roster file in, both rankings out."""
    scanned = dump_files.scan_dump_files(spark, [dump_path]).records
    lines = roster.read_roster_text(spark, roster_path)
    return rank_records(records_from_scan(scanned), lines, out_dir, rounds=rounds)


def rank_changes(records: DataFrame, roster_lines: DataFrame, month_pattern: str = MONTH_PATTERN) -> DataFrame:
    """``(node, kind, rank_before, position_before, rank_after, position_after, rise)`` per node ranked in either month.

    Compares the rankings after the first and after the last snapshot month in ``path``.
    A snapshot file holds only new and re-issued records, so a ranking covers its month
    and all before it.  ``rise`` is positive for a node that moved up.
    """
    month = F.regexp_extract("path", month_pattern, 1)
    dated = records.withColumn("_month", month).where(F.col("_month") != "")
    first, last = dated.agg(F.min("_month"), F.max("_month")).first()

    def ranked(until: str | None, when: str) -> DataFrame:
        result = rank_records(dated.where(F.col("_month") <= F.lit(until)).drop("_month"), roster_lines).report
        return result.select("node", "kind", F.col("rank").alias(f"rank_{when}"), F.col("position").alias(f"position_{when}"))

    return ranked(first, "before").join(ranked(last, "after"), ["node", "kind"], "full").select(
        "node", "kind", "rank_before", "position_before", "rank_after", "position_after",
        (F.col("position_before") - F.col("position_after")).alias("rise"),
    )


def venue_ranks_by_year(records: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """``(year, node, rank, position)``: the venue ranking of each publication year's records alone.

    All years are ranked in one run: their nodes carry the year, so no edge joins two years.
    """
    aliases = checkpointed(roster.load_alias_table(roster_lines))
    years = records.select("record_id", publication_year("xml").alias("year")).where(F.col("year").isNotNull())
    dated = extract.contributing_records(records, aliases).join(years, "record_id")

    def of_year(name: Column) -> Column:
        return F.concat_ws(":", "year", name)

    marked = dated.select(
        F.transform("canonical_authors", of_year).alias("canonical_authors"), of_year(F.col("venue")).alias("venue")
    )
    ranks = rank.pagerank(checkpointed(graph.build_graph(marked)))
    named = ranks.select(
        F.substring_index("node", ":", 1).cast("int").alias("year"), F.expr("substr(node, locate(':', node) + 1)").alias("node"), "rank"
    )
    return report.number_rows(report.venue_ranks(named, aliases), report.rank_order(), group="year").select(
        "year", "node", "rank", "position"
    )


def append_new_records(records: DataFrame, table_path: str, keys: tuple[str, ...] = ("path", "end_offset")) -> DataFrame:
    """Append the records whose key is not yet in the table at ``table_path``; returns the table.

    Loading the same input again adds nothing.  Only the key columns of the existing
    table are read for the anti-join, and nothing already written is rewritten.
    """
    spark = records.sparkSession
    existing = spark.read.parquet(table_path).select(*keys) if path_exists(spark, table_path) else None
    new = records if existing is None else records.join(existing, list(keys), "left_anti")
    new.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
