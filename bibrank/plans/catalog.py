"""Ready-made jobs over a folder of tables, one function per report.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``pub_records.parquet``, ``roster_lines.parquet``, ``rank_state.parquet`` and
``dump_lines.parquet``, and returns a DataFrame.  Jobs that also write files put them
under :func:`bibrank.session.output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.operators import (
    approx, citations, collaboration, components, density, extract, graph, identities, overlap, rank, report, stats, walks,
)
from bibrank.plans import jobs
from bibrank.operators.upsert import (
    LATEST_COLUMNS, current_records, latest_by_key, newest_rows, read_batches, with_version_fields, write_batch,
)
from bibrank.session import checkpointed, output_dir
from bibrank.sources import dump_scan, roster, tables
from bibrank.streaming import jobs as streaming


def _aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.load_alias_table(tables.roster_lines(spark, base_dir))


def _publications(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.select_record_types(tables.pub_records(spark, base_dir))


def _contributing(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.contributing_records(tables.pub_records(spark, base_dir), _aliases(spark, base_dir))


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The graph's edge set, checkpointed for the jobs that read it more than once."""
    return checkpointed(graph.build_graph(_contributing(spark, base_dir)))


def _saved_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous ranks from the saved state; copies of a row count once."""
    return tables.rank_state(spark, base_dir).select("node", "rank").distinct()


def _pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.pagerank(_edges(spark, base_dir))


# Records and fields


def select_record_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publications(spark, base_dir).select("record_id", "record_type")


def extract_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.extract_authors(_publications(spark, base_dir))


def extract_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.extract_venue(_publications(spark, base_dir))


def extract_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.extract_citations(_publications(spark, base_dir))


# Roster


def load_alias_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _aliases(spark, base_dir)


def roster_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.roster_conflicts(tables.roster_lines(spark, base_dir))


def roster_canonicals_not_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.canonicals_not_aliases(_aliases(spark, base_dir))


def resolve_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.resolve_aliases(_publications(spark, base_dir), _aliases(spark, base_dir))


def filter_rostered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.rostered_records(_publications(spark, base_dir), _aliases(spark, base_dir))


def filter_missing_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributing records; the rostered records without a venue are written as a separate report."""
    rostered = extract.rostered_records(_publications(spark, base_dir), _aliases(spark, base_dir))
    kept, rejected = extract.split_missing_venue(checkpointed(rostered))
    jobs.write_rejected(rejected, output_dir(spark, "missing-venue", base_dir))
    return kept


# Graph


def coauthor_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.coauthor_edges(_contributing(spark, base_dir))


def venue_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.venue_edges(_contributing(spark, base_dir))


def record_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.record_adjacency(_contributing(spark, base_dir))


def build_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.build_graph(_contributing(spark, base_dir))


def merge_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.merge_adjacency(graph.build_graph(_contributing(spark, base_dir)))


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.out_degree(graph.build_graph(_contributing(spark, base_dir)))


def graph_degree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.degree_summary(_edges(spark, base_dir))


# One ranking round, from saved ranks


def init_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.init_ranks(graph.build_graph(_contributing(spark, base_dir)))


def join_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.join_ranks(_edges(spark, base_dir), _saved_ranks(spark, base_dir))


def rank_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.rank_contributions(_edges(spark, base_dir), _saved_ranks(spark, base_dir))


def damped_rank_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    contributions = rank.rank_contributions(_edges(spark, base_dir), _saved_ranks(spark, base_dir))
    return rank.damped_rank_sum(contributions)


# Full ranking


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pagerank(spark, base_dir)


def resume_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish the saved run; progress is appended under a fresh state folder as rounds complete."""
    state = tables.rank_state(spark, base_dir)
    return rank.resume_pagerank(
        _edges(spark, base_dir), state, state_path=output_dir(spark, "rank-state", base_dir)
    )


def pagerank_until_stable(spark: SparkSession, base_dir: str) -> DataFrame:
    ranks, rounds = rank.pagerank_until_stable(_edges(spark, base_dir))
    return ranks.withColumn("rounds", F.lit(rounds).cast("int"))


def node_survival_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    history = rank.trace_pagerank(_edges(spark, base_dir))
    return rank.survival_by_round(history, rank.ROUNDS)


def vanished_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    history = rank.trace_pagerank(_edges(spark, base_dir))
    return rank.vanished_nodes(history)


# Reports


def author_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.author_ranks(_pagerank(spark, base_dir), _aliases(spark, base_dir))


def venue_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.venue_ranks(_pagerank(spark, base_dir), _aliases(spark, base_dir))


def sort_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.sort_ranks(_pagerank(spark, base_dir))


def top_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    venues = report.venue_ranks(_pagerank(spark, base_dir), _aliases(spark, base_dir))
    return report.top_ranks(venues, report.TOP_N)


def format_rank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.format_rank_lines(tables.rank_state(spark, base_dir))


def write_ranked_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = output_dir(spark, "ranked-tsv", base_dir)
    return report.write_ranked_tsv(tables.rank_state(spark, base_dir), folder)


def rank_records(spark: SparkSession, base_dir: str) -> DataFrame:
    result = jobs.rank_records(
        tables.pub_records(spark, base_dir),
        tables.roster_lines(spark, base_dir),
        out_dir=output_dir(spark, "rank-records", base_dir),
    )
    return result.report


def write_rank_report(spark: SparkSession, base_dir: str) -> DataFrame:
    aliases = checkpointed(_aliases(spark, base_dir))
    ranked = checkpointed(report.ranked_report(_pagerank(spark, base_dir), aliases))
    return report.write_rank_report(ranked, output_dir(spark, "rank-report", base_dir))


# Raw dump files


def scan_tagged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump_scan.scan_tagged_records(tables.dump_lines(spark, base_dir))


def scan_unclosed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump_scan.unclosed_records(tables.dump_lines(spark, base_dir))


def scan_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump_scan.file_summary(tables.dump_lines(spark, base_dir))


def ingest_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the dump files into a records table keyed by (path, end_offset); reruns add nothing."""
    scanned = dump_scan.keyed_records(dump_scan.scan_tagged_records(tables.dump_lines(spark, base_dir)))
    return jobs.append_new_records(scanned, output_dir(spark, "records", base_dir))


def rank_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    result = jobs.rank_corpus(
        tables.dump_lines(spark, base_dir),
        tables.roster_lines(spark, base_dir),
        out_dir=output_dir(spark, "rank-corpus", base_dir),
    )
    return result.report


def rank_changes_between_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.rank_changes(tables.pub_records(spark, base_dir), tables.roster_lines(spark, base_dir))


def venue_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.venue_ranks_by_year(tables.pub_records(spark, base_dir), tables.roster_lines(spark, base_dir))


# Counts and checks


def _session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def author_publication_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.author_publication_counts(_publications(spark, base_dir), _aliases(spark, base_dir))


def venue_author_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.venue_author_counts(_publications(spark, base_dir), _aliases(spark, base_dir))


def author_top_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.author_top_venues(_publications(spark, base_dir), _aliases(spark, base_dir))


def alias_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.alias_usage(_publications(spark, base_dir), _aliases(spark, base_dir))


def roster_near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.roster_near_misses(_publications(spark, base_dir), _aliases(spark, base_dir))


def unresolved_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.unresolved_name_counts(_publications(spark, base_dir), _aliases(spark, base_dir))


def record_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.record_type_counts(tables.pub_records(spark, base_dir))


def duplicate_record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.duplicate_record_keys(tables.pub_records(spark, base_dir))


def late_loaded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.late_loaded_records(tables.pub_records(spark, base_dir), _session_zone(spark))


def citation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    records = tables.pub_records(spark, base_dir)
    return stats.citation_counts(records, extract.select_record_types(records))


def coauthor_pair_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.coauthor_pair_weights(_publications(spark, base_dir), _aliases(spark, base_dir))


def author_ranks_with_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The author ranking with each person's publication count and co-author out-degree."""
    aliases = checkpointed(_aliases(spark, base_dir))
    pubs = _publications(spark, base_dir)
    contrib = extract.contributing_records(tables.pub_records(spark, base_dir), aliases)
    authors = report.author_ranks(_pagerank(spark, base_dir), aliases)
    counts = stats.author_publication_counts(pubs, aliases).select(
        F.col("author").alias("node"), "records"
    )
    coauthors = graph.coauthor_edges(contrib).groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("coauthors")
    )
    joined = authors.join(counts, "node", "left").join(coauthors, "node", "left").select(
        "node",
        "rank",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
    )
    return report.number_rows(joined, report.rank_order()).select(
        "node", "rank", "records", "coauthors", "position"
    )


# Current records per key, batch and streaming


def latest_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current record of every key as the first batch of a table; returns the table's rows."""
    path = output_dir(spark, "latest-records", base_dir)
    write_batch(latest_by_key(with_version_fields(tables.pub_records(spark, base_dir))), path, 0)
    return current_records(spark, path).select(*LATEST_COLUMNS)


def _record_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # A pattern, since the table may be one file or a folder of part files.
    return streaming.record_stream(spark, tables.table_path(base_dir, tables.PUB_RECORDS)[:-1] + "[t]")


def stream_venue_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "stream-venue-counts", base_dir)
    streaming.run(
        streaming.venue_record_counts(_record_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint")
    )
    return newest_rows(read_batches(spark, f"{out}/table", "venue string, records long"), ["venue"])


def stream_daily_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "stream-daily-counts", base_dir)
    streaming.run(
        streaming.daily_load_counts(
            _record_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint", _session_zone(spark)
        )
    )
    counts = read_batches(spark, f"{out}/table", "load_date date, record_type string, rows long")
    return newest_rows(counts, ["load_date", "record_type"])


def stream_latest_records_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "stream-latest", base_dir)
    streaming.run(streaming.latest_records(_record_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint"))
    return current_records(spark, f"{out}/table").select(*LATEST_COLUMNS)


def stream_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "stream-edges", base_dir)
    aliases = checkpointed(_aliases(spark, base_dir))
    streaming.run(
        streaming.graph_edges(_record_stream(spark, base_dir), aliases, f"{out}/table", f"{out}/checkpoint")
    )
    return streaming.known_edges(spark, f"{out}/table")


def stream_rank_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    out = output_dir(spark, "stream-ranks", base_dir)
    aliases = checkpointed(_aliases(spark, base_dir))
    streaming.run(
        streaming.rank_refresh(
            _record_stream(spark, base_dir), aliases, f"{out}/edges", f"{out}/ranking", f"{out}/checkpoint"
        )
    )
    return newest_rows(read_batches(spark, f"{out}/ranking", "node string, kind string, rank double, position long"), [])


# Estimates and clusters


def approx_distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_names(_publications(spark, base_dir))


def approx_distinct_coauthors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_coauthors(_publications(spark, base_dir), _aliases(spark, base_dir))


def approx_venue_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    pubs = _publications(spark, base_dir)
    return approx.venue_heavy_hitters(pubs, extract.extract_venue(pubs))


def approx_rank_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.rank_quantiles(_pagerank(spark, base_dir))


def coauthor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = _edges(spark, base_dir)
    contrib = _contributing(spark, base_dir)
    people = edges.select(F.col("src").alias("node")).distinct()
    return components.coauthor_components(people, graph.coauthor_edges(contrib))


def sampled_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return walks.sampled_pagerank(_edges(spark, base_dir))


# The network of all names, on the roster or not


def collaboration_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many co-author steps lead from every name in the records to the nearest roster spelling."""
    members = collaboration.team_members(_publications(spark, base_dir))
    return collaboration.distances(members, _aliases(spark, base_dir).select(F.col("alias").alias("name")))


def similar_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each venue the ten others whose authors overlap most with its own."""
    # The venue is read before the names become rows, once for each record.
    signed = _publications(spark, base_dir).select(fx.venue("xml").alias("owner"), F.array_distinct(fx.names("xml")).alias("names"))
    named = signed.where(F.col("owner").isNotNull()).select("owner", F.explode("names").alias("member"))
    found = overlap.most_similar(named.distinct())
    return found.select(F.col("owner").alias("venue"), "position", F.col("similar").alias("similar_venue"), "shared", "similarity")


def author_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which names in the records mean the same person, across spellings and among namesakes, without a roster."""
    return identities.author_identities(_publications(spark, base_dir))


def coauthor_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each name sits in the densely linked core of the whole co-author network."""
    return density.core_numbers(collaboration.team_members(_publications(spark, base_dir)))


def coauthor_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each name's co-authors also publish with one another."""
    return density.triangles(collaboration.team_members(_publications(spark, base_dir)))


# Citations


def rank_publications_by_citation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every publication's rank from who cites it; an uncited one keeps the rank that all have for themselves."""
    ranks = citations.publication_ranks(*citations.citation_graph(_publications(spark, base_dir)))
    return ranks.select(F.col("node").alias("rec_key"), "rank")


def citation_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of publications that cite each other in a circle, directly or through others."""
    groups = citations.cycle_groups(*citations.citation_graph(_publications(spark, base_dir)))
    return groups.select(F.col("node").alias("rec_key"), "cycle_group", "size")


def citation_main_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chain of citations that carries most of the field's history, from an early publication to a recent one."""
    return citations.main_path(*citations.citation_graph(_publications(spark, base_dir)))


def cited_version_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which version of each cited record was current when the citing record was loaded."""
    return citations.cited_versions(_publications(spark, base_dir), tables.pub_records(spark, base_dir))
