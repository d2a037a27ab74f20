"""The collaboration graph: roster co-authors linked both ways, each author linked to the venue.

Input is a frame of contributing records ``(record_id, canonical_authors, venue)``
(see :func:`bibrank.operators.extract.contributing_records`).  Edges are a set of
``(src, dst)`` rows: repeated records and many joint papers add nothing, and authors
and venues share one namespace, so equal strings are one node.  Edges stay as rows,
not adjacency arrays, so a hub's links spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coauthor_pairs(contrib: DataFrame) -> DataFrame:
    """Directed pairs of different canonical names of the same record, possibly repeated.

    Identical author sets are merged first, so copies of one record (or a group that
    publishes together often) expand into pairs once; the expansion of one set is
    bounded by that record's own name list.
    """
    sets = (
        contrib.select("canonical_authors")
        .where(F.size("canonical_authors") > 1)
        .distinct()
    )
    return sets.select(F.explode("canonical_authors").alias("src"), "canonical_authors").select(
        "src", F.explode(F.array_remove("canonical_authors", F.col("src"))).alias("dst")
    )


def venue_pairs(contrib: DataFrame) -> DataFrame:
    """``author -> venue`` pairs of contributing records, possibly repeated."""
    return contrib.select(F.explode("canonical_authors").alias("src"), F.col("venue").alias("dst"))


def coauthor_edges(contrib: DataFrame) -> DataFrame:
    """Distinct co-author edges, present in both directions, never from a node to itself."""
    return coauthor_pairs(contrib).distinct()


def venue_edges(contrib: DataFrame) -> DataFrame:
    """Distinct ``author -> venue`` edges; no edge leaves a venue."""
    return venue_pairs(contrib).distinct()


def build_graph(contrib: DataFrame) -> DataFrame:
    """All distinct edges ``(src, dst)`` of the collaboration graph.

    One aggregation over the union of both edge kinds; its map-side partial step
    removes duplicates before the shuffle, so a venue that holds a large share of all
    records sends one row per author and partition, not one per record.
    """
    return coauthor_pairs(contrib).unionByName(venue_pairs(contrib)).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """``(node)``: every distinct edge source or destination."""
    return (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def record_adjacency(contrib: DataFrame) -> DataFrame:
    """Per contributing record: each author with its neighbour set, plus the venue with none.

    ``(record_id, node, neighbors)``; neighbours are the record's other canonical names
    and its venue, distinct and sorted by code point.
    """
    authors = contrib.select(
        "record_id", "venue", "canonical_authors", F.explode("canonical_authors").alias("node")
    ).select(
        "record_id",
        "node",
        F.array_sort(
            F.array_distinct(
                F.concat(F.array_remove("canonical_authors", F.col("node")), F.array("venue"))
            )
        ).alias("neighbors"),
    )
    venues = contrib.select(
        "record_id",
        F.col("venue").alias("node"),
        F.array().cast("array<string>").alias("neighbors"),
    )
    return authors.unionByName(venues)


def merge_adjacency(edges: DataFrame) -> DataFrame:
    """``(node, neighbors)`` for every graph node; sorted distinct out-neighbours, empty for sinks."""
    out = edges.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("neighbors"))
    nodes = graph_nodes(edges)
    return nodes.join(out.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def out_degree(edges: DataFrame) -> DataFrame:
    """``(node, out_degree)`` for nodes with at least one out-edge."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_degree"))


def degree_summary(edges: DataFrame) -> DataFrame:
    """``(direction, degree, nodes)``: how many nodes have each out- and in-degree, zero included."""
    nodes = graph_nodes(edges)
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_deg"))
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_deg"))
    per_node = nodes.join(outs, "node", "left").join(ins, "node", "left").select(
        F.coalesce("out_deg", F.lit(0)).cast("bigint").alias("out_deg"),
        F.coalesce("in_deg", F.lit(0)).cast("bigint").alias("in_deg"),
    )
    stacked = per_node.select(
        F.inline(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_deg").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_deg").alias("degree")),
            )
        )
    )
    return stacked.groupBy("direction", "degree").agg(F.count("*").alias("nodes"))
