"""Record-level extraction: publication filter, names, venues, citations and roster resolution.

All operators take and return DataFrames.  A records frame has at least
``record_id`` (any unique id) and ``xml``; ``record_type`` is needed to select
publications.  Text work is done by built-in regular-expression functions, so the
extraction stays inside the scan's code-generated stage and only the few columns a
later step needs cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.operators.joins import bounded_broadcast


def select_record_types(records: DataFrame, types: Sequence[str] = fx.PUBLICATION_TYPES) -> DataFrame:
    """Keep records whose ``record_type`` is exactly one of ``types``; home pages (``www``) drop out."""
    return records.where(F.col("record_type").isin(list(types)))


def extract_authors(records: DataFrame, pattern: str = fx.NAME_PATTERN) -> DataFrame:
    """``(record_id, authors)``: every author and editor name in document order, exactly as written."""
    return records.select("record_id", fx.names("xml", pattern).alias("authors"))


def extract_venue(records: DataFrame, pattern: str = fx.VENUE_PATTERN) -> DataFrame:
    """``(record_id, venue)``: the first venue element in document order, or null."""
    return records.select("record_id", fx.venue("xml", pattern).alias("venue"))


def extract_citations(records: DataFrame) -> DataFrame:
    """``(record_id, cites)`` for records citing at least one known-format key, in document order."""
    return (
        records.select("record_id", fx.citations("xml").alias("cites"))
        .where(F.size("cites") > 0)
    )


def name_mentions(records: DataFrame, keep: Sequence[str] = (), pattern: str = fx.NAME_PATTERN) -> DataFrame:
    """One row per name occurrence: ``(record_id, *keep, name_pos, name)``, ``name_pos`` 1-based.

    ``keep`` names extra columns of ``records`` (already computed, such as a venue or
    a key) to carry along, so later steps need not join back to the records.
    """
    cols = ["record_id", *keep]
    return records.select(*cols, F.posexplode(fx.names("xml", pattern)).alias("pos", "name")).select(
        *cols, (F.col("pos") + 1).cast("int").alias("name_pos"), "name"
    )


def resolve_mentions(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keep mentions whose name equals a roster alias exactly and add its ``canonical`` name.

    The lookup is one hop and case-sensitive.  The roster is joined by broadcast when
    its measured size allows, so the large side is never shuffled for this join.
    """
    lookup = bounded_broadcast(aliases.select(F.col("alias").alias("name"), "canonical"))
    return mentions.join(lookup, "name", "inner")


def mark_mentions(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """All mentions with their ``canonical`` name, null for names that are no roster alias."""
    lookup = bounded_broadcast(aliases.select(F.col("alias").alias("name"), "canonical"))
    return mentions.join(lookup, "name", "left")


def resolve_aliases(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(record_id, name_pos, name, canonical)`` for every name occurrence that is a roster alias."""
    return resolve_mentions(name_mentions(records), aliases).select(
        "record_id", "name_pos", "name", "canonical"
    )


def rostered_records(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(record_id, canonical_authors, venue)`` for records naming at least one roster person.

    ``canonical_authors`` is distinct and sorted by code point; ``venue`` may be null.
    One shuffle, by record id, after the map side has already merged each record's
    names (a record's rows sit together in one partition).
    """
    with_venue = records.select("record_id", "xml", fx.venue("xml").alias("venue"))
    resolved = resolve_mentions(name_mentions(with_venue, keep=("venue",)), aliases)
    return resolved.groupBy("record_id").agg(
        F.sort_array(F.collect_set("canonical")).alias("canonical_authors"),
        F.any_value("venue").alias("venue"),
    )


def split_missing_venue(rostered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contributing records (venue not null; ``""`` counts) and the rejected rest.

    Returns ``(kept, rejected)``: ``kept`` has ``(record_id, canonical_authors,
    venue)``, ``rejected`` has ``(record_id, canonical_authors)``.
    """
    kept = rostered.where(F.col("venue").isNotNull())
    rejected = rostered.where(F.col("venue").isNull()).select("record_id", "canonical_authors")
    return kept, rejected


def contributing_records(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Publication records with a roster person and a venue: the input of the graph."""
    kept, _ = split_missing_venue(rostered_records(select_record_types(records), aliases))
    return kept
