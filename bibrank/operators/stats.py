"""Counts and checks over records, names and the roster.

These reports share one pattern: extract the few fields they need in the scan's stage
(key, venue, names), resolve names against the roster by broadcast, and aggregate with
Spark's partial (map-side) aggregation, so a hot venue, person or copied record
collapses before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.functions.text import name_normal_form
from bibrank.operators.extract import mark_mentions, name_mentions, resolve_mentions
from bibrank.operators.joins import bounded_broadcast
from bibrank.session import saved

TOP_VENUES = 3


def keyed(records: DataFrame) -> DataFrame:
    """``(record_id, rec_key, venue, xml)``: each record with its publication key and venue."""
    return records.select(
        "record_id", fx.record_key("xml").alias("rec_key"), fx.venue("xml").alias("venue"), "xml"
    )


def resolved_with_keys(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roster mentions with their record's key and venue: ``(record_id, rec_key, venue, name_pos, name, canonical)``."""
    return resolve_mentions(name_mentions(keyed(pubs), keep=("rec_key", "venue")), aliases)


def _sorted_pairs(sets: DataFrame, col: str = "names") -> DataFrame:
    """Unordered pairs ``(a, b)``, a < b, from a sorted distinct array column; other columns kept."""
    others = [c for c in sets.columns if c != col]
    firsts = sets.select(*others, col, F.posexplode(col).alias("i", "a"))
    return firsts.select(*others, "a", F.explode(F.slice(col, F.col("i") + 2, F.size(col))).alias("b"))


def author_publication_counts(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per roster person: ``(author, records, with_venue, venues, coauthors)``.

    Records count distinct publication keys, so re-issues count once; co-authors are
    distinct other roster people on any shared record, with or without a venue.
    """
    # A narrow table of its own, so that the records' text is read once for both counts.
    resolved = saved(resolved_with_keys(pubs, aliases), "roster-mentions")
    counts = resolved.groupBy(F.col("canonical").alias("author")).agg(
        F.count_distinct("rec_key").alias("records"),
        F.count_distinct(F.when(F.col("venue").isNotNull(), F.col("rec_key"))).alias("with_venue"),
        F.count_distinct("venue").alias("venues"),
    )
    sets = (
        resolved.groupBy("record_id")
        .agg(F.array_sort(F.collect_set("canonical")).alias("names"))
        .where(F.size("names") > 1)
        .select("names")
        .distinct()
    )
    pairs = _sorted_pairs(sets)
    both_ways = pairs.select(F.col("a").alias("author"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("author"), F.col("a").alias("other"))
    )
    coauthors = both_ways.distinct().groupBy("author").agg(F.count("*").alias("coauthors"))
    return counts.join(coauthors, "author", "left").select(
        "author",
        "records",
        "with_venue",
        "venues",
        F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
    )


def venue_author_counts(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per non-null venue: ``(venue, records, roster_authors)``, records by distinct key."""
    in_venues = keyed(pubs).where(F.col("venue").isNotNull())
    # Records without any name keep a row for their key.
    names = in_venues.select("venue", "rec_key", F.explode_outer(fx.names("xml")).alias("name"))
    return mark_mentions(names, aliases).groupBy("venue").agg(
        F.count_distinct("rec_key").alias("records"), F.count_distinct("canonical").alias("roster_authors")
    )


def author_top_venues(pubs: DataFrame, aliases: DataFrame, n: int = TOP_VENUES) -> DataFrame:
    """Each roster person's ``n`` most frequent venues: ``(author, position, venue, records)``."""
    per_pair = (
        resolved_with_keys(pubs, aliases)
        .where(F.col("venue").isNotNull())
        .groupBy(F.col("canonical").alias("author"), "venue")
        .agg(F.count_distinct("rec_key").alias("records"))
    )
    w = Window.partitionBy("author").orderBy(F.col("records").desc(), F.col("venue").asc())
    return (
        per_pair.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("author", F.col("position").cast("int").alias("position"), "venue", "records")
    )


def name_counts(pubs: DataFrame) -> DataFrame:
    """``(name, mentions)``: occurrences of every name string, repeats in a record included."""
    return name_mentions(pubs).groupBy("name").agg(F.count("*").alias("mentions"))


def alias_usage(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per alias: ``(alias, canonical, mentions)``, zero for spellings never seen."""
    counts = name_counts(pubs).withColumnRenamed("name", "alias")
    return aliases.join(counts, "alias", "left").select(
        "alias", "canonical", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")
    )


def unresolved_name_counts(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names equal to no alias: ``(name, mentions, records)``, records by distinct key."""
    mentions = name_mentions(keyed(pubs), keep=("rec_key",))
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("name")))
    unresolved = mentions.join(keys, "name", "left_anti")
    return unresolved.groupBy("name").agg(
        F.count("*").alias("mentions"), F.count_distinct("rec_key").alias("records")
    )


def roster_near_misses(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names that miss the roster only by case, full stops or spacing: ``(name, alias, mentions)``.

    ``alias`` is the smallest alias by code point with the same normal form.
    """
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("name")))
    unmatched = name_counts(pubs).join(keys, "name", "left_anti")
    by_form = aliases.groupBy(name_normal_form("alias").alias("form")).agg(F.min("alias").alias("alias"))
    return unmatched.join(
        bounded_broadcast(by_form), name_normal_form("name") == F.col("form"), "inner"
    ).select("name", "alias", "mentions")


def record_type_counts(records: DataFrame) -> DataFrame:
    """Per record type, www included: ``(record_type, rows, keys)``."""
    return records.groupBy("record_type").agg(
        F.count("*").alias("rows"), F.count_distinct(fx.record_key("xml")).alias("keys")
    )


def duplicate_record_keys(records: DataFrame) -> DataFrame:
    """Keys found in two or more rows: ``(rec_key, rows, versions, first_mdate, last_mdate)``.

    Repeated keys are found from key counts first; only their rows' texts are then
    compared, so the full text of unique records never crosses a shuffle.
    """
    with_key = records.select(fx.record_key("xml").alias("rec_key"), "xml").where(
        F.col("rec_key").isNotNull()
    )
    repeated = with_key.groupBy("rec_key").count().where(F.col("count") >= 2).select("rec_key")
    rows = with_key.join(repeated, "rec_key", "left_semi").select(
        "rec_key", "xml", fx.modified_date("xml").alias("mdate")
    )
    return rows.groupBy("rec_key").agg(
        F.count("*").alias("rows"),
        F.count_distinct("xml").alias("versions"),
        F.min("mdate").alias("first_mdate"),
        F.max("mdate").alias("last_mdate"),
    )


def late_loaded_records(records: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Rows loaded in a later UTC month than their snapshot folder: ``(record_id, path, loaded_at, months_late)``.

    The snapshot month is the ``YYYY-MM`` after ``dumps/`` in the path.  Timestamps are
    instants; they are read as UTC wall-clock time whatever the session's zone.
    """
    month = r"dumps/(\d{4})-(\d{2})"
    utc = F.to_utc_timestamp("loaded_at", session_time_zone)
    snap = F.regexp_extract("path", month, 1).cast("int") * 12 + F.regexp_extract("path", month, 2).cast("int")
    loaded = F.year(utc) * 12 + F.month(utc)
    return (
        records.where(F.col("loaded_at").isNotNull() & F.col("path").rlike(month))
        .select("record_id", "path", "loaded_at", (loaded - snap).cast("int").alias("months_late"))
        .where(F.col("months_late") >= 1)
    )


def citation_counts(records: DataFrame, pubs: DataFrame) -> DataFrame:
    """Per cited key: ``(cited_key, citing, known)``; ``known`` if any record has that key."""
    cites = pubs.select(
        fx.record_key("xml").alias("rec_key"), F.explode(fx.citations("xml")).alias("cited_key")
    )
    citing = cites.groupBy("cited_key").agg(F.count_distinct("rec_key").alias("citing"))
    keys = records.select(fx.record_key("xml").alias("cited_key")).distinct()
    return citing.join(keys.withColumn("known", F.lit(True)), "cited_key", "left").select(
        "cited_key", "citing", F.coalesce("known", F.lit(False)).alias("known")
    )


def coauthor_pair_weights(pubs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Joint publications per unordered pair of roster people: ``(author_a, author_b, papers)``.

    Pairs come from each record's distinct sorted name set, after identical
    ``(key, set)`` rows from re-issues are merged; papers count distinct keys.
    """
    sets = (
        resolved_with_keys(pubs, aliases)
        .groupBy("record_id", "rec_key")
        .agg(F.array_sort(F.collect_set("canonical")).alias("names"))
        .where(F.size("names") > 1)
        .select("rec_key", "names")
        .distinct()
    )
    return (
        _sorted_pairs(sets)
        .groupBy(F.col("a").alias("author_a"), F.col("b").alias("author_b"))
        .agg(F.count_distinct("rec_key").alias("papers"))
    )
