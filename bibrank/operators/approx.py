"""Approximate reports: sketches where an exact answer would need every value in one place.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are mergeable partial aggregates, so they run with
map-side combining and never gather a group's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.operators.extract import mark_mentions, name_mentions
from bibrank.session import saved

# Relative standard deviation of the distinct-count sketches: 0.5% keeps a 2% bound
# at about four standard deviations.
DISTINCT_RSD = 0.005
# Below this sketch estimate a group is recounted exactly; the sketch's error at
# such sizes is far below the margin between it and SMALL_EXACT.
EXACT_BELOW = 64
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: the rank error is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# A venue holding at least REPORT_SHARE of all records is reported; the cut sits
# halfway between the must-report and must-not-report shares.
HEAVY_SHARE = 0.01
REPORT_SHARE = 0.0075


def approx_distinct_names(pubs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(names)``: estimated number of distinct author and editor name strings."""
    return name_mentions(pubs).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("names")
    )


def approx_distinct_coauthors(pubs: DataFrame, aliases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per roster person p: ``(author, estimate)`` of distinct names beside p on p's records.

    Names that resolve to p itself are left out; every other name string counts.
    People whose estimate is small are recounted exactly, so small answers are exact.
    """
    # A narrow table of its own, so that the records' text is read once for all steps below.
    names = saved(
        mark_mentions(name_mentions(pubs), aliases).select("record_id", "name", "canonical"), "marked-names"
    )
    people = names.where(F.col("canonical").isNotNull()).select("record_id", F.col("canonical").alias("author")).distinct()
    beside = people.join(names, "record_id").where(
        ~F.col("canonical").eqNullSafe(F.col("author"))
    ).select("author", "name")
    estimates = beside.groupBy("author").agg(
        F.approx_count_distinct("name", rsd).alias("estimate")
    )
    small = estimates.where(F.col("estimate") < EXACT_BELOW).select("author")
    exact = (
        beside.join(small, "author", "left_semi")
        .groupBy("author")
        .agg(F.count_distinct("name").alias("exact"))
    )
    return (
        people.select("author")
        .distinct()
        .join(estimates, "author", "left")
        .join(exact, "author", "left")
        .select(
            "author",
            F.coalesce("exact", "estimate", F.lit(0)).cast("double").alias("estimate"),
        )
    )


def venue_heavy_hitters(pubs: DataFrame, venues: DataFrame) -> DataFrame:
    """``(venue, records)`` for venues holding a large share of publication records.

    Counts per venue come from one partially aggregated ``groupBy``, which is exact and
    skew-proof; a venue is reported when it holds at least ``REPORT_SHARE`` of all rows.
    """
    total = pubs.count()
    counts = venues.where(F.col("venue").isNotNull()).groupBy("venue").agg(F.count("*").alias("records"))
    return counts.where(F.col("records") >= F.lit(REPORT_SHARE * total)).select(
        "venue", F.col("records").cast("double").alias("records")
    )


def rank_quantiles(
    ranks: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``(q, value)`` per quantile; every value is one of the ranks."""
    qs = [float(q) for q in quantiles]
    sketch = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("values"))
    return sketch.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
        )
    )
