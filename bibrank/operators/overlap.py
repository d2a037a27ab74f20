"""For every set, the sets most like it: an exact top-k similarity join.

Comparing all sets that share a member would take the square of the number of sets that hold a
widespread one.  So members are split by how many sets hold them:

* Members of few sets lead to all pairs that share one: their number of pairs is bounded.  Each task
  adds its pairs up before any leave it, so what is shuffled follows the number of different pairs.
* The most widespread members are numbered, and each set keeps them as one bit each, which gives
  the rest of any pair's overlap without a join.
* Pairs that share widespread members alone are looked for by size.  The smallest sets that hold
  a member come first and give every set ten partners to beat.  A set then only meets those
  sizes at which the widespread members that it has could still beat its tenth.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.operators.report import number_rows
from bibrank.session import saved

# Pairs are counted in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP = 10
# Members of more sets than this count as widespread, of which there are at most so many.
FEW_SETS = 4096
WIDESPREAD = 4096
# Pairs that a task spreads out at a time; it holds up to twice as many different ones.
BATCH_PAIRS = 4_000_000
_COUNTED = "owner long, similar long, rare long"


def _widespread(index: DataFrame, few: int, most: int) -> DataFrame:
    """``(member, number)`` of the members that more than ``few`` sets hold, ``most`` of them at the most."""
    held = index.groupBy("member").count().where(F.col("count") > few)
    first = held.orderBy(F.col("count").desc(), "member").limit(most)
    return first.select("member", (F.row_number().over(Window.orderBy(F.col("count").desc(), "member")) - 1).alias("number"))


def _bits(number: Column, chunk: int) -> Column:
    """This number's bit in its 64-bit chunk, as a long; 0 for numbers of other chunks."""
    return F.when(F.floor(number / 64) == chunk, F.expr("shiftleft(1L, cast(number % 64 as int))")).otherwise(F.lit(0).cast("long"))


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size)).cast("int")


def _added_up(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts


def _pairs_of_lists(owners: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two numbers of one list as ``smaller << 32 | larger``, with how many of the lists looked at together hold both."""
    numbers, ends = owners.flatten().to_numpy(), np.cumsum(owners.value_lengths().to_numpy())
    places = np.arange(len(numbers))
    later = np.repeat(ends, np.diff(ends, prepend=0)) - places - 1
    before = np.cumsum(later) - later
    cuts = np.flatnonzero(np.diff(before // BATCH_PAIRS, prepend=-1))
    for start, stop in zip(cuts, np.append(cuts[1:], len(numbers)), strict=False):
        lengths = later[start:stop]
        far = np.arange(lengths.sum()) + np.repeat(places[start:stop] + 1 - before[start:stop] + before[start], lengths)
        pairs = np.sort(np.repeat(numbers[start:stop] << 32, lengths) | numbers[far])
        firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pairs[firsts], np.diff(firsts, append=len(pairs))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many lists of ascending ``owners`` hold each pair; a pair comes again only where there are too many to hold."""
    def rows() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(held), BATCH_PAIRS // 4):
            part = slice(start, start + BATCH_PAIRS // 4)
            yield pa.record_batch({"owner": held[part] >> 32, "similar": held[part] & 0xFFFFFFFF, "rare": counts[part]})

    held = counts = np.zeros(0, np.int64)
    for batch in batches:
        for pairs, times in _pairs_of_lists(batch["owners"]):
            held, counts = _added_up(np.concatenate([held, pairs]), np.concatenate([counts, times]))
            if len(held) > 2 * BATCH_PAIRS:
                yield from rows()
                held = counts = np.zeros(0, np.int64)
    yield from rows()


def _sharing(index: DataFrame) -> DataFrame:
    """``(owner, similar, rare)``: the number of members that two numbered sets have in common, in both directions."""
    holders = index.groupBy("member").agg(F.array_sort(F.collect_list("owner")).alias("owners")).where(F.size("owners") > 1)
    counted = saved(holders.select("owners"), "member-owners").mapInArrow(_count_pairs, _COUNTED)
    counted = counted.groupBy("owner", "similar").agg(F.sum("rare").alias("rare"))
    ways = F.array(F.struct("owner", "similar"), F.struct(F.col("similar").alias("owner"), F.col("owner").alias("similar")))
    return counted.select(F.explode(ways).alias("way"), "rare").select("way.*", "rare")


def most_similar(index: DataFrame, top: int = TOP, few: int = FEW_SETS, most: int = WIDESPREAD) -> DataFrame:
    """``(owner, position, similar, shared, similarity)``: the ``top`` sets most like each set of ``index``.

    ``index`` has distinct ``(owner, member)`` rows.  Similarity is the share of common members
    among all members of either set.  Ties go to more common members, then to the smaller name.
    """
    index = saved(index, "set-members")
    # Numbers in the order of the names stand for the sets until the end.
    names = saved(number_rows(index.select("owner").distinct(), [F.col("owner").asc()]), "set-names")
    index = saved(index.join(names, "owner").select(F.col("position").alias("owner"), "member"), "numbered-members")
    wide = saved(_widespread(index, few, most), "widespread-members")
    chunks = wide.count() // 64 + 1
    marked = index.join(F.broadcast(wide), "member", "left")
    sets = saved(
        marked.groupBy("owner").agg(
            F.count("*").alias("size"), F.count("number").alias("wide"),
            F.array(*[F.bit_or(_bits(F.col("number"), chunk)) for chunk in range(chunks)]).alias("bits"),
        ),
        "set-sizes",
    )
    rare = index.join(F.broadcast(wide), "member", "left_anti")
    by_wide = saved(index.join(F.broadcast(wide), "member").join(sets, "owner").select("member", "owner", "size", "wide"), "widespread-index")

    def pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        other = right.withColumnRenamed("owner", "similar")
        return left.join(other, on).where(F.col("owner") != F.col("similar"))

    def ranked(counted: DataFrame) -> DataFrame:
        """Exact overlaps of ``(owner, similar, rare)`` pairs, the best of each owner."""
        own, other = sets.select("owner", "size", "bits"), sets.select(
            F.col("owner").alias("similar"), F.col("size").alias("other_size"), F.col("bits").alias("other_bits")
        )
        common = F.aggregate(
            F.zip_with("bits", "other_bits", lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), lambda total, n: total + n
        )
        shared = (F.col("rare") + common).cast("long")
        # Left joins: many million pairs may take few bytes as a file, and must not be what is broadcast.
        measured = counted.join(own, "owner", "left").join(other, "similar", "left").select("owner", "similar", "size", "other_size", shared.alias("shared"))
        scored = measured.withColumn("similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
        order = Window.partitionBy("owner").orderBy(F.col("similarity").desc(), F.col("shared").desc(), "similar")
        return scored.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= top).select(
            "owner", "position", "similar", "shared", "similarity"
        )

    through_few = _sharing(rare)
    smallest = Window.partitionBy("member").orderBy("size", "owner")
    small = by_wide.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= top + 1).select("member", "owner")
    through_small = pairs(by_wide.select("member", "owner"), small, ["member"]).select("owner", "similar").distinct()
    known = saved(
        through_few.unionByName(through_small.withColumn("rare", F.lit(0).cast("long"))).groupBy("owner", "similar").agg(F.sum("rare").alias("rare")),
        "set-pairs",
    )
    first = saved(ranked(known), "similar-sets")
    bar = first.where(F.col("position") == top).select("owner", F.col("similarity").alias("bar"))
    # With w widespread members, a partner of size s reaches at most w / (own size + s - w).
    reach = F.col("wide") * (1 + 1 / F.col("bar")) - F.col("size")
    seekers = sets.join(bar, "owner").where(F.col("wide") > 0).select("owner", F.floor(reach + 1e-6).alias("reach")).where("reach >= 1")
    seeking = by_wide.select("member", "owner").join(seekers, "owner").select(
        "member", "owner", "reach", F.explode(F.sequence(F.lit(0), _size_class(F.col("reach")))).alias("class")
    )
    partners = by_wide.select("member", "owner", F.col("size").alias("other_size"), _size_class(F.col("size")).alias("class"))
    further = pairs(seeking, partners, ["member", "class"]).where(F.col("other_size") <= F.col("reach"))
    new = further.select("owner", "similar").distinct().join(known.hint("merge"), ["owner", "similar"], "left_anti")
    both = first.select("owner", "similar", "shared", "similarity").unionByName(
        ranked(new.withColumn("rare", F.lit(0).cast("long"))).select("owner", "similar", "shared", "similarity")
    )
    order = Window.partitionBy("owner").orderBy(F.col("similarity").desc(), F.col("shared").desc(), "similar")
    best = both.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= top)
    own, other = (names.select(F.col("position").alias(number), F.col("owner").alias(name)) for number, name in (("set", "name"), ("other", "other_name")))
    found = best.withColumnsRenamed({"owner": "set", "similar": "other"}).join(own, "set").join(other, "other")
    return found.select(F.col("name").alias("owner"), "position", F.col("other_name").alias("similar"), "shared", "similarity")
