"""Mixing sources to target weights, with a limit on how often a source may repeat.

Capped water-filling: every source's target is its weight times one common level, but at
most ``max_epochs`` times its size.  Sources above that are clamped there and the level rises,
so that the others share the excess by weight, until no further source is above.  Only the
level and a few totals ever leave the executors.

A source whose target is 2.4 times its size gives every document twice, and in addition a
seeded sample of documents that holds 0.4 of its words.  The sample is cut at a hash value:
counts per hash range find the range in which the cut lies, and only that range's documents
are put in order.  The document at the cut gives just the words still wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.llm.text import code_order, let, word_count
from bibrank.operators.report import number_rows
from bibrank.session import saved

MAX_EPOCHS = 3.0
RANGES = 4096


def source_targets(sources: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` with ``(weight, source_size)`` plus each one's ``target`` share of ``total`` (default: all sizes).

    Sources without words, or with no positive weight, get target 0.  If every source is
    at its limit, the targets sum to less than ``total``.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = weight * F.lit(level) > limit
        row = sources.agg(
            F.count(F.when(over, 1)), F.sum(F.when(over, limit)), F.sum(F.when(~over, weight))
        ).first()
        free = row[2] or 0.0
        if row[0] == clamped or not free:
            break
        clamped, level = row[0], (float(total) - (row[1] or 0.0)) / free
    if clamped >= 0 and not free:
        return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0))
    return sources.withColumn("target", F.least(weight * F.lit(level), limit))


def cycle_weights(sources: DataFrame, source_col: str, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given weights in turn, by source name in code-point order, null last."""
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    numbered = number_rows(sources, code_order(source_col))
    return numbered.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("position")


def _draw(seed: int, id_: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(seed), id_, F.xxhash64(text))


def _takes(
    docs: DataFrame, weights: tuple[float, ...], max_epochs: float, seed: int, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """What :func:`mix` returns, with each row's source as ``name`` and its ``draw``."""
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
            _draw(seed, F.col(id_col), F.col(text_col)).alias("draw"),
        ).withColumn("range", F.pmod(F.shiftright("draw", 20), F.lit(RANGES))),
        "mix-sizes",
    )
    ranges = saved(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = saved(source_targets(cycle_weights(sources, "source", weights), max_epochs=max_epochs), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(
        F.col("source").alias("name"), "source_size", "target", F.floor(rate).alias("whole"),
        F.round(F.col("target") - F.floor(rate) * F.col("source_size")).cast("bigint").alias("more"),
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("range").alias("part"), "range_size", "source_size", "target", "whole",
                (F.col("more") - F.col("before")).alias("left"))
    )
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
    cut = (F.col("left") > 0) & (F.col("left") < F.col("range_size"))
    in_order = Window.partitionBy("name", "part").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = planned.where(cut).withColumn("left", F.col("left") - F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", "left"))
    return planned.where(~cut).unionByName(at_cut).select(
        "id", "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).cast("bigint").alias("taken"), "name", "draw"
    )


def mix(docs: DataFrame, weights: tuple[float, ...], max_epochs: float = MAX_EPOCHS, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, size, source_size, target, taken)`` per document: words it has and words the mix takes of it.

    ``weights`` go to the sources as in :func:`cycle_weights`; a null source is a source.
    Repeated rows are documents of their own.  The result depends only on the rows and the seed.
    """
    return _takes(docs, weights, max_epochs, seed, id_col, text_col, source_col).drop("name", "draw")


def repeat_documents(docs: DataFrame, weights: tuple[float, ...], max_epochs: float = MAX_EPOCHS, seed: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it, to the nearest whole number of times.

    Rows equal in id, text and source share what is taken of them evenly.  Texts without a
    word add nothing to a mix and are left out.
    """
    takes = _takes(docs, weights, max_epochs, seed, id_col, text_col, source_col)
    share = F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int")
    times = takes.groupBy("name", "draw").agg(share.alias("times")).where(F.col("times") > 0)
    same = docs[source_col].eqNullSafe(times["name"]) & (_draw(seed, docs[id_col], docs[text_col]) == times["draw"])
    row = F.struct(*[docs[name] for name in docs.columns]).alias("row")
    return docs.join(times, same).select(row, F.explode(F.array_repeat(F.lit(0), times["times"]))).select("row.*")
