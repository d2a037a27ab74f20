"""Quality rules with limits that adapt to each language and source.

A few counts per text give the fixed base rules and the measures.  For every language and
source, quantile sketches describe how each measure is spread; a text is turned away when a
measure lies ``REACH`` spreads beyond the quartiles of its own group.  What is usual in one
source, such as many marks in tables, thus stays, and a source of even quality loses
nothing.  Sketches merge: a group with few texts takes the limits of its whole language, and
a small language those of all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.text import WORD, let, words
from bibrank.session import saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
REACH = 8.0
SMALL_GROUP = 200
SKETCH_SIZE = 800
# Measures, each with the least spread that its limits allow for.
MEASURES = {"marks": 0.03, "symbols": 0.01, "word_length": 0.5, "duplicate_lines": 0.05, "repeated": 0.05}


def _repeated_words(found: Column) -> Column:
    """How many of the words lie in a 3-word window that occurs at least twice."""
    windows = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.transform(o, lambda x, k: F.when(
            (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"]), x["i"]
        )))
        starts = F.sort_array(F.array_compact(twice))
        # A window adds three words, or as many as lie before the next such window.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n,
        ))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(text: str | Column) -> Column:
    """Counts of a whole text as a struct; all zero for null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_marks``
    (characters that are neither letters nor white space), ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(words(text), lambda found: let(lines, lambda lined: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")).cast("long").alias("n_marks"),
        F.size(lined).cast("long").alias("n_lines"),
        (F.size(lined) - F.size(F.array_distinct(lined))).cast("long").alias("n_dup_lines"),
        _repeated_words(found).cast("long").alias("n_repeat_words"),
    )))


def fails_base_rules() -> Column:
    """Fewer than ``MIN_WORDS`` words, or over half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _measures() -> dict[str, Column]:
    chars, count = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "marks": F.col("n_marks") / chars,
        "symbols": F.col("n_symbols") / chars,
        "word_length": F.col("word_chars") / count,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated": F.col("n_repeat_words") / count,
    }


def group_limits(measured: DataFrame, reach: float = REACH, small_group: int = SMALL_GROUP) -> DataFrame:
    """``(lang, source, low_*, high_*)``: the limits of each measure for every language and source."""
    sketch = {m: F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES}
    groups = saved(measured.groupBy("lang", "source").agg(F.count("*").alias("texts"), *sketch.values()), "quality-sketches")

    def merged(*by: str) -> DataFrame:
        merge = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
        return groups.groupBy(*by).agg(F.sum("texts").alias("texts"), *merge)

    def limits(sketches: DataFrame, *by: str) -> DataFrame:
        def at(measure: str, rank: float) -> Column:
            return F.kll_sketch_get_quantile_double(measure, F.lit(rank))

        columns = []
        for measure, least in MEASURES.items():
            spread = F.greatest(at(measure, 0.75) - at(measure, 0.25), F.lit(least))
            columns.append((at(measure, 0.25) - reach * spread).alias(f"low_{measure}"))
            columns.append((at(measure, 0.75) + reach * spread).alias(f"high_{measure}"))
        return sketches.select(*by, "texts", F.struct(*columns).alias("limits"))

    own = limits(groups, "lang", "source")
    by_lang = limits(merged("lang"), "lang").select(
        F.col("lang").alias("of_lang"), F.col("texts").alias("lang_texts"), F.col("limits").alias("lang_limits")
    )
    everywhere = limits(merged()).select(F.col("limits").alias("all_limits"))
    chosen = (
        F.when(F.col("texts") >= small_group, F.col("limits"))
        .when(F.col("lang_texts") >= small_group, F.col("lang_limits"))
        .otherwise(F.col("all_limits"))
    )
    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(everywhere))
        .select("lang", "source", chosen.alias("limits"))
        .select("lang", "source", "limits.*")
    )


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Every row's id, counts, ``base_failed`` and ``kept``.

    The limits come from the texts that pass the base rules.  Null languages and sources
    are groups like any other.  Repeated rows are judged one by one.
    """
    counted = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
        text_counts(text_col).alias("counts"),
    ).select("id", "lang", "source", "counts.*")
    measured = saved(counted, "quality-counts").withColumn("base_failed", fails_base_rules()).withColumns(_measures())
    limits = group_limits(measured.where(~F.col("base_failed"))).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for measure in MEASURES:
        usual = usual & F.col(measure).between(F.col(f"low_{measure}"), F.col(f"high_{measure}"))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group, "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
