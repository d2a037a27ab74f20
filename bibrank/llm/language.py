"""Language identification: known words first, then ever shorter character n-grams.

The model holds, per language, how often its frequent words and n-grams occur.  A known word
counts with its log frequency in every language that has it, and with one common penalty in
all others, so that a language with few texts neither gains nor loses by their number.  A word
that no language has falls back to its longest known n-grams, and to shorter ones if none is
known.  Spark counts words and n-grams on a bounded sample of each language's texts; the
finished model is a table of bounded size per language that is broadcast to the tasks that
score whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.llm.text import slices

# Each of these holds for every single language.
SAMPLE_TEXTS = 2_000
MODEL_WORDS = 15_000
MODEL_GRAMS = 15_000
LONGEST_GRAM = 4
UNKNOWN = "und"
RESULT = "lang string, score double"
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000
_REMEMBERED_SCORES = 4_000_000


class Backoff:
    """Scores texts by the log frequency of words and n-grams in each language.

    ``row_of`` gives each known feature's row; words are marked by a leading ``=``.  Row ``r``
    holds, at ``starts[r]`` to ``starts[r + 1]``, the languages that have the feature and by how
    much its log frequency there exceeds the penalty for not having it.  Row 0 is empty, for
    words of which nothing is known.
    """

    def __init__(self, langs: list[str], row_of: dict[str, int], starts: np.ndarray, having: np.ndarray, gains: np.ndarray):
        self.langs, self.row_of, self.starts, self.having, self.gains = langs, row_of, starts, having, gains
        self._most = min(_REMEMBERED, _REMEMBERED_SCORES // max(1, len(langs)))
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._scores = np.empty((1 << 12, len(self.langs)))

    def _evidence(self, word: str) -> list[int]:
        """The rows that speak for a lower-case word: its own, or those of its longest known n-grams."""
        known = self.row_of.get
        if (own := known(f"={word}")) is not None:
            return [own]
        padded = f" {word} "
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            grams = [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if found := [row for row in map(known, grams) if row is not None]:
                return found
        return [0]

    def _remember(self, words: list[str]) -> None:
        rows = [self._evidence(word) for word in words]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.array([row for found in rows for row in found])
        widths = self.starts[flat + 1] - self.starts[flat]
        cells = np.repeat(self.starts[flat] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        word = np.repeat(np.repeat(np.arange(len(words)), sizes), widths)
        places = word * len(self.langs) + self.having[cells]
        sums = np.bincount(places, self.gains[cells], len(words) * len(self.langs)).reshape(len(words), -1)
        begin, end = len(self._place), len(self._place) + len(words)
        while end > len(self._scores):
            self._scores = np.concatenate([self._scores, np.empty_like(self._scores)])
        self._scores[begin:end] = sums / sizes[:, None]
        self._place.update(zip(words, range(begin, end)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """``(language, score)``: the likeliest language, and the mean share of evidence its words give it."""
        found = _WORD.findall((text or "").lower())
        if not self.langs or not any(c.isalpha() for word in found for c in word):
            return UNKNOWN, 0.0
        if len(self._place) > self._most:
            self._forget()
        if new := [word for word in dict.fromkeys(found) if word not in self._place]:
            self._remember(new)
        scores = self._scores[np.fromiter(map(self._place.__getitem__, found), np.int64, len(found))]
        best = int(scores.sum(0).argmax())
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return self.langs[best], float((odds[:, best] / odds.sum(1)).mean())


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The ``limit`` most frequent features of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "feature")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).select("feature", "lang", "n").toArrow()


def _sample(labelled: DataFrame, text_col: str, lang_col: str, sample_texts: int) -> DataFrame:
    """``(lang, text)``: about ``sample_texts`` distinct texts of each language, or all if it has fewer."""
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    drawn = F.xxhash64("text")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct(drawn).alias("texts"))
    shares = sizes.select("lang", F.ceil(F.lit(1_000_000_000 * sample_texts) / F.col("texts")).alias("share"))
    return usable.join(F.broadcast(shares), "lang").where(F.pmod(drawn, F.lit(1_000_000_000)) < F.col("share")).select("lang", "text").distinct()


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> Backoff:
    """A model of all languages among ``labelled``, from about ``sample_texts`` distinct texts of each.

    The sample is drawn by a hash of the text; a language with fewer texts gives all it has.
    Rows with a null text or language are left out.  The model keeps the ``MODEL_WORDS`` most
    frequent words and the ``MODEL_GRAMS`` most frequent n-grams of each language; without
    labelled texts it is empty and every prediction is ``und``.
    """
    sample = _sample(labelled, text_col, lang_col, sample_texts)
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    words = sample.select("lang", found.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = words.persist()
    try:
        padded = F.concat(F.lit(" "), "word", F.lit(" "))
        sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded)))
        grams = F.flatten(F.transform(sizes, lambda size: F.transform(
            F.sequence(F.lit(1), F.length(padded) - size + 1), lambda start: F.substr(padded, start, size)
        )))
        counted = words.select("lang", "n", F.explode(grams).alias("feature")).groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        totals = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        top = pa.concat_tables([
            _most_frequent(words.select("lang", F.concat(F.lit("="), "word").alias("feature"), "n"), MODEL_WORDS),
            _most_frequent(counted, MODEL_GRAMS),
        ], promote_options="default")
    finally:
        words.unpersist()
    langs = sorted(totals)
    place = {lang: i for i, lang in enumerate(langs)}
    row_of: dict[str, int] = {}
    rows = np.array([row_of.setdefault(feature, len(row_of) + 1) for feature in top["feature"].to_pylist()], np.int64)
    having = np.array([place[lang] for lang in top["lang"].to_pylist()], np.int64)
    total = np.array([totals[lang] for lang in langs], np.float64)
    # Not having a feature costs what half an occurrence in the largest sample would.
    gains = np.log(top["n"].to_numpy() / total[having]) - np.log(0.5 / total.max(initial=1.0))
    order = np.argsort(rows, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(row_of) + 1))])
    return Backoff(langs, row_of, starts, having[order], gains[order])


def identify(model: Backoff, docs: DataFrame, text: str | Column) -> Column:
    """``(lang, score)`` of each whole text; ``und`` with score 0 for null texts and texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast((model.langs, model.row_of, model.starts, model.having, model.gains))

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Backoff(*shared.value)
        for batch in slices(batches):
            langs, scores = zip(*(scorer.predict(text.as_py()) for text in batch)) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
