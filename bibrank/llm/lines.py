"""Removing passages that stand earlier in a corpus, wherever they stand.

Texts are cut at line breaks and behind punctuation marks, and shorter pieces are put
together until a unit has ``UNIT_WORDS`` words, so that a passage is found inside a longer line
too.  Every unit is normalised (case folded, white space squeezed) and hashed.  Only hashes, ids
and offsets are grouped; the earliest occurrence by document id and offset stays.

Neighbouring repeated units make up a passage, which goes if it has ``PASSAGE_WORDS`` words.
Anything shorter stays, since equal phrases are no sign of copying.  In scripts that put no blanks
between words, every line of ``LINE_LETTERS`` letters is a unit and a passage of its own.  Each
document keeps a record of the original offsets of what it lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.text import slices
from bibrank.session import saved

UNIT_WORDS = 8
PASSAGE_WORDS = 25
LINE_LETTERS = 20
_PIECE = re.compile(r"\S[^\n]*?(?:[.!?,;:]+(?=\s)|(?=\n)|\Z)")
# Thai, Lao, Tibetan, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = re.compile("[ก-໿ཀ-ྼက-႟ក-៓々-〇ぁ-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
_BLANKS = re.compile(r"[^\S\n]*")
UNITS = "array<struct<number:int,start:int,end:int,words:int,digest:binary>>"
CUT = "struct<text:string,removed:array<struct<start:int,end:int>>>"


def units(text: str) -> Iterator[tuple[int, int, int, list[str]]]:
    """``(number, start, end, words)`` of each unit in order.

    Numbers leave a gap on both sides of a line that is a passage of its own.
    """
    number, start, end, words = 0, 0, 0, []
    for piece in _PIECE.finditer(text):
        own = piece.group().casefold().split()
        alone = not text.isascii() and len(_UNSPACED.findall(piece.group())) >= LINE_LETTERS
        if words and (alone or max(len(words), len(own)) >= UNIT_WORDS):
            yield number, start, end, words
            number, words = number + 1, []
        start, end = start if words else piece.start(), piece.end()
        words = words + own
        if alone:
            yield number + 1, start, end, words + [""] * PASSAGE_WORDS
            number, words = number + 3, []
    if words:
        yield number, start, end, words


def unit_digests(text: str | Column) -> Column:
    """The numbered units of a text with their offsets in code points, words and digests."""

    @F.arrow_udf(UNITS)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["number", "start", "end", "words", "digest"]
        kinds = [pa.int32()] * 4 + [pa.binary()]
        for batch in slices(batches):
            rows, offsets = [], [0]
            for text in batch:
                for number, start, end, words in units(text.as_py() or ""):
                    rows.append((number, start, end, len(words), xxhash.xxh3_128_digest(" ".join(words).encode())))
                offsets.append(len(rows))
            columns = zip(*rows) if rows else [[]] * len(names)
            found = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    return digests(text)


def passages(text: str, repeated: list[dict]) -> list[tuple[int, int]]:
    """What to cut from ``text``: long enough runs of ``repeated`` units, with the blanks behind them.

    A passage that starts a line takes the line break behind it along or, at the end of the text,
    the one before it.
    """
    runs: list[list[dict]] = []
    for unit in repeated:
        if runs and unit["number"] == runs[-1][-1]["number"] + 1:
            runs[-1].append(unit)
        else:
            runs.append([unit])
    spans = []
    for run in runs:
        if sum(unit["words"] for unit in run) < PASSAGE_WORDS:
            continue
        start, end = run[0]["start"], _BLANKS.match(text, run[-1]["end"]).end()
        if start == 0 or text[start - 1] == "\n":
            if end < len(text):
                end += text[end] == "\n"
            elif start and not (spans and spans[-1][1] == start):
                start -= 1
        spans.append((start, end))
    return spans


def without_passages(text: str | Column, repeated: str | Column) -> Column:
    """``text`` without the passages that its ``repeated`` units make up, and the offsets ``removed``."""

    @F.arrow_udf(CUT)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for texts, found in slices(batches):
            kept, removed = [], []
            for text, repeated in zip(texts, found):
                text, done, parts = text.as_py(), 0, []
                spans = passages(text, repeated.as_py()) if text and repeated.is_valid else []
                for start, end in spans:
                    parts.append(text[done:start])
                    done = end
                kept.append("".join([*parts, text[done:]]) if spans else text)
                removed.append([{"start": start, "end": end} for start, end in spans])
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, kind)], names=["text", "removed"])

    return cut(text, repeated)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, removed)``: every row's text without passages that occurred earlier, and their original offsets.

    Null texts stay null.  Rows that share an id go by their text next; rows equal in both
    are one occurrence and come out equal.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    found = saved(
        keyed.select("id", "copy", F.explode(unit_digests("text")).alias("unit")).select("id", "copy", "unit.*"), "text-units"
    )
    place = F.struct("id", "copy", "start")
    counted = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    # A table of its own, so that the planner can split a very common unit's rows over tasks.
    firsts = saved(counted.where(F.col("times") > 1).select("digest", "first"), "repeated-units")
    repeats = found.join(firsts, "digest").where(~place.eqNullSafe(F.col("first")))
    repeated = repeats.groupBy(F.col("id").alias("of"), F.col("copy").alias("of_copy")).agg(
        F.sort_array(F.collect_set(F.struct("number", "start", "end", "words"))).alias("repeated")
    )
    joined = keyed.join(repeated, F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
    return joined.select("id", without_passages("text", "repeated").alias("cut")).select("id", "cut.text", "cut.removed")
