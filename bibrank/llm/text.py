"""Words and other text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


# Rows that a Python task works on at a time; Spark's own batches hold up to 64 MB of text.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.Array | tuple[pa.Array, ...]]) -> Iterator[pa.Array | tuple[pa.Array, ...]]:
    """The same rows in slices of ``SLICE_ROWS``, so that only a slice's results are in memory."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), SLICE_ROWS):
            part = tuple(column.slice(start, SLICE_ROWS) for column in columns)
            yield part if isinstance(batch, tuple) else part[0]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: str | Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: str | Column) -> Column:
    return F.size(words(text)).cast("bigint")


def code_order(column: str | Column) -> list[Column]:
    """Ascending by code point, null last."""
    return [F.col(column).asc_nulls_last() if isinstance(column, str) else column.asc_nulls_last()]
