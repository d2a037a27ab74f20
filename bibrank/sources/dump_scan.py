"""Split raw dump text into tagged publication records, in parallel and independent of splits.

Rules.  A file's text is its lines in order, each followed by ``\\n``, in UTF-8.  From
the start of the file the scan finds the earliest start tag ``<T `` (a tag name then
a space) of any configured type T; the record runs through the first later ``</T>``,
both tags included, and the search resumes after it.  Text between records, other
elements and start tags without a space (``<article>``) are skipped.  Nesting is not
tracked, so a record missing its end tag swallows later ones; a start with no end tag
at all is cut off, and it and the rest of the file give nothing.

Parallel plan.  The scan is a finite-state machine (idle, or inside a record of type
T) and state machines compose, so no file passes whole through one task:

1. lines are cut into chunks of consecutive lines, each with its byte offset;
2. every chunk summarises, for each possible entry state, the state it leaves in
   (one small row per chunk);
3. one fold per file over those summaries gives each chunk its real entry state;
4. every chunk is scanned again from that state and emits its records, or the
   pieces of records that continue into the next chunk;
5. only records spanning chunks are reassembled, grouped by their start.

Steps 2 and 4 run over the same cached, chunk-partitioned lines, so the text is
shuffled once.  What step 4 cuts out is cached too: whole records and pieces are read from it.  The per-chunk work is a byte-level regular-expression pass in pandas;
records are never decoded as XML.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibrank.functions.xml import PUBLICATION_TYPES, record_key

# The chunk functions below run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines per chunk of a line table; files read by byte ranges use their own chunking.
LINES_PER_CHUNK = 20_000
IDLE = 0
INHERITED = -1

SUMMARY_SCHEMA = "path string, chunk long, exit_state array<int>, exit_open array<long>"
ENTRY_SCHEMA = "path string, chunk long, entry_state int, entry_open long, last boolean"
PART_SCHEMA = (
    "path string, chunk long, start_offset long, record_type string, "
    "end_offset long, whole boolean, text binary"
)


def _event_pattern(tags: Sequence[str]) -> re.Pattern:
    alt = "|".join(re.escape(t) for t in tags)
    return re.compile(("<(?:(" + alt + ") |/(" + alt + ")>)").encode("ascii"))


def _events(data: bytes, pattern: re.Pattern, index: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """``(kind, tag, position)`` per tag in ``data``: kind 1 for a start, 2 for an end (position past it)."""
    out = []
    for m in pattern.finditer(data):
        if m.group(1) is not None:
            out.append((1, index[m.group(1)], m.start()))
        else:
            out.append((2, index[m.group(2)], m.end()))
    return out


def _run(events, state: int, open_at: int):
    """Advance the machine over ``events``; returns ``(state, open_at, records)``.

    ``records`` holds ``(start, end, tag)`` for records closed here; ``start`` may be
    ``INHERITED`` for the record that was open on entry.
    """
    records = []
    for kind, tag, pos in events:
        if state == IDLE:
            if kind == 1:
                state, open_at = tag, pos
        elif kind == 2 and tag == state:
            records.append((open_at, pos, state))
            state, open_at = IDLE, INHERITED
    return state, open_at, records


def _chunk_bytes(pdf: pd.DataFrame) -> tuple[bytes, int]:
    pdf = pdf.sort_values("offset")
    data = b"".join(line.encode("utf-8") + b"\n" for line in pdf["line"])
    return data, int(pdf["offset"].iloc[0])


def _summarize(tags: Sequence[str]):
    pattern = _event_pattern(tags)
    index = {t.encode("ascii"): i + 1 for i, t in enumerate(tags)}

    def summarize(key, pdf):
        data, base = _chunk_bytes(pdf)
        events = _events(data, pattern, index)
        states, opens = [], []
        for entry in range(len(tags) + 1):
            state, open_at, _ = _run(events, entry, INHERITED)
            states.append(state)
            opens.append(open_at + base if open_at != INHERITED else INHERITED)
        return pd.DataFrame(
            {"path": [key[0]], "chunk": [key[1]], "exit_state": [states], "exit_open": [opens]}
        )

    return summarize


def _fold(key, pdf):
    """Entry state of every chunk of one file, from the chunks' summaries in order."""
    pdf = pdf.sort_values("chunk")
    state, open_at = IDLE, INHERITED
    entries, opens = [], []
    for exit_states, exit_opens in zip(pdf["exit_state"], pdf["exit_open"]):
        entries.append(state)
        opens.append(open_at)
        nxt, started = int(exit_states[state]), int(exit_opens[state])
        # INHERITED: the record open on entry is still open; otherwise a new one began here.
        open_at = open_at if nxt != IDLE and started == INHERITED else started
        state = nxt
    # The row after the last chunk carries the state at the end of the file.
    chunks = list(pdf["chunk"]) + [int(pdf["chunk"].iloc[-1]) + 1]
    entries.append(state)
    opens.append(open_at)
    return pd.DataFrame(
        {
            "path": key[0],
            "chunk": chunks,
            "entry_state": entries,
            "entry_open": opens,
            "last": [False] * (len(chunks) - 1) + [True],
        }
    )


def _extract(tags: Sequence[str]):
    pattern = _event_pattern(tags)
    index = {t.encode("ascii"): i + 1 for i, t in enumerate(tags)}

    def extract(key, lines, entry):
        cols = {k: [] for k in ("start_offset", "record_type", "end_offset", "whole", "text")}
        if not lines.empty and not entry.empty:
            data, base = _chunk_bytes(lines)
            open_at = int(entry["entry_open"].iloc[0])
            events = _events(data, pattern, index)
            state, cursor_open, done = _run(events, int(entry["entry_state"].iloc[0]), INHERITED)
            for start, end, tag in done:
                whole = start != INHERITED
                cols["start_offset"].append(base + start if whole else open_at)
                cols["record_type"].append(tags[tag - 1])
                cols["end_offset"].append(base + end)
                cols["whole"].append(whole)
                cols["text"].append(data[start if whole else 0 : end])
            if state != IDLE:
                # A record still open at the end of the chunk: its piece runs to the chunk's end.
                inherited = cursor_open == INHERITED
                cols["start_offset"].append(open_at if inherited else base + cursor_open)
                cols["record_type"].append(tags[state - 1])
                cols["end_offset"].append(None)
                cols["whole"].append(False)
                cols["text"].append(data[0 if inherited else cursor_open :])
        n = len(cols["text"])
        return pd.DataFrame(
            {
                "path": pd.Series([key[0]] * n, dtype=object),
                "chunk": pd.Series([key[1]] * n, dtype="int64"),
                "start_offset": pd.Series(cols["start_offset"], dtype="int64"),
                "record_type": pd.Series(cols["record_type"], dtype=object),
                "end_offset": pd.Series(cols["end_offset"], dtype="Int64"),
                "whole": pd.Series(cols["whole"], dtype=bool),
                "text": pd.Series(cols["text"], dtype=object),
            }
        )

    return extract


def with_offsets(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``(path, chunk, offset, line)`` from ``(path, line_no, line)``; repeated copies of a line count once.

    ``offset`` is the UTF-8 byte offset of the line's start in its file: a
    distributed prefix sum, with per-chunk totals summed per file (one small row per
    chunk) and running sums only inside a chunk.
    """
    base = (
        lines.dropDuplicates(["path", "line_no"])
        .select(
            "path",
            "line_no",
            "line",
            F.floor((F.col("line_no") - 1) / lines_per_chunk).cast("long").alias("chunk"),
            (F.octet_length("line") + 1).cast("long").alias("nbytes"),
        )
    )
    totals = base.groupBy("path", "chunk").agg(F.sum("nbytes").alias("chunk_bytes"))
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "path", "chunk", F.coalesce(F.sum("chunk_bytes").over(earlier), F.lit(0)).alias("chunk_start")
    )
    inside = Window.partitionBy("path", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    within = base.select(
        "path", "chunk", "line", F.coalesce(F.sum("nbytes").over(inside), F.lit(0)).alias("within")
    )
    return within.join(starts, ["path", "chunk"]).select(
        "path", "chunk", (F.col("chunk_start") + F.col("within")).alias("offset"), "line"
    )


class ScanResult:
    """Records found by :func:`scan_chunks`, and starts that were cut off at the end of a file."""

    def __init__(self, records: DataFrame, cut_off: DataFrame):
        self.records = records
        self.cut_off = cut_off


def scan_chunks(chunked: DataFrame, tags: Sequence[str] = PUBLICATION_TYPES) -> ScanResult:
    """Scan ``(path, chunk, offset, line)`` rows, chunks being runs of consecutive lines.

    ``records`` has ``(path, end_offset, record_type, xml)``; ``cut_off`` has
    ``(path, start_offset, record_type)`` for a start tag that never closes.
    """
    tags = list(tags)
    spark = chunked.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_chunk = chunked.repartition(n, "path", "chunk").persist()
    summaries = by_chunk.groupBy("path", "chunk").applyInPandas(_summarize(tags), SUMMARY_SCHEMA)
    entries = summaries.groupBy("path").applyInPandas(_fold, ENTRY_SCHEMA).persist()
    parts = (
        by_chunk.groupBy("path", "chunk")
        .cogroup(entries.where(~F.col("last")).groupBy("path", "chunk"))
        .applyInPandas(_extract(tags), PART_SCHEMA)
        .persist()
    )
    type_name = F.element_at(F.array(*[F.lit(t) for t in tags]), F.col("entry_state"))
    cut_off = entries.where(F.col("last") & (F.col("entry_state") != IDLE)).select(
        "path", F.col("entry_open").alias("start_offset"), type_name.alias("record_type")
    )
    whole = parts.where(F.col("whole")).select(
        "path", "end_offset", "record_type", F.col("text").cast("string").alias("xml")
    )
    pieces = parts.where(~F.col("whole"))
    closed = pieces.where(F.col("end_offset").isNotNull()).select("path", "start_offset")
    joined = (
        pieces.join(closed, ["path", "start_offset"], "left_semi")
        .groupBy("path", "start_offset")
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.any_value("record_type").alias("record_type"),
            F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("pieces"),
        )
        .select(
            "path",
            "end_offset",
            "record_type",
            # Pieces split at line boundaries, so each one decodes on its own.
            F.array_join(F.transform("pieces", lambda p: p["text"].cast("string")), "").alias("xml"),
        )
    )
    return ScanResult(whole.unionByName(joined), cut_off)


def scan_tagged_records(lines: DataFrame, tags: Sequence[str] = PUBLICATION_TYPES) -> DataFrame:
    """``(path, end_offset, record_type, xml)`` for every record in a ``(path, line_no, line)`` table."""
    return scan_chunks(with_offsets(lines), tags).records


def unclosed_records(lines: DataFrame, tags: Sequence[str] = PUBLICATION_TYPES) -> DataFrame:
    """Problems of the dump files: ``(path, start_offset, record_type, problem)``.

    ``cut_off``: a start tag that never closes, losing the rest of its file.
    ``swallows``: a record whose text, after its first character, holds another start
    tag of a configured type, so a missing end tag made it swallow later records.
    """
    result = scan_chunks(with_offsets(lines), tags)
    alt = "|".join(tags)
    swallowing = result.records.where(F.substring("xml", 2, 1 << 30).rlike(f"<(?:{alt}) ")).select(
        "path",
        (F.col("end_offset") - F.octet_length("xml")).alias("start_offset"),
        "record_type",
        F.lit("swallows").alias("problem"),
    )
    cut = result.cut_off.withColumn("problem", F.lit("cut_off"))
    return swallowing.unionByName(cut)


def file_summary(lines: DataFrame, tags: Sequence[str] = PUBLICATION_TYPES) -> DataFrame:
    """Per file: ``(path, lines, bytes, records)``; bytes counts each line plus its line break."""
    sizes = lines.groupBy("path").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).cast("long").alias("bytes")
    )
    found = scan_tagged_records(lines, tags).groupBy("path").agg(F.count("*").alias("records"))
    return sizes.join(found, "path", "left").select(
        "path", "lines", "bytes", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Scanned records with their publication key: ``(path, end_offset, record_type, rec_key, xml)``."""
    return records.select("path", "end_offset", "record_type", record_key("xml").alias("rec_key"), "xml")

