"""Raw dump files as lines with byte offsets, read in parallel byte ranges.

``spark.read.format("dump_lines")`` (after :func:`register`) yields ``(path, offset,
line)``: one row per text line, ``offset`` being the UTF-8 byte offset of the line's
start in its file.  Each file is cut into byte ranges of ``splitBytes``; a line
belongs to the range its first byte falls in, so ranges can be read independently
and every line is read exactly once.  Files are opened through pyarrow's file
systems, so local paths and cluster file systems with a pyarrow driver both work.

:func:`scan_dump_files` feeds those lines to the parallel record scan.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bibrank.functions.xml import PUBLICATION_TYPES
from bibrank.sources.dump_scan import ScanResult, scan_chunks

# Readers run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 1024 * 1024
BATCH_LINES = 8192
# Bytes of text per scan chunk: chunks are runs of consecutive lines.
CHUNK_BYTES = 8 * 1024 * 1024
SCHEMA = "path string, offset long, line string"


def _filesystem(path: str):
    """The pyarrow file system for ``path`` and the path within it; ``file:`` URIs are local."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _list_files(paths: Sequence[str]) -> list[tuple[str, int]]:
    files = []
    for path in paths:
        filesystem, inner = _filesystem(path)
        info = filesystem.get_file_info(inner)
        if info.type == pafs.FileType.Directory:
            selector = pafs.FileSelector(inner, recursive=True)
            entries = filesystem.get_file_info(selector)
            prefix = path[: len(path) - len(inner)] if "://" in path and path.endswith(inner) else ""
            files += [
                (prefix + e.path, e.size)
                for e in entries
                if e.type == pafs.FileType.File and not e.base_name.startswith((".", "_"))
            ]
        elif info.type == pafs.FileType.File:
            files.append((path, info.size))
    return sorted(files)


class ByteRange(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        super().__init__((path, start, end))
        self.path, self.start, self.end = path, start, end


class DumpLinesReader(DataSourceReader):
    def __init__(self, options):
        self.paths = json.loads(options["paths"])
        self.split = int(options.get("splitBytes", SPLIT_BYTES))

    def partitions(self):
        ranges = []
        for path, size in _list_files(self.paths):
            start = 0
            while start < max(size, 1):
                ranges.append(ByteRange(path, start, min(start + self.split, size)))
                start += self.split
        return ranges

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        filesystem, inner = _filesystem(partition.path)
        with filesystem.open_input_file(inner) as fh:
            # Start one byte early: a line belongs to the range if a line break stands before it.
            start = max(0, partition.start - 1)
            fh.seek(start)
            held, skipping = b"", partition.start > 0
            while start < partition.end:
                block = fh.read(BLOCK_BYTES)
                held += block
                # Cut the block once, after its last line break; what follows waits for the next.
                cut = held.rfind(b"\n") + 1 if block else len(held)
                if not cut and block:
                    continue
                whole, held = held[:cut], held[cut:]
                pieces = whole.removesuffix(b"\n").split(b"\n") if whole else []
                starts = list(accumulate((len(piece) + 1 for piece in pieces), initial=start))
                keep = range(int(skipping and bool(pieces)), bisect_left(starts, partition.end, hi=len(pieces)))
                skipping = skipping and not pieces
                start += len(whole)
                for first in range(keep.start, keep.stop, BATCH_LINES):
                    last = min(first + BATCH_LINES, keep.stop)
                    lines = [piece.decode("utf-8", errors="replace") for piece in pieces[first:last]]
                    yield pa.RecordBatch.from_pydict(
                        {"path": [partition.path] * len(lines), "offset": starts[first:last], "line": lines}
                    )
                if not block:
                    break


class DumpLinesSource(DataSource):
    """``spark.read.format("dump_lines").option("paths", '["a", "b"]').load()``: lines with byte offsets."""

    @classmethod
    def name(cls):
        return "dump_lines"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return DumpLinesReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(DumpLinesSource)


def read_dump_lines(spark: SparkSession, paths: Sequence[str] | str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``(path, offset, line)`` for every line of the files (or folders) in ``paths``."""
    register(spark)
    listed = json.dumps([paths] if isinstance(paths, str) else list(paths))
    return spark.read.format("dump_lines").option("paths", listed).option("splitBytes", str(split_bytes)).load()


def scan_dump_files(
    spark: SparkSession,
    paths: Sequence[str] | str,
    tags: Sequence[str] = PUBLICATION_TYPES,
    split_bytes: int = SPLIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> ScanResult:
    """Tagged records of raw dump files; the result does not depend on split or chunk sizes."""
    lines = read_dump_lines(spark, paths, split_bytes)
    chunked = lines.select(
        "path", F.floor(F.col("offset") / chunk_bytes).cast("long").alias("chunk"), "offset", "line"
    )
    return scan_chunks(chunked, tags)
