"""Byte-level BPE token ids of whole texts, and their exact bytes back from the ids.

The tokenizer is a local file of ranks, read once on the driver and broadcast.  A long
text is encoded in segments.  A segment ends where a white-space character follows another
character: there the split pattern always ends one match and begins the next, so the
segments' ids joined are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.text import slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SEGMENT_CHARS = 1 << 16
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in order in pieces of ``size`` characters or a little more, cut at safe boundaries."""
    begin = 0
    while len(text) - begin > size:
        cut = _BOUNDARY.search(text, begin + size)
        if not cut:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


class Tokenizer:
    """Encodes text columns to ids and decodes id columns to bytes."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())
        self._pattern = pattern

    def encode(self, text: str | Column) -> Column:
        """The ids of a whole text, text that looks like a special token being ordinary text; none for null."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _encoding(ranks.value, pattern).encode_to_numpy
            for batch in slices(batches):
                parts, ends = [np.empty(0, np.uint32)], [0]
                for text in batch:
                    found = [encode(s, disallowed_special=()) for s in segments(text.as_py() or "")]
                    parts += found
                    ends.append(ends[-1] + sum(map(len, found)))
                values = np.concatenate(parts).view(np.int32)
                yield pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(values))

        return ids(text)

    def decode(self, ids: str | Column) -> Column:
        """The raw bytes that ids stand for, valid UTF-8 or not; none for null."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _encoding(ranks.value, pattern).decode_bytes
            for batch in slices(batches):
                yield pa.array([decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in batch], pa.binary())

        return raw(ids)
