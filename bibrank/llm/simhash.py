"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a few differing bits.

Finding the links:

1. Equal fingerprints become one row, so exact copies cost nothing further.
2. A fingerprint is cut into ``RADIUS + 2`` parts.  Two fingerprints that differ in at
   most ``RADIUS`` bits agree in at least two parts, so each fingerprint is filed once
   under every pair of parts, and every link lies inside some file.
3. A file's fingerprints are compared bit-sliced: 64 of them are stored as 64 vertical
   bit planes, one machine word holds one bit of all 64, and carry-save counters add up
   their distances to many fingerprints at a time, a plane per step.  A block is left as
   soon as every distance in it exceeds the radius.
4. Of each file only a spanning forest of its links is returned, never all pairs.

A file larger than ``BLOCK`` fingerprints is split into blocks, and each pair of blocks is
a unit of work of its own, so one crowded file spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.text import slices
from bibrank.operators.components import smallest_reachable
from bibrank.session import saved

SEED = 42
SHINGLE = 3
RADIUS = 3
BLOCK = 2048
_ONE = np.uint64(1)
_ALL = np.uint64(2**64 - 1)


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """XXH64 of every run of ``size`` words, ASCII letters lower-cased; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(b" ".join(run), SEED) for run in runs), np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; zero for none."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column, size: int = SHINGLE) -> Column:
    """The fingerprint of a whole text as a signed 64-bit integer; zero for null or wordless texts."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            found = np.fromiter((simhash(shingle_hashes(t.as_py(), size)) for t in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return of(text)


def within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``right`` lie within ``radius`` bits of each of ``left``, packed 64 to a word.

    Row i, word w, bit j tells about ``left[i]`` and ``right[64 * w + j]``.  The counters
    start so high that a distance past the radius carries out of the last one, which
    ``beyond`` remembers.  Words in which all 64 are beyond are dropped on the way.
    """
    count = -(-len(right) // 64)
    padded = np.zeros(count * 64, np.uint64)
    padded[: len(right)] = right
    bits = np.unpackbits(padded.view(np.uint8).reshape(count, 64, 8), axis=2, bitorder="little")
    by_plane = np.ascontiguousarray(bits.transpose(2, 0, 1))
    planes = np.packbits(by_plane, axis=2, bitorder="little").view(np.uint64)[:, :, 0]
    unused = np.zeros(count, np.uint64)
    if len(right) % 64:
        unused[-1] = _ALL << np.uint64(len(right) % 64)
    rows, words = (axis.ravel() for axis in np.indices((len(left), count)))
    beyond = unused[words]
    digits = max(1, radius.bit_length())
    start = 2**digits - 1 - radius
    counters = [np.full(len(rows), _ALL if start >> k & 1 else np.uint64(0)) for k in range(digits)]
    for plane in range(64):
        mine = np.where(left >> np.uint64(plane) & _ONE, _ALL, np.uint64(0))
        carry = mine[rows] ^ planes[plane][words]
        for k, counter in enumerate(counters):
            counters[k] = counter ^ carry
            carry &= counter
        beyond |= carry
        if plane % 8 == 7:
            open_ = np.flatnonzero(beyond != _ALL)
            rows, words, beyond = rows[open_], words[open_], beyond[open_]
            counters = [counter[open_] for counter in counters]
    near = np.zeros((len(left), count), np.uint64)
    near[rows, words] = ~beyond
    return near


def forest(near: np.ndarray, count: int) -> list[tuple[int, int]]:
    """A spanning forest ``(member, root)`` of the links in a symmetric packed matrix of ``count`` rows."""
    linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
    if not len(linked):
        return []
    links, waiting = [], np.zeros(count, bool)
    waiting[linked] = True
    for root in linked:
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = np.array([root])
        while len(reached):
            around = np.bitwise_or.reduce(near[reached], axis=0)
            seen = np.unpackbits(around.view(np.uint8), bitorder="little")[:count].astype(bool)
            reached = np.flatnonzero(seen & waiting)
            waiting[reached] = False
            links += [(int(member), int(root)) for member in reached]
    return links


def _parts(radius: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of the parts that a fingerprint is cut into."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def _file_keys(value: Column, radius: int) -> Column:
    """One key for each pair of parts: the pair's number and both parts' bits."""

    def bits(shift: int, width: int) -> Column:
        return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(2**width - 1))

    pairs = combinations(_parts(radius), 2)
    return F.array(
        *[
            F.shiftleft(F.shiftleft(bits(*a), b[1]).bitwiseOR(bits(*b)), 8).bitwiseOR(F.lit(number))
            for number, (a, b) in enumerate(pairs)
        ]
    )


def close_links(values: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """``(src, dst)``: links that connect all distinct ``value`` rows within ``radius`` bits of each other."""
    filed = saved(
        values.select(F.explode(_file_keys(F.col("value"), radius)).alias("key"), "value"), "fingerprint-files"
    )
    crowded = (
        filed.groupBy("key").count().where(F.col("count") > 1)
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (
        filed.join(crowded, "key")
        .select("key", "value", own.alias("own"), other.alias("other"))
        .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "value")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _whole_units(batches, block):
            links = forest(within(unit, unit, radius), len(unit))
            pairs = np.array(links, np.int64).reshape(-1, 2)
            ends = unit.view(np.int64)
            yield pa.record_batch({"src": ends[pairs[:, 0]], "dst": ends[pairs[:, 1]]})

    return (
        units.repartition("key", "a", "b")
        .sortWithinPartitions("key", "a", "b")
        .mapInArrow(compare, "src long, dst long")
    )


def _whole_units(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[np.ndarray]:
    """Fingerprints of one or more whole units at a time, small units together.

    Comparing across units costs little and only finds links that are real.
    """
    held_keys, held = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
        held_keys = np.concatenate([held_keys, keys])
        held = np.concatenate([held, batch.column(3).to_numpy().view(np.uint64)])
        starts = np.flatnonzero((held_keys[1:] != held_keys[:-1]).any(axis=1)) + 1
        begin = 0
        for i, end in enumerate(starts):
            following = starts[i + 1] if i + 1 < len(starts) else len(held)
            if following - begin > block // 4:
                yield held[begin:end]
                begin = end
        held_keys, held = held_keys[begin:], held[begin:]
    if len(held):
        yield held


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(value, group, component)`` for each distinct fingerprint of ``(id, value)`` rows.

    ``group`` is the smallest fingerprint reachable, ``component`` the smallest id in the group.
    """
    firsts = saved(prints.groupBy("value").agg(F.min("id").alias("first")), "fingerprint-firsts")
    labels = smallest_reachable(close_links(firsts.select("value"), radius))
    members = firsts.join(labels, firsts["value"] == labels["node"], "left").select(
        "value", "first", F.coalesce("component", "value").alias("group")
    )
    # A table of its own, so that the planner can split a very large group's rows over tasks.
    smallest = saved(members.groupBy("group").agg(F.min("first").alias("component")), "fingerprint-groups")
    return members.join(smallest, "group").select("value", "group", "component")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links of at most ``radius`` differing
    bits.  Texts without words all have fingerprint zero and link like any others.  A row
    with a null id gets the component of its group, which is null if no row there has an id.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, size).alias("value")), "fingerprints")
    return prints.join(_groups(prints, radius), "value").select("id", F.col("value").alias("fingerprint"), "component")


def first_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last.  Of rows that share an id, one text stays, and of rows
    equal in id and text any one.
    """
    prints = saved(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), fingerprint(text_col, size).alias("value")
        ),
        "fingerprints",
    )
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "copy", "times")
    of_value = prints.groupBy("value", "id", "copy").agg(F.count("*").alias("times")).groupBy("value").agg(F.min(place).alias("first"))
    of_group = of_value.join(_groups(prints, radius), "value").groupBy("group").agg(F.min("first").alias("first"))
    firsts = saved(of_group.select("first.*"), "group-firsts")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = docs[id_col].eqNullSafe(chosen["id"]) & (F.xxhash64(docs[text_col]) == chosen["copy"])
        return docs.join(chosen, same, "left_semi")

    repeated = firsts.where(F.col("times") > 1)
    kept = rows_of(firsts.where(F.col("times") == 1))
    return kept if repeated.isEmpty() else kept.unionByName(rows_of(repeated).dropDuplicates([id_col, text_col]))
