"""MinHash near-duplicates: documents linked when their sets of word shingles overlap enough.

1. A text's set of shingles gets ``BANDS * ROWS`` minima, one for each of as many universal
   hash functions.  Equal sets become one node, so exact copies cost nothing further.
2. Nodes that agree in all minima of a band are candidates.  Their signatures, one bit of
   every minimum, and their set sizes turn away candidates that are too unlike, and what
   is left joins nodes into groups.  A link can only lie inside a group.
3. Each group's sets are read once and compared in full.  A search from member to member
   leaves out those already reached, so a tight group takes little more than one look at
   each, and yields a spanning forest of its links instead of all pairs.
4. Connected components over the links, by alternating large-star and small-star.

Crowded bands are compared in pairs of blocks, and a group too large for one task is dealt
over parts.  Then only what a part could not join to the group's largest component visits the
other parts.

Two texts at the least overlap share no band with a probability of ``(1 - overlap ** ROWS) **
BANDS``: 5e-11 at 85 %, 5e-8 at 80 %.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.simhash import forest
from bibrank.llm.text import slices
from bibrank.operators.components import smallest_reachable
from bibrank.operators.joins import bounded_broadcast
from bibrank.session import saved

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 32, 4
BLOCK = 1024
# Shingles that one task compares; every member counts as so many more.
PART_SHINGLES, MEMBER_SHINGLES = 4_000_000, 1_000
SKETCH = "struct<size:int,digest:binary,bands:array<long>,low:long,high:long>"
_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64) * 2 + 1
_BAND_MULTIPLIERS = _random.integers(0, 2**63, ROWS, np.uint64) * 2 + 1
_WORD_MULTIPLIERS = _random.integers(0, 2**63, 64, np.uint64) * 2 + 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingles(text: str | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words, ASCII letters lower-cased; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found = np.array([hashes[word] for word in words], np.uint64)
    run = min(size, len(words))
    count = len(words) - run + 1
    mixed = np.full(count, run, np.uint64)
    for i in range(run):
        mixed += found[i : i + count] * _WORD_MULTIPLIERS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 512):
        part = _MULTIPLIERS[:, None] * hashes[None, start : start + 512]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def sketch(text: str | Column, size: int = SHINGLE) -> Column:
    """A text's set size, the set's digest, a key for each band, and a signature of one bit per minimum."""

    @F.arrow_udf(SKETCH)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            hashes, rows = _WordHashes(), []
            for text in batch:
                found = shingles(text.as_py(), size, hashes)
                if not len(found):
                    rows.append((0, b"", [], 0, 0))
                    continue
                least = minima(found)
                bands = (least.reshape(BANDS, ROWS) * _BAND_MULTIPLIERS).sum(axis=1, dtype=np.uint64)
                # The lowest bits of a product are poorly mixed, the highest of a minimum are zero.
                low, high = np.packbits((least >> np.uint64(20) & np.uint64(1)).astype(bool)).view(np.int64)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands.view(np.int64), int(low), int(high)))
            sizes, digests, bands, low, high = zip(*rows)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                    pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                ],
                names=["size", "digest", "bands", "low", "high"],
            )

    return of(text)


def most_differing(percent: int) -> int:
    """How many signature bits may differ between sets that overlap by ``percent``: six standard deviations."""
    count, share = BANDS * ROWS, (1 - percent / 100) / 2
    return math.ceil(count * share + 6 * math.sqrt(count * share * (1 - share)))


def candidate_links(nodes: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """``(src, dst)``: links that connect all ``nodes`` that agree in a band and may overlap by ``percent``."""
    filed = nodes.select(F.explode("bands").alias("band"), "node", "size", "low", "high")
    crowded = saved(
        filed.groupBy("band").count().where("count > 1").select("band", F.ceil(F.col("count") / block).cast("int").alias("blocks")),
        "shared-bands",
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = (
        filed.join(bounded_broadcast(crowded), "band")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("band", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "size", "low", "high")
    )
    limit = most_differing(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, size, low, high in _whole_units(batches, block // 2):
            low, high = low.view(np.uint64), high.view(np.uint64)
            apart = np.bitwise_count(low[:, None] ^ low) + np.bitwise_count(high[:, None] ^ high)
            near = (apart <= limit) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))
            near = np.pad(near, ((0, 0), (0, -len(node) % 64)))
            links = np.array(forest(np.packbits(near, axis=1, bitorder="little").view(np.uint64), len(node)), np.int64)
            yield pa.record_batch({"src": node[links.reshape(-1, 2)[:, 0]], "dst": node[links.reshape(-1, 2)[:, 1]]})

    return units.repartition("band", "a", "b").sortWithinPartitions("band", "a", "b").mapInArrow(compare, "src long, dst long")


def _whole_units(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[np.ndarray]:
    """Node, size and signature of one or more whole units at a time, small units together.

    Comparing across units costs little and only adds candidates that are alike.
    """
    held = np.empty((7, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])], axis=1)
        ends = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
        begin = 0
        for end, following in zip(ends, [*ends[1:], held.shape[1]]):
            if following - begin > together:
                yield held[3:, begin:end]
                begin = end
        held = held[:, begin:]
    if held.shape[1]:
        yield held[3:]


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``, which overlap by at least ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(codes), bool)
    links, waiting = [], np.arange(len(sets))
    while len(waiting) > 1:
        border, waiting = [waiting[0]], waiting[1:]
        held = None
        while border and len(waiting):
            at = border.pop()
            if held is None:
                held = np.concatenate([parts[i] for i in waiting])
                starts = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
            marked[parts[at]] = True
            shared = np.add.reduceat(marked[held], starts, dtype=np.int64)
            marked[parts[at]] = False
            near = 100 * shared >= percent * (sizes[at] + sizes[waiting] - shared)
            if near.any():
                links += [(at, member) for member in waiting[near]]
                border += list(waiting[near])
                waiting, held = waiting[~near], None
    return links


def _links(units: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links inside each ``(group, part)`` of ``(node, shingles)`` rows."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = linked([np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]], percent)
        ends = nodes[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"src": ends[:, 0], "dst": ends[:, 1]})

    return units.groupBy("group", "part").applyInArrow(compare, "src long, dst long")


def full_links(members: DataFrame, percent: int, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """``(src, dst)``: links that connect what overlaps by ``percent`` within each group of ``(group, node, shingles)``.

    A group over ``part_shingles`` is dealt over parts, which are joined inside first.  Then the
    first member of each part's largest component visits all parts, and last everything that is
    still outside the group's largest component does.
    """
    weight = F.octet_length("shingles") / 8 + MEMBER_SHINGLES
    parts = members.groupBy("group").agg(F.ceil(F.sum(weight) / part_shingles).cast("int").alias("parts"))
    dealt = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    links = saved(_links(dealt, percent), "overlaps")
    split = parts.where("parts > 1")
    if split.isEmpty():
        return links
    dealt = saved(dealt.where("parts > 1"), "large-groups")
    for whole in (False, True):
        labels = smallest_reachable(links)
        labelled = dealt.drop("shingles").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        within = ["group"] if whole else ["group", "part"]
        counted = labelled.groupBy(*within, "component").agg(F.count("*").alias("times"), F.min("node").alias("first"))
        largest = counted.groupBy(*within).agg(F.max(F.struct("times", "component", "first")).alias("largest"))
        if whole:
            visitors = labelled.join(largest, "group").where(F.col("component") != F.col("largest.component")).select("node")
        else:
            visitors = largest.select(F.col("largest.first").alias("node"))
        sent = dealt.join(visitors, "node", "left_semi").withColumn(
            "elsewhere", F.explode(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
        )
        units = dealt.select("group", "part", "node", "shingles").unionByName(
            sent.select("group", F.col("elsewhere").alias("part"), "node", "shingles")
        )
        links = saved(links.unionByName(_links(units, percent)), "overlaps")
    return links


def _shingle_sets(text: str | Column, size: int) -> Column:
    @F.arrow_udf("binary")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            hashes = _WordHashes()
            yield pa.array([shingles(text.as_py(), size, hashes).tobytes() for text in batch], pa.binary())

    return of(text)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links between texts whose shingle sets have
    at least ``percent`` % of their union in common.  Texts without a word link to nothing.  A
    row with a null id gets the component of its group, which is null if no row there has an id.
    """
    sketches = saved(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), sketch(text_col, size).alias("sketch")).select(
            "id", "copy", "sketch.*"
        ),
        "sketches",
    )
    same = sketches.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.min(F.struct("id", "copy")).alias("shown"),
        *[F.any_value(name).alias(name) for name in ("size", "bands", "low", "high")],
    )
    nodes = saved(same.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    groups = smallest_reachable(candidate_links(nodes, percent))
    roots = groups.select(F.col("component").alias("node"), "component").distinct()
    wanted = saved(
        groups.unionByName(roots).join(nodes, "node").select("node", F.col("component").alias("group"), "shown.*"), "candidates"
    ).select("node", "group", F.col("id").alias("of"), F.col("copy").alias("of_copy"))
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = text.join(bounded_broadcast(wanted), F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_copy")))
    once = found.dropDuplicates(["node"])
    members = saved(once.select("node", "group", _shingle_sets("text", size).alias("shingles")), "candidate-sets")
    labels = smallest_reachable(full_links(members, percent))
    labelled = nodes.select("node", "digest", "first").join(labels, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("root")
    )
    smallest = saved(labelled.groupBy("root").agg(F.min("first").alias("component")), "near-duplicate-groups")
    of_set = saved(labelled.join(smallest, "root").select("digest", "component"), "set-groups")
    return sketches.join(of_set, "digest", "left").select(
        "id", F.col("size").cast("bigint").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component"),
    )
