"""Dataset manifests: a hash tree over the rows of each group, and one over the groups' roots.

Every three consecutive nodes of a level are hashed into one node of the level above, until
one is left.  Only every ``KEPT_EVERY``-th level is written.  The nodes between two written
levels form aligned subtrees of at most ``3 ** KEPT_EVERY`` nodes at the bottom: a proof
recomputes those of one subtree from the written nodes below it, takes the siblings that it
needs and drops the rest.  A subtree is one unit of work, so a group of any size spreads over
many tasks, and every written level is small enough to be read again at any time.

Digests are SHA-256 in lowercase hexadecimal, and a node is the digest of its children's
digests, joined as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bibrank.operators.report import number_rows
from bibrank.session import saved

ARITY = 3
KEPT_EVERY = 6
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of a row's values: for each its length in bytes, a colon and the value, or ``-`` for null.

    Lengths keep neighbouring values apart, so no two different rows read alike.
    """

    def told(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)), 256)


def _subtree(digests: list[str], block: int, height: int) -> list[list[str]]:
    """The levels of one aligned subtree, ``digests`` first.

    The first subtree of a tree ends at a single node.  Any other has one beside it, and so goes
    up all ``height`` levels.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or block and len(levels) <= height:
        below = levels[-1]
        levels.append(
            [sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)]
        )
    return levels


def _block(height: int) -> Column:
    return F.floor(F.col("place") / ARITY**height)


def _next_kept(nodes: DataFrame, height: int) -> DataFrame:
    """The next written level above ``nodes``."""

    def top(key: tuple, table: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        digest = _subtree(table.sort_by("place")["digest"].to_pylist(), block, height)[-1][0]
        return pa.table({"tree": [tree], "place": pa.array([block], pa.int64()), "digest": [digest]})

    return saved(nodes.groupBy("tree", _block(height)).applyInArrow(top, "tree string, place long, digest string"), "manifest-level")


def _with_steps(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the ``steps`` from each up to the next written level.

    A step holds the siblings before and after a node in its run, joined.
    """

    def add(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = _subtree(table["digest"].to_pylist(), key[1].as_py(), height)[:-1]
        before, after = [], []
        for level in levels:
            runs = [level[i : i + ARITY] for i in range(0, len(level), ARITY)]
            before.append(["".join(run[:i]) for run in runs for i in range(len(run))])
            after.append(["".join(run[i + 1 :]) for run in runs for i in range(len(run))])
        count, steps = table.num_rows, len(levels)
        flat = pa.StructArray.from_arrays(
            [
                pa.array([side[k][i // ARITY**k] for i in range(count) for k in range(steps)], pa.string())
                for side in (before, after)
            ],
            fields=list(STEP),
        )
        offsets = pa.array([i * steps for i in range(count + 1)], pa.int32())
        return table.append_column("steps", pa.ListArray.from_arrays(offsets, flat))

    return nodes.groupBy("tree", _block(height)).applyInArrow(add, StructType([*nodes.schema, StructField("steps", STEPS)]))


@dataclass
class Manifest:
    """The written levels of a manifest, lowest first: of all groups' trees, and of the tree over their roots.

    The lowest level of ``groups`` has the rows' own columns besides ``(tree, place, digest)``,
    that of ``roots`` the name of each group's tree.  ``root`` is None for no rows.
    """

    groups: list[DataFrame]
    roots: list[DataFrame]
    root: str | None
    kept_every: int


def _levels(rows: DataFrame, order: Sequence[Column], height: int) -> list[DataFrame]:
    numbered = number_rows(rows, order, group="tree")
    levels = [saved(numbered.withColumn("place", F.col("position") - 1).drop("position"), "manifest-rows")]
    while not levels[-1].where("place > 0").isEmpty():
        levels.append(_next_kept(levels[-1], height))
    return levels


def build(rows: DataFrame, group: str, order: str, digest: str, kept_every: int = KEPT_EVERY) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds their digests.

    Rows of a group go by ``order``, null first, and equal ones by digest; repeated rows are
    nodes of their own.  Groups go by name in code points, the null group first.  Further
    columns of ``rows`` are kept beside the digests, so keep them small.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    keyed = rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), own.alias("row"))
    groups = _levels(keyed, [F.col("key").asc_nulls_first(), F.col("digest").asc()], kept_every)
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = _levels(tops, [F.col("name").asc()], kept_every)
    last = roots[-1].select("digest").head(1)
    return Manifest(groups, roots, last[0][0] if last else None, kept_every)


def _proofs(levels: list[DataFrame], height: int) -> DataFrame:
    """The lowest level with all ``steps`` from each node to the root of its tree."""
    above = None
    for nodes in reversed(levels):
        here = _with_steps(nodes, height)
        if above is not None:
            upper = above.select(
                F.col("tree").alias("of"), F.col("place").alias("block"), F.col("steps").alias("further")
            )
            inside = (F.col("tree") == F.col("of")) & (_block(height) == F.col("block"))
            here = here.join(upper, inside).withColumn("steps", F.concat("steps", "further")).drop("of", "block", "further")
        above = here
    return above


def proofs(manifest: Manifest) -> DataFrame:
    """``(row, subroot, steps)`` for every row of the manifest.

    ``row`` holds the row's columns, ``subroot`` is the root of its group, and ``steps`` lead
    from the row's digest by way of that to the manifest's root.
    """
    tops = _proofs(manifest.roots, manifest.kept_every).select("name", F.col("digest").alias("subroot"), F.col("steps").alias("further"))
    rows = _proofs(manifest.groups, manifest.kept_every)
    return rows.join(tops, rows["tree"] == tops["name"]).select("row", "subroot", F.concat("steps", "further").alias("steps"))


def folded(digest: str | Column, steps: str | Column) -> Column:
    """The root that ``steps`` lead to from ``digest``: the manifest's own only for the row they were made for."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(steps: str | Column) -> Column:
    """All sibling digests of a proof in one string, lowest level first, each level from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
