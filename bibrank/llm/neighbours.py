"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Vectors are dealt over shards of about ``SHARD_ROWS`` by a hash of their id.  Each shard
becomes one row holding its vectors and its graph as flat arrays: for every layer, the
nodes on it and a fixed number of neighbour slots per node.  A search takes every query
to every shard, walks each graph from the top layer down, and merges the shards' results.

A layer's nodes are inserted in batches that double in size.  Each batch links to its
nearest nodes among all inserted so far, so that early nodes keep far-reaching links.
Neighbours are chosen by the usual rule: a candidate nearer to an already chosen neighbour
than to the node itself only fills a slot that would stay empty.  Equal vectors of a shard
are one node, so that thousands of copies cannot fill up each other's slots.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.session import saved

SHARD_ROWS = 2048
LINKS = 16
BREADTH = 96
QUERY_BLOCK = 4096
INDEX_SCHEMA = (
    "shard int, width int, ids array<long>, node_of array<int>, vectors array<float>, "
    "layer_sizes array<int>, layer_nodes array<int>, layer_links array<int>"
)


def searchable(vector: str | Column) -> Column:
    """True for vectors with a direction: not null, not all zero, and every component finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


def _choose(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, slots: int) -> np.ndarray:
    """``slots`` neighbours for each of ``nodes`` from its ``candidates`` (-1: none), diverse ones first."""
    chosen = np.full((len(nodes), slots), -1, np.int32)
    for begin in range(0, len(nodes), 256):
        own = nodes[begin : begin + 256]
        near = candidates[begin : begin + 256]
        points = vectors[near]
        gap = np.where(near < 0, np.inf, ((points - vectors[own][:, None]) ** 2).sum(2))
        order = np.argsort(gap, axis=1, kind="stable")
        near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
        points = np.take_along_axis(points, order[:, :, None], 1)
        squares = (points * points).sum(2)
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (kept & (between[:, k] < gap[:, k, None])).any(1)
            kept[:, k] = ~hidden & np.isfinite(gap[:, k])
        rank = np.where(kept, 0, 1) + np.where(near < 0, 2, 0)
        best = np.argsort(rank, axis=1, kind="stable")[:, :slots]
        chosen[begin : begin + 256, : best.shape[1]] = np.take_along_axis(near, best, 1)
    return chosen


def _layer(vectors: np.ndarray, nodes: np.ndarray, slots: int) -> np.ndarray:
    """Neighbour slots of ``nodes``, inserted in order in doubling batches, links both ways."""
    width = 3 * slots
    pairs = []
    begin, end = 0, min(len(nodes), slots + 1)
    while begin < len(nodes):
        gap = _distances(vectors[nodes[begin:end]], vectors[nodes[:end]])
        gap[np.arange(end - begin), np.arange(begin, end)] = np.inf
        count = min(width, end - 1)
        if count:
            near = nodes[np.argpartition(gap, count - 1, axis=1)[:, :count]]
            links = _choose(vectors, nodes[begin:end], near, slots)
            pairs.append(np.stack([np.repeat(nodes[begin:end], slots), links.ravel()], 1))
        begin, end = end, min(len(nodes), 2 * end)
    slot_of = np.full(len(vectors), -1)
    slot_of[nodes] = np.arange(len(nodes))
    links = np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
    links = links[links[:, 1] >= 0]
    links = np.unique(np.concatenate([links, links[:, ::-1]]), axis=0)
    # Lay the links out per node, nearest first, as candidates for the final choice.
    gap = ((vectors[links[:, 0]] - vectors[links[:, 1]]) ** 2).sum(1)
    links = links[np.lexsort((gap, links[:, 0]))]
    owner = slot_of[links[:, 0]]
    starts = np.searchsorted(links[:, 0], links[:, 0])
    place = np.arange(len(links)) - starts
    fits = place < 2 * width
    table = np.full((len(nodes), 2 * width), -1, np.int64)
    table[owner[fits], place[fits]] = links[fits, 1]
    return _choose(vectors, nodes, table, 2 * slots)


def build_graph(vectors: np.ndarray, links: int = LINKS) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """``(nodes, neighbours)`` of each layer, the full bottom layer first.

    Node order decides the layers: the first ``1 / links`` of one layer make up the next.
    """
    nodes, neighbours, count = [], [], len(vectors)
    while count:
        nodes.append(np.arange(count))
        neighbours.append(_layer(vectors, nodes[-1], links))
        count = count // links
    return nodes, neighbours


def search_graph(
    vectors: np.ndarray, nodes: list[np.ndarray], neighbours: list[np.ndarray], queries: np.ndarray, breadth: int
) -> np.ndarray:
    """The ``breadth`` nearest nodes found for each query, unordered; -1 where fewer were found.

    All queries walk the graph in step: each takes up its nearest node not yet expanded
    and keeps the nearest ``breadth`` of what it has seen.
    """
    found = np.zeros((len(queries), 1), np.int64)
    for layer in range(len(nodes) - 1, -1, -1):
        keep = breadth if layer == 0 else min(breadth, 8)
        links = neighbours[layer]
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        np.put_along_axis(seen, found, True, 1)
        gap = _gaps(vectors, queries, found)
        done = found < 0
        while True:
            open_gap = np.where(done, np.inf, gap)
            pick = open_gap.argmin(1)
            active = np.flatnonzero(np.isfinite(open_gap[np.arange(len(queries)), pick]))
            if not len(active):
                break
            done[active, pick[active]] = True
            around = links[found[active, pick[active]]].astype(np.int64)
            fresh = ~np.take_along_axis(seen[active], around, 1) & (around >= 0)
            around = np.where(fresh, around, -1)
            seen[active[:, None], around] = True
            merged = np.concatenate([found[active], around], 1)
            merged_gap = np.concatenate([gap[active], _gaps(vectors, queries[active], around)], 1)
            merged_done = np.concatenate([done[active], around < 0], 1)
            size = min(keep, merged.shape[1])
            best = np.argpartition(merged_gap, size - 1, axis=1)[:, :size]
            if size > found.shape[1]:
                extra = ((0, 0), (0, size - found.shape[1]))
                found = np.pad(found, extra, constant_values=-1)
                gap = np.pad(gap, extra, constant_values=np.inf)
                done = np.pad(done, extra, constant_values=True)
            found[active, :size] = np.take_along_axis(merged, best, 1)
            gap[active, :size] = np.take_along_axis(merged_gap, best, 1)
            done[active, :size] = np.take_along_axis(merged_done, best, 1)
    return found


def _gaps(vectors: np.ndarray, queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    gap = ((vectors[found] - queries[:, None]) ** 2).sum(2)
    return np.where(found < 0, np.inf, gap)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of the searchable vectors of ``rows``, written to the checkpoint folder.

    Rows with a null id or an unsearchable vector are left out.  Vectors of different
    lengths go to different shards.
    """
    usable = rows.where(F.col(id_col).isNotNull() & searchable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")
    )
    shards = max(1, math.ceil(usable.count() / shard_rows))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        shard, width = (k.as_py() for k in key)
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")[np.random.default_rng(shard).permutation(len(ids))]
        ids, all_vectors = ids[order], _matrix(table["vector"], width)[order]
        _, first, node_of = np.unique(all_vectors, axis=0, return_index=True, return_inverse=True)
        by_first = np.argsort(first)
        vectors = all_vectors[first[by_first]]
        node_of = np.argsort(by_first)[node_of.ravel()]
        nodes, neighbours = build_graph(vectors)
        row = {
            "shard": np.int32(shard), "width": np.int32(width), "ids": ids, "node_of": node_of.astype(np.int32), "vectors": vectors.ravel(),
            "layer_sizes": np.array([len(n) for n in nodes], np.int32),
            "layer_nodes": np.concatenate(nodes).astype(np.int32),
            "layer_links": np.concatenate([n.ravel() for n in neighbours]).astype(np.int32),
        }
        return pa.table({name: pa.array([value]) for name, value in row.items()})

    dealt = usable.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("width"), "id", "vector"
    )
    return saved(dealt.groupBy("shard", "width").applyInArrow(build, INDEX_SCHEMA), "neighbour-index")


def nearest(
    index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = BREADTH,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest indexed vectors found for each query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.  A
    query's own id is no result.  Queries with a null id or an unsearchable vector get no
    rows, nor do those whose length no indexed vector has.  Queries are searched in blocks
    of about ``QUERY_BLOCK``.
    """
    asked = queries.where(F.col(id_col).isNotNull() & searchable(vector_col)).select(
        F.col(id_col).cast("long").alias("query_id"),
        F.col(vector_col).cast("array<double>").alias("query"),
        F.size(vector_col).alias("width"),
    )
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = index.agg(F.max("shard")).first()[0]
    every_shard = F.sequence(F.lit(0), F.lit(shards if shards is not None else 0))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.select(
        "query_id", "query", "width", F.explode(every_shard).alias("shard"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(graphs: pa.Table, asking: pa.Table) -> pa.Table:
        if not graphs.num_rows or not asking.num_rows:
            return schema.empty_table()
        graph = {name: graphs[name][0] for name in graphs.column_names}
        width = graph.pop("width").as_py()
        flat = {n: v.values.to_numpy() for n, v in graph.items() if isinstance(v, pa.ListScalar)}
        vectors = flat["vectors"].reshape(-1, width)
        sizes = flat["layer_sizes"]
        cuts = np.cumsum(sizes)[:-1]
        nodes = np.split(flat["layer_nodes"], cuts)
        neighbours = [n.reshape(-1, 2 * LINKS) for n in np.split(flat["layer_links"], cuts * 2 * LINKS)]
        # The ids of each node, smallest first.
        order = np.lexsort((flat["ids"], flat["node_of"]))
        ids, starts = flat["ids"][order], np.searchsorted(flat["node_of"][order], np.arange(len(vectors) + 1))
        query_ids, points = asking["query_id"].to_numpy(), _matrix(asking["query"], width)
        out = []
        for begin in range(0, len(points), 256):
            part = points[begin : begin + 256]
            found = search_graph(vectors, nodes, neighbours, part.astype(np.float32), max(breadth, k + 1))
            for query_id, point, near in zip(query_ids[begin : begin + 256], part, found):
                near = near[near >= 0]
                scores = np.sqrt(((vectors[near].astype(np.float64) - point) ** 2).sum(1))
                # Of equal vectors, only the smallest k + 1 ids can be among the k nearest others.
                takes = np.minimum(starts[near + 1] - starts[near], k + 1)
                places = np.concatenate([np.arange(s, s + t) for s, t in zip(starts[near], takes)])
                hits, hit_scores = ids[places], np.repeat(scores, takes)
                other = hits != query_id
                hits, hit_scores = hits[other], hit_scores[other]
                best = np.lexsort((hits, hit_scores))[:k]
                out.append((np.full(len(best), query_id), hits[best], hit_scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema)

    keys = ["shard", "width", "block"]
    per_shard = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return per_shard.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
