"""The citation graph: which publication cites which, its circles, and the versions that were cited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.operators.rank import DAMPING, ROUNDS
from bibrank.operators.upsert import latest_by_key, version_order, with_version_fields
from bibrank.session import saved

# Rounds of rank changes that are added up at a time.
FOLD_EVERY = 10


def citation_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: the distinct keys of the records as ``node``, and ``(src, dst)`` where one cites another.

    Re-issued records and repeated citations add nothing.  Citations of the publication itself
    and of keys without a record are no edges.
    """
    keyed = saved(
        records.select(fx.record_key("xml").alias("src"), fx.citations("xml").alias("cites")).where(F.col("src").isNotNull()),
        "citing-records",
    )
    nodes = saved(keyed.select(F.col("src").alias("node")).distinct(), "publications")
    cited = keyed.select("src", F.explode("cites").alias("dst")).distinct().where("src <> dst")
    return nodes, saved(cited.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst"), "citations")


def publication_ranks(nodes: DataFrame, edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(node, rank)`` after exactly ``rounds`` rounds from rank 1.0, in which no node drops out.

    A node's rank changes in a round only if that of a node citing it changed in the round before.  So
    from the second round on only changes are passed along citations, and the final rank is their sum.
    They soon die out, except behind circles.
    """
    if rounds < 1:
        return nodes.select("node", F.lit(1.0).alias("rank"))
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    shares = edges.join(degrees, "src").select("src", "dst", (F.lit(damping) / F.col("degree")).alias("share"))
    shares = saved(shares, "citation-shares")
    received = saved(shares.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("change")), "rank-changes")
    gains = received
    # The first round takes 1.0 from every node and gives it 1 - damping and what it receives.
    citing = shares.join(received.withColumnRenamed("node", "src").hint("merge"), "src", "left")
    sent = citing.select("dst", "share", (F.coalesce("change", F.lit(0.0)) - damping).alias("change"))
    for done in range(1, rounds):
        change = sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("change")).alias("change"))
        change = saved(change, "rank-changes")
        if change.isEmpty():
            break
        gains = gains.unionByName(change)
        if done % FOLD_EVERY == 0:
            gains = saved(gains.groupBy("node").agg(F.sum("change").alias("change")), "rank-gains")
        sent = shares.join(change.withColumnRenamed("node", "src").hint("merge"), "src")
    total = gains.groupBy("node").agg(F.sum("change").alias("change"))
    return nodes.join(total, "node", "left").select("node", (F.lit(1.0 - damping) + F.coalesce("change", F.lit(0.0))).alias("rank"))


def _on_circles(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lead nowhere or come from nowhere, one layer per round."""
    left = edges.count()
    while left:
        starts, ends = edges.select(F.col("src").alias("dst")), edges.select(F.col("dst").alias("src"))
        edges = saved(edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst"), "circle-edges")
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _smallest_upstream(edges: DataFrame) -> DataFrame:
    """``(node, colour)``: the smallest node from which a chain of edges leads to each node, itself included."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    colours = saved(ends.withColumn("colour", F.col("node")), "colours")
    changed = colours
    while not changed.isEmpty():
        # Only a node whose colour has just changed can change the next ones.
        sent = edges.join(changed.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("sent"))
        updated = saved(
            colours.join(sent, "node", "left").select(
                "node", F.least("colour", "sent").alias("colour"), (F.col("sent") < F.col("colour")).alias("changed")
            ),
            "colours",
        )
        colours, changed = updated.select("node", "colour"), updated.where("changed").select("node", "colour")
    return colours


def cycle_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, cycle_group, size)``: nodes with a chain of edges to each other and back are one group.

    Named after its smallest node.  Edges on no circle are trimmed first.  Then every node takes the
    smallest node upstream as its colour, and the nodes of a colour that lead back to that node are
    its group.  What is left of a colour goes into the next pass, without edges between colours,
    since no circle uses those.
    """
    groups = []
    edges = _on_circles(edges)
    while not edges.isEmpty():
        colours = _smallest_upstream(edges)
        inside = saved(
            edges.join(colours.withColumnRenamed("node", "src"), "src")
            .join(colours.select(F.col("node").alias("dst"), F.col("colour").alias("other")), "dst")
            .where("colour = other").select("src", "dst", "colour"),
            "coloured-edges",
        )
        found = border = saved(colours.where("node = colour"), "circle-step")
        while not border.isEmpty():
            back = inside.join(border.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), "colour").distinct()
            border = saved(back.join(found, "node", "left_anti"), "circle-step")
            found = saved(found.unionByName(border), "circle-members")
        groups.append(found)
        gone = found.select("node")
        left = inside.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti")
        edges = _on_circles(saved(left.select("src", "dst"), "circle-edges"))
    named = nodes.withColumn("cycle_group", F.col("node"))
    if groups:
        members = groups[0]
        for more in groups[1:]:
            members = members.unionByName(more)
        named = nodes.join(members, "node", "left").select("node", F.coalesce("colour", "node").alias("cycle_group"))
    sizes = named.groupBy("cycle_group").agg(F.count("*").alias("size"))
    return named.join(sizes, "cycle_group").select("node", "cycle_group", "size")


def _through_layers(links: DataFrame) -> DataFrame:
    """``(node, chains, best)`` for links ``(before, after, factor)`` without circles.

    ``chains`` counts the ways to a node from any node without a ``before``.  ``best`` is the largest sum
    over one such way, to which a link adds its factor times the chains at its beginning.  A node is settled
    once all links to it have told what they bring; each round passes on what the last one settled.
    """
    needed = links.groupBy("after").agg(F.count("*").alias("needed"))
    links = saved(links.join(needed, "after"), "needed-citations")
    starts = links.select(F.col("before").alias("node")).distinct().join(needed.select(F.col("after").alias("node")), "node", "left_anti")
    layer = saved(starts.select("node", F.lit(1.0).alias("chains"), F.lit(0.0).alias("best")), "citation-layer")
    settled, waiting = layer, None
    while not layer.isEmpty():
        told = links.join(layer.withColumnRenamed("node", "before"), "before").select(
            F.col("after").alias("node"), "needed", F.lit(1).alias("heard"), "chains",
            (F.col("factor") * F.col("chains") + F.col("best")).alias("best"),
        )
        told = told.unionByName(waiting) if waiting else told
        told = told.groupBy("node", "needed").agg(
            F.sum("heard").alias("heard"), F.sum("chains").alias("chains"), F.max("best").alias("best")
        )
        told = saved(told, "citation-layer")
        layer, waiting = told.where("heard = needed").select("node", "chains", "best"), told.where("heard < needed")
        settled = settled.unionByName(layer)
    return saved(settled, "citation-chains")


def main_path(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(step, rec_key, traffic)``: the chain of citations, earliest publication first, that most of the history runs through.

    A citation's traffic is the number of complete chains that use it, from a publication that cites none
    to one that none cites.  The path has the largest sum of traffic; of equal ones, the first by its keys.
    Citations inside a circle are left out.  Only the path itself, one key per step, comes to the driver.
    """
    groups = cycle_groups(nodes, edges).where("size > 1").select("node", "cycle_group")
    apart = edges.join(groups.toDF("src", "citing_group"), "src", "left").join(groups.toDF("dst", "cited_group"), "dst", "left")
    later = saved(
        apart.where("citing_group IS NULL OR cited_group IS NULL OR citing_group <> cited_group")
        .select(F.col("dst").alias("early"), F.col("src").alias("late")),
        "citations-in-time",
    )
    forward = _through_layers(later.select(F.col("early").alias("before"), F.col("late").alias("after"), F.lit(0.0).alias("factor")))
    counted = saved(later.join(forward.select(F.col("node").alias("early"), F.col("chains").alias("factor")), "early"), "counted-citations")
    onward = _through_layers(counted.select(F.col("late").alias("before"), F.col("early").alias("after"), "factor"))
    rest = counted.join(onward.toDF("late", "chains", "rest"), "late").select(
        "early", "late", (F.col("factor") * F.col("chains")).alias("traffic"), "rest"
    )
    first_choice = F.struct(-(F.col("traffic") + F.col("rest")), "late")
    ways = saved(rest.groupBy("early").agg(F.min_by(F.struct("late", "traffic"), first_choice).alias("next")), "next-citations")
    begin = onward.join(later.select(F.col("late").alias("node")), "node", "left_anti").orderBy(F.desc("best"), "node").first()
    path, at = [], begin and begin.node
    while at is not None:
        way = ways.where(F.col("early") == at).first()
        path.append((len(path) + 1, at, way and way.next.traffic))
        at = way and way.next.late
    return nodes.sparkSession.createDataFrame(path, "step long, rec_key string, traffic double")


def cited_versions(citing: DataFrame, records: DataFrame) -> DataFrame:
    """``(record_id, cited_key, cited_record_id, cited_mdate, replaced)`` for each citation of a loaded record.

    The version that was current when the citing record was loaded, by the order in which
    versions win, and whether another one has won since; nulls where the key had no record yet.
    Versions and the distinct load times of citing records are sorted together per key, and the
    best version so far is carried on.  So a key that very many records cite costs one row per
    load time there.
    """
    cites = citing.where(F.col("loaded_at").isNotNull()).select(
        "record_id", F.col("loaded_at").alias("at"), F.explode(F.array_distinct(fx.citations("xml"))).alias("cited_key")
    )
    cites = saved(cites, "record-citations")
    versions = with_version_fields(records)
    best = version_order()
    asked = cites.select(F.col("cited_key").alias("rec_key"), "at").distinct()
    # Of a version and a citing record loaded at the same time, the version comes first.
    events = versions.select("rec_key", F.col("loaded_at").alias("at"), F.lit(0).alias("asks"), best.alias("version")).unionByName(
        asked.withColumn("asks", F.lit(1)).withColumn("version", F.lit(None)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("rec_key").orderBy(F.col("at").asc_nulls_first(), "asks").rowsBetween(Window.unboundedPreceding, 0)
    current = events.withColumn("version", F.max("version").over(so_far)).where("asks = 1").select(
        F.col("rec_key").alias("cited_key"), "at", F.col("version.record_id").alias("cited_record_id"), F.col("version.mdate").alias("cited_mdate")
    )
    last = latest_by_key(versions).select(F.col("rec_key").alias("cited_key"), F.col("record_id").alias("last_record_id"))
    return cites.join(current, ["cited_key", "at"]).join(last, "cited_key", "left").select(
        "record_id", "cited_key", "cited_record_id", "cited_mdate", (F.col("cited_record_id") != F.col("last_record_id")).alias("replaced")
    )
