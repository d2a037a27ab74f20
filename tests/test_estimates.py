"""Sketch-based reports against exact answers, and walk estimates against the rounds."""

import pytest
from pyspark.sql import functions as F

from bibrank.operators import approx, extract, rank, walks
from bibrank.plans import catalog
from bibrank.sources import roster, tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_distinct_names_within_two_percent(spark, base):
    pubs = extract.select_record_types(tables.pub_records(spark, base))
    exact = extract.name_mentions(pubs).select("name").distinct().count()
    est = approx.approx_distinct_names(pubs).first().names
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_coauthors_within_five_percent_and_exact_when_small(spark, base):
    pubs = extract.select_record_types(tables.pub_records(spark, base))
    aliases = roster.load_alias_table(tables.roster_lines(spark, base))
    mentions = extract.name_mentions(pubs)
    resolved = extract.resolve_mentions(mentions, aliases)
    people = resolved.select("record_id", F.col("canonical").alias("author")).distinct()
    names = mentions.join(
        resolved.select("record_id", "name_pos", F.col("canonical").alias("to")), ["record_id", "name_pos"], "left"
    )
    exact = {
        r.author: r.n
        for r in people.join(names, "record_id")
        .where(~F.col("to").eqNullSafe(F.col("author")))
        .groupBy("author")
        .agg(F.count_distinct("name").alias("n"))
        .collect()
    }
    got = {r.author: r.estimate for r in approx.approx_distinct_coauthors(pubs, aliases).collect()}
    assert set(got) == {r.author for r in people.select("author").distinct().collect()}
    for author, est in got.items():
        want = exact.get(author, 0)
        if want < 20:
            assert est == want
        else:
            assert abs(est - want) <= 0.05 * want


def test_heavy_hitters_bounds(spark, base):
    pubs = extract.select_record_types(tables.pub_records(spark, base))
    venues = extract.extract_venue(pubs)
    n = pubs.count()
    counts = {r.venue: r["count"] for r in venues.where("venue IS NOT NULL").groupBy("venue").count().collect()}
    got = {r.venue: r.records for r in approx.venue_heavy_hitters(pubs, venues).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.005 * n and abs(got[v] - counts[v]) <= 0.005 * n for v in got)


def test_rank_quantiles_are_ranks_near_their_position(spark, base):
    ranks = catalog.pagerank(spark, base)
    values = sorted(r["rank"] for r in ranks.collect())
    n = len(values)
    for row in approx.rank_quantiles(ranks).collect():
        target = -(-row.q * n // 1)
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_walk_estimates_approach_the_fixed_point(spark):
    # A made-up strongly connected graph with a sink, small enough to walk many times.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "v"), ("a", "v")], "src string, dst string"
    )
    exact = {r.node: r.rank for r in rank.pagerank(edges, rounds=200).collect()}
    est = {r.node: r.rank for r in walks.sampled_pagerank(edges, walks=4000).collect()}
    assert set(est) == set(exact)
    for node, value in exact.items():
        assert est[node] == pytest.approx(value, rel=0.05)


def test_walks_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(keep):
        return lambda df, *label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, *label)

    monkeypatch.setattr(walks, "saved", noted(walks.saved))
    monkeypatch.setattr(walks, "checkpointed", noted(walks.checkpointed))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "v")], "src string, dst string")
    walks.sampled_pagerank(edges, walks=3)
    assert any("Join" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)
