import pytest

from bibrank.operators import rank
from tests.records import T2, T3, T4, records_df, roster_df
from bibrank.operators import extract, graph
from bibrank.sources import roster


def edges_for(spark, xmls):
    aliases = roster.load_alias_table(roster_df(spark))
    return graph.build_graph(extract.contributing_records(records_df(spark, xmls), aliases))


def ranks(df):
    return {r.node: r.rank for r in df.collect()}


def test_one_record_forty_rounds(spark):
    got = ranks(rank.pagerank(edges_for(spark, [T3]), rounds=40))
    assert got == pytest.approx({"Bo": 0.260870, "Cy": 0.260870, "J2": 0.371739}, abs=1e-6)


def test_two_records_sharing_an_author_forty_rounds(spark):
    got = ranks(rank.pagerank(edges_for(spark, [T2, T4]), rounds=40))
    want = {"Ann": 0.243013, "Bo": 0.218854, "J1": 0.218854, "C1": 0.311866}
    assert got == pytest.approx(want, abs=1e-6)


def test_nodes_vanish_round_by_round(spark):
    edges = edges_for(spark, [T2])
    assert ranks(rank.pagerank(edges, rounds=0)) == {"Ann": 1.0, "J1": 1.0}
    assert ranks(rank.pagerank(edges, rounds=1)) == {"J1": 1.0}
    assert ranks(rank.pagerank(edges, rounds=2)) == {}


def test_damping_outside_unit_interval_is_rejected(spark):
    with pytest.raises(ValueError):
        rank.pagerank(edges_for(spark, [T3]), damping=1.5)


def test_resume_equals_an_uninterrupted_run(spark, scratch):
    edges = edges_for(spark, [T2, T4, T3])
    state = f"{scratch}/state"
    rank.pagerank(edges, rounds=10, checkpoint_every=5, state_path=state)
    saved = spark.read.parquet(state)
    assert sorted(r.saved_round for r in saved.select("saved_round").distinct().collect()) == [5, 10]
    resumed = ranks(rank.resume_pagerank(edges, saved, total_rounds=30))
    straight = ranks(rank.pagerank(edges, rounds=30))
    assert resumed == pytest.approx(straight, abs=1e-12)


def test_trace_and_stable_run(spark):
    edges = edges_for(spark, [T2, T4, T3])
    history = rank.trace_pagerank(edges, rounds=12)
    survival = sorted((r["round"], r.nodes) for r in rank.survival_by_round(history, 12).collect())
    counts = [n for _, n in survival]
    assert len(counts) == 13 and counts == sorted(counts, reverse=True)
    final = ranks(rank.pagerank(edges, rounds=12))
    vanished = {r.node for r in rank.vanished_nodes(history, rounds=12).collect()}
    assert vanished.isdisjoint(final) and vanished | set(final) == {r.node for r in graph.graph_nodes(edges).collect()}
    stable, rounds = rank.pagerank_until_stable(edges)
    assert 1 <= rounds < 1000
    assert ranks(stable) == pytest.approx(ranks(rank.pagerank(edges, rounds=rounds)), abs=1e-12)
