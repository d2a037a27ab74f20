"""The ranking on random graphs against a plain recurrence, and invariants of the graph build."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bibrank.operators import extract, graph, rank
from bibrank.sources import roster
from tests.records import T2, T3, T4, T7, records_df, roster_df


def recurrence(edges: set[tuple[str, str]], rounds: int, d: float = 0.85) -> dict[str, float]:
    """The ranking rounds written out directly over a small edge set."""
    out: dict[str, list[str]] = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    ranks = {n: 1.0 for e in edges for n in e}
    for _ in range(rounds):
        sums: dict[str, float] = {}
        for u, r in ranks.items():
            for v in out.get(u, []):
                sums[v] = sums.get(v, 0.0) + r / len(out[u])
        ranks = {v: (1.0 - d) + d * s for v, s in sums.items()}
    return ranks


edge_sets = st.sets(
    st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefgxyz")).filter(lambda e: e[0] != e[1]),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_sets, rounds=st.integers(min_value=0, max_value=12))
def test_rounds_match_the_recurrence(spark, edges, rounds):
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r.node: r.rank for r in rank.pagerank(df, rounds=rounds).collect()}
    want = recurrence(edges, rounds)
    assert got.keys() == want.keys()
    for node, value in want.items():
        assert got[node] == pytest.approx(value, rel=1e-12, abs=1e-12)
        if rounds > 0:
            assert value >= 0.15 - 1e-12


def test_duplicated_and_shuffled_records_give_the_same_graph(spark):
    aliases = roster.load_alias_table(roster_df(spark))
    base = [T2, T3, T4, T7]
    shuffled = base * 3
    random.Random(5).shuffle(shuffled)

    def edges_of(xmls):
        contrib = extract.contributing_records(records_df(spark, xmls), aliases)
        return sorted(tuple(r) for r in graph.build_graph(contrib).collect())

    assert edges_of(shuffled) == edges_of(base)
