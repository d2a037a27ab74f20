"""Citation circles and the main path against plain searches. All edges are made up."""

import random
from collections import Counter

import pytest

from bibrank.operators import citations


def test_groups_match_a_plain_search(spark):
    rng = random.Random(5)
    edges = {(f"c{i}", f"c{(i + 1) % 12}") for i in range(12)} | {(f"c{i}", f"d{i}") for i in range(3)} | {("d0", "d1"), ("d1", "d2")}
    edges |= {(f"r{rng.randrange(30)}", f"r{rng.randrange(30)}") for _ in range(42)}
    edges = {(a, b) for a, b in edges if a != b}
    nodes = {node for edge in edges for node in edge} | {"alone"}
    ahead = {}
    for node in nodes:
        seen, border = set(), [node]
        while border:
            at = border.pop()
            new = {b for a, b in edges if a == at} - seen
            seen |= new
            border += new
        ahead[node] = seen
    groups = {node: {other for other in ahead[node] if node in ahead[other]} | {node} for node in nodes}
    got = citations.cycle_groups(
        spark.createDataFrame([(node,) for node in nodes], "node string"), spark.createDataFrame(list(edges), "src string, dst string")
    )
    assert sorted(map(tuple, got.collect())) == sorted((node, min(group), len(group)) for node, group in groups.items())


def test_main_path_matches_all_chains(spark):
    rng = random.Random(3)
    # Later numbers cite earlier ones; c1 and c2 cite each other, and one chain stands apart.
    edges = {(f"p{b:02}", f"p{a:02}") for a, b in (sorted(rng.sample(range(14), 2)) for _ in range(24))}
    edges |= {("c1", "c2"), ("c2", "c1"), ("c1", "p03"), ("p12", "c2"), ("z2", "z1")}
    nodes = {node for edge in edges for node in edge} | {"alone"}
    after = {node: sorted(a for a, b in edges if b == node and {a, b} != {"c1", "c2"}) for node in nodes}
    cited = {a for later in after.values() for a in later}

    def chains(node):
        return [[node, *rest] for late in after[node] for rest in chains(late)] if after[node] else [[node]]

    complete = [chain for node in nodes - cited if after[node] for chain in chains(node)]
    traffic = Counter(link for chain in complete for link in zip(chain, chain[1:]))
    best = min(complete, key=lambda chain: (-sum(traffic[link] for link in zip(chain, chain[1:])), chain))
    want = [(i, node, traffic.get(link)) for i, (node, link) in enumerate(zip(best, [*zip(best, best[1:]), None]), 1)]
    frames = spark.createDataFrame([(node,) for node in nodes], "node string"), spark.createDataFrame(list(edges), "src string, dst string")
    assert sorted(map(tuple, citations.main_path(*frames).collect())) == want
    assert citations.main_path(frames[0], frames[1].limit(0)).isEmpty()


@pytest.mark.parametrize("rounds", [0, 1, 2, 23])
def test_publication_ranks_match_the_recurrence(spark, rounds):
    rng = random.Random(8)
    edges = {(f"p{a}", f"p{b}") for a, b in (rng.sample(range(25), 2) for _ in range(30))} | {("x", "y"), ("y", "x"), ("y", "z")}
    nodes = {node for edge in edges for node in edge} | {"alone"}
    degree = Counter(a for a, _ in edges)
    want = dict.fromkeys(nodes, 1.0)
    for _ in range(rounds):
        want = {node: 0.15 + 0.85 * sum(want[a] / degree[a] for a, b in edges if b == node) for node in nodes}
    frames = spark.createDataFrame([(node,) for node in nodes], "node string"), spark.createDataFrame(list(edges), "src string, dst string")
    assert {r.node: r.rank for r in citations.publication_ranks(*frames, rounds=rounds).collect()} == pytest.approx(want, rel=1e-12)


def test_ranking_ends_with_the_last_change(spark, monkeypatch):
    written = []
    monkeypatch.setattr(citations, "saved", lambda df, label, save=citations.saved: written.append(label) or save(df, label))
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    citations.publication_ranks(nodes, spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string"))
    assert written.count("rank-changes") == 4
