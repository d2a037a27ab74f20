"""Co-author clusters against a union-find over the same edges."""

import random

from bibrank.operators.components import coauthor_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: root(n) for n in nodes}


def test_clusters_of_a_long_chain_a_random_graph_and_a_loner(spark):
    rng = random.Random(3)
    chain = [f"p{i:03d}" for i in range(60)]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    others = [f"q{i:02d}" for i in range(20)]
    edges += [(rng.choice(others), rng.choice(others)) for _ in range(25)]
    edges = [(a, b) for a, b in edges if a != b]
    nodes = set(chain) | set(others) | {"loner"}
    both = edges + [(b, a) for a, b in edges]
    vertices = spark.createDataFrame([(n,) for n in sorted(nodes)], "node string")
    edge_df = spark.createDataFrame(both, "src string, dst string")
    got = {r.author: r.component for r in coauthor_components(vertices, edge_df).collect()}
    assert got == union_find(nodes, edges)
