from bibrank.operators import extract, graph
from bibrank.sources import roster
from tests.records import T2, T3, T4, record, records_df, roster_df


def edges_of(spark, xmls):
    aliases = roster.load_alias_table(roster_df(spark))
    contrib = extract.contributing_records(records_df(spark, xmls), aliases)
    return {(r.src, r.dst) for r in graph.build_graph(contrib).collect()}


def test_coauthors_both_ways_and_venue_one_way(spark):
    assert edges_of(spark, [T3]) == {("Bo", "Cy"), ("Cy", "Bo"), ("Bo", "J2"), ("Cy", "J2")}


def test_two_records_sharing_an_author(spark):
    assert edges_of(spark, [T2, T4]) == {("Ann", "J1"), ("Ann", "Bo"), ("Bo", "Ann"), ("Ann", "C1"), ("Bo", "C1")}


def test_two_spellings_of_one_person_make_no_self_edge(spark):
    rec = record("article", "t/20", ["<author>Bo</author>", "<author>Bo K</author>", "<journal>J9</journal>"])
    assert edges_of(spark, [rec]) == {("Bo", "J9")}


def test_repeated_records_add_nothing(spark):
    assert edges_of(spark, [T3, T3, T3]) == edges_of(spark, [T3])


def test_record_without_venue_is_rejected(spark):
    aliases = roster.load_alias_table(roster_df(spark))
    rec = record("article", "t/21", ["<author>Ann</author>", "<author>Bo</author>"])
    rostered = extract.rostered_records(records_df(spark, [rec]), aliases)
    kept, rejected = extract.split_missing_venue(rostered)
    assert kept.count() == 0
    assert [r.canonical_authors for r in rejected.collect()] == [["Ann", "Bo"]]


def test_adjacency_and_degrees(spark):
    aliases = roster.load_alias_table(roster_df(spark))
    contrib = extract.contributing_records(records_df(spark, [T3]), aliases)
    adj = {(r.node, tuple(r.neighbors)) for r in graph.record_adjacency(contrib).collect()}
    assert adj == {("Bo", ("Cy", "J2")), ("Cy", ("Bo", "J2")), ("J2", ())}
    edges = graph.build_graph(contrib)
    merged = {r.node: r.neighbors for r in graph.merge_adjacency(edges).collect()}
    assert merged == {"Bo": ["Cy", "J2"], "Cy": ["Bo", "J2"], "J2": []}
    assert {(r.node, r.out_degree) for r in graph.out_degree(edges).collect()} == {("Bo", 2), ("Cy", 2)}
