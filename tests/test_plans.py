"""Physical plans: extraction stays in the JVM, the roster is broadcast, rounds keep the edges in place."""

import contextlib
import io

from bibrank.operators import approx, extract, graph, joins, rank, stats
from bibrank.sources import roster, tables
from tests.conftest import data_dir


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_graph_building_has_no_python_and_broadcasts_the_roster(spark):
    base = data_dir("sf0.01")
    aliases = roster.load_alias_table(tables.roster_lines(spark, base))
    edges = graph.build_graph(extract.contributing_records(tables.pub_records(spark, base), aliases))
    text = plan_text(edges)
    assert "BroadcastHashJoin" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_scan_prunes_columns_and_pushes_the_type_filter(spark):
    base = data_dir("sf0.01")
    pubs = extract.select_record_types(tables.pub_records(spark, base))
    text = plan_text(pubs)
    assert "PushedFilters: [In(record_type, [article,book,incollection,inproceedings," in text
    narrow = plan_text(extract.extract_venue(pubs))
    assert "ReadSchema: struct<record_id:bigint,record_type:string,xml:string>" in narrow


def test_a_round_does_not_move_the_edges(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("b", "v"), ("a", "v")], "src string, dst string"
    )
    with rank._loop(edges, 0.85) as loop:
        block = loop.advance(rank.init_ranks(edges).checkpoint(eager=True), 3)
        text = plan_text(block, "simple")
    assert text.count("ShuffledHashJoin") == 3
    # The only exchanges on the edge source are the cache's own one-time repartition;
    # rounds add none.
    by_source = [line for line in text.splitlines() if "Exchange hashpartitioning(src" in line]
    assert by_source and all("REPARTITION_BY_NUM" in line for line in by_source)


def test_count_reports_read_the_records_at_most_once(spark):
    base = data_dir("sf0.01")
    aliases = roster.load_alias_table(tables.roster_lines(spark, base))
    pubs = extract.select_record_types(tables.pub_records(spark, base))
    by_venue = plan_text(stats.venue_author_counts(pubs, aliases), "simple")
    assert by_venue.count("pub_records.parquet") == 1
    for report in (stats.author_publication_counts, approx.approx_distinct_coauthors):
        # These read a narrow table that one pass over the records has written.
        assert "pub_records.parquet" not in plan_text(report(pubs, aliases), "simple")


def test_a_lookup_is_broadcast_by_its_bytes(spark):
    few_long = spark.createDataFrame([("k", "x" * 10_000), (None, None)], "name string, canonical string")
    for limit, marked in ((20_000, True), (5_000, False)):
        plan = joins.bounded_broadcast(few_long, limit)._jdf.queryExecution().analyzed().toString()
        assert ("ResolvedHint" in plan) == marked
    assert joins.bounded_broadcast(few_long.where("false")).count() == 0
