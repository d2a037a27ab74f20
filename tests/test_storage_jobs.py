"""Jobs that read or keep files: ranking from storage, keyed tables after a crash, streams over many files."""

import os
import shutil

from pyspark.sql import functions as F

from bibrank.operators import rank
from bibrank.operators.upsert import newest_rows, read_batches, write_batch
from bibrank.operators.walks import sampled_pagerank
from bibrank.plans import catalog, jobs
from tests.conftest import data_dir
from tests.records import ROSTER, T2, T3, T4, T5, records_df, roster_df

YEARS = "<year>2001</year>\n<year>1999</year>\n</article>"


def plain_ranks(edges, rounds):
    ranks = {n: 1.0 for edge in edges for n in edge}
    degree = {a: sum(a == x for x, _ in edges) for a, _ in edges}
    for _ in range(rounds):
        new = {}
        for a, b in edges:
            if a in ranks:
                new[b] = new.get(b, 0.15) + 0.85 * ranks[a] / degree[a]
        ranks = new
    return ranks


def test_ranking_from_files_matches_a_plain_computation(spark, scratch):
    dumps, roster, out = (os.path.join(scratch, name) for name in ("in,put", "roster.txt", "out"))
    os.makedirs(dumps)
    os.makedirs(os.path.join(out, "rejected_records"))
    no_venue = T3.replace("<journal>J2</journal>\n", "").replace("t/3", "t/9")
    for name, text in (("a.xml", [T2, T3]), ("b.xml", [T4, T5, no_venue]), ("c.xml", [T4])):
        with open(os.path.join(dumps, name), "w", encoding="utf-8") as file:
            file.write("<bib>\n" + "\n".join(text) + "\n</bib>\n")
    with open(roster, "w", encoding="utf-8") as file:
        file.write("\n".join(ROSTER))
    edges = {("Ann", "J1"), ("Bo", "Cy"), ("Cy", "Bo"), ("Bo", "J2"), ("Cy", "J2"), ("Ann", "Bo"), ("Bo", "Ann"), ("Ann", "C1"), ("Bo", "C1")}
    want = plain_ranks(edges, 20)
    for _ in range(2):
        result = jobs.rank_dump_files(spark, dumps, roster, out, rounds=20)
        assert {r.node: round(r.rank, 9) for r in result.report.collect()} == {n: round(r, 9) for n, r in want.items()}
        assert [r.canonical_authors for r in spark.read.json(result.rejected_path).collect()] == [["Bo", "Cy"]]
    assert os.path.isdir(os.path.join(out, "rejected_records"))
    lines = [r.value.split("\t")[0] for r in spark.read.text(os.path.join(out, "ranks_venues")).collect()]
    assert lines == sorted((n for n in want if n[0] in "JC" and n != "Cy"), key=lambda n: (-want[n], n))


def test_a_batch_replaces_its_own_rows_and_a_half_written_one_is_not_read(spark, scratch):
    path = os.path.join(scratch, "table")
    write_batch(spark.createDataFrame([(i, 1) for i in range(40)], "k long, v long"), path, 0)
    write_batch(spark.createDataFrame([(7, 5), (8, 5)], "k long, v long"), path, 1)
    before = sorted(os.listdir(os.path.join(path, "batch=0")))
    # What a stopped attempt leaves behind: files in a staging folder of the writer.
    shutil.copytree(os.path.join(path, "batch=1"), os.path.join(path, ".spark-staging-stopped", "batch=2"))
    write_batch(spark.createDataFrame([(7, 2)], "k long, v long"), path, 1)
    assert sorted(os.listdir(os.path.join(path, "batch=0"))) == before
    rows = newest_rows(read_batches(spark, path, "k long, v long"), ["k"])
    assert {r.k: r.v for r in rows.collect()} == {i: 2 if i == 7 else 1 for i in range(40)}
    assert [tuple(r) for r in newest_rows(read_batches(spark, path, "k long, v long"), []).collect()] == [(7, 2)]


def test_streams_read_a_table_of_many_files_and_reruns_add_nothing(spark, scratch):
    source = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    records = spark.read.parquet(f"{source}/pub_records.parquet")
    records.repartition(3).write.parquet(f"{folder}/pub_records.parquet")
    spark.read.parquet(f"{source}/roster_lines.parquet").write.parquet(f"{folder}/roster_lines.parquet")
    spark.conf.set("bibrank.output.dir", os.path.join(scratch, "out"))
    try:
        for job in (catalog.stream_daily_load_counts, catalog.stream_graph_edges, catalog.latest_records_by_key):
            want = sorted(map(str, job(spark, source).collect()))
            assert want
            for _ in range(2):
                assert sorted(map(str, job(spark, folder).collect())) == want
    finally:
        spark.conf.unset("bibrank.output.dir")


def test_each_year_is_ranked_from_its_own_records(spark):
    first = T3.replace("</article>", YEARS)
    second = T2.replace("</article>", "<year>1999</year>\n</article>")
    third = T3.replace("</article>", "<year>1999</year>\n</article>").replace("J2", "J9")
    got = jobs.venue_ranks_by_year(records_df(spark, [first, first, second, third, T4]), roster_df(spark)).collect()
    one = plain_ranks({("Bo", "Cy"), ("Cy", "Bo"), ("Bo", "J"), ("Cy", "J")}, 100)["J"]
    assert sorted((r.year, r.node, round(r.rank, 9), r.position) for r in got) == [
        (1999, "J9", round(one, 9), 1), (2001, "J2", round(one, 9), 1)
    ]


def test_years_of_few_digits_leave_names_whole(spark):
    early = T3.replace("</article>", "<year>0999</year>\n</article>")
    got = jobs.venue_ranks_by_year(records_df(spark, [early]), roster_df(spark)).collect()
    assert [(r.year, r.node, r.position) for r in got] == [(999, "J2", 1)]


def test_rejected_records_are_reported_apart(spark, scratch):
    spark.conf.set("bibrank.output.dir", scratch)
    try:
        folder = os.path.join(scratch, "tables")
        records_df(spark, [T2, T3, T3.replace("<journal>J2</journal>\n", "")]).write.parquet(f"{folder}/pub_records.parquet")
        roster_df(spark).write.parquet(f"{folder}/roster_lines.parquet")
        kept = catalog.filter_missing_venue(spark, folder).collect()
        [report] = [name for name in os.listdir(scratch) if name.startswith("missing-venue")]
        rejected = spark.read.option("recursiveFileLookup", True).json(os.path.join(scratch, report)).collect()
    finally:
        spark.conf.unset("bibrank.output.dir")
    assert sorted((r.record_id, r.venue) for r in kept) == [(1, "J1"), (2, "J2")]
    assert [(r.record_id, r.canonical_authors) for r in rejected] == [(3, ["Bo", "Cy"])]


def test_changes_compare_the_first_month_with_all_months(spark):
    rows = records_df(spark, [T3, T4])
    rows = rows.withColumn("path", F.when(F.col("record_id") == 2, "dumps/2024-03/p.xml").otherwise(F.col("path")))
    got = {r.node: r for r in jobs.rank_changes(rows, roster_df(spark)).collect()}
    assert got["C1"].rank_before is None and got["C1"].rise is None and got["C1"].position_after
    assert got["J2"].position_before == 1 and got["J2"].rise == 1 - got["J2"].position_after


def test_rounds_without_nodes_have_a_row(spark):
    history = rank.trace_pagerank(spark.createDataFrame([("a", "b")], "src string, dst string"), rounds=3)
    assert [tuple(r) for r in rank.survival_by_round(history, 3).orderBy("round").collect()] == [
        (0, 2, 2.0), (1, 1, 1.0), (2, 0, 0.0), (3, 0, 0.0)
    ]


def test_walks_rank_the_same_nodes_within_a_tenth(spark):
    edges = catalog._edges(spark, data_dir("sf0.001"))
    want = {r.node: r.rank for r in rank.pagerank(edges).collect()}
    got = {r.node: r.rank for r in sampled_pagerank(edges).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[n] - want[n]) <= 0.1 * want[n] + 0.01 for n in want)
