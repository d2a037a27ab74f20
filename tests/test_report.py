import os

from pyspark.sql import functions as F

from bibrank.functions.text import double_text
from bibrank.operators import report


def test_double_text_is_shortest_and_positional(spark):
    values = [1.0, 0.25, 0.15000000000000002, 2.0e7, 12345678.9, 1e-4, 4.007349163087638e-4, 1e22, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(double_text("v").alias("t")).collect()]
    assert got == [
        "1.0", "0.25", "0.15000000000000002", "20000000.0", "12345678.9", "0.0001",
        "0.0004007349163087638", "10000000000000000000000.0", "3.0",
    ]
    assert [float(t) for t in got] == values


def ranks_df(spark, rows):
    return spark.createDataFrame(rows, "node string, rank double")


def test_positions_break_ties_by_name_and_span_partitions(spark):
    rows = [(f"n{i:03d}", float(i % 7)) for i in range(200)] + [("a", 6.0000000000001)]
    got = report.sort_ranks(ranks_df(spark, rows)).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-round(r[1], 9), r[0]))
    assert [(r.node, r.position) for r in got] == [(n, i + 1) for i, (n, _) in enumerate(want)]


def test_top_ranks_and_author_venue_split(spark):
    ranks = ranks_df(spark, [("Ann", 0.5), ("Bo K", 0.4), ("J1", 0.9), ("Bo", 0.3)])
    aliases = spark.createDataFrame([("Ann", "Ann"), ("Bo K", "Bo")], "alias string, canonical string")
    assert {r.node for r in report.author_ranks(ranks, aliases).collect()} == {"Ann", "Bo K"}
    assert {r.node for r in report.venue_ranks(ranks, aliases).collect()} == {"J1", "Bo"}
    top = report.top_ranks(report.venue_ranks(ranks, aliases), 1).collect()
    assert [(r.position, r.node) for r in top] == [(1, "J1")]


def test_ranked_file_is_one_ordered_headerless_file(spark, scratch):
    rows = [("b", 0.5), ("a", 0.5), ("c", 1.0), ("c", 1.0)]
    folder = os.path.join(scratch, "ranks")
    written = report.write_ranked_tsv(ranks_df(spark, rows), folder)
    assert [(r.position, r.line) for r in written.orderBy("position").collect()] == [
        (1, "c\t1.0"), (2, "a\t0.5"), (3, "b\t0.5")
    ]
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "c\t1.0\na\t0.5\nb\t0.5\n"


def test_report_rerun_replaces_only_the_two_folders(spark, scratch):
    ranks = ranks_df(spark, [("Ann", 0.5), ("J1", 0.9)])
    aliases = spark.createDataFrame([("Ann", "Ann")], "alias string, canonical string")
    with open(os.path.join(scratch, "keep.txt"), "w") as fh:
        fh.write("unrelated")
    for _ in range(2):
        report.write_rank_report(report.ranked_report(ranks, aliases), scratch)
    assert os.path.exists(os.path.join(scratch, "keep.txt"))
    lines = spark.read.text(os.path.join(scratch, report.VENUE_FOLDER)).collect()
    assert [r.value for r in lines] == ["J1\t0.9"]
