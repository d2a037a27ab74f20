import os
from datetime import datetime

from bibrank.operators.upsert import current_records, latest_by_key, newest_rows, read_batches, with_version_fields, write_batch
from bibrank.streaming import jobs as streaming
from tests.records import record

SCHEMA = "record_id long, path string, end_offset long, record_type string, loaded_at timestamp, xml string"


def rec(rid, key, mdate, loaded, title="x"):
    xml = record("article", key, [f"<title>{title}</title>", "<journal>J</journal>"]).replace("2020-01-01", mdate)
    return (rid, "dumps/2024-01/p.xml", rid, "article", loaded, xml)


def test_latest_row_wins_and_merging_again_changes_nothing(spark, scratch):
    early, late = datetime(2024, 1, 2), datetime(2024, 3, 1)
    first = spark.createDataFrame(
        [rec(1, "k/1", "2020-01-01", early), rec(2, "k/1", "2021-01-01", None), rec(3, "k/2", "2020-01-01", None)], SCHEMA
    )
    table = os.path.join(scratch, "t")
    write_batch(latest_by_key(with_version_fields(first)), table, 0)
    assert {r.rec_key: r.record_id for r in current_records(spark, table).collect()} == {"k/1": 2, "k/2": 3}
    # A later batch: a loser for k/1 (older mdate) and a tie for k/2 won by the known load time.
    second = spark.createDataFrame([rec(4, "k/1", "2019-01-01", late), rec(5, "k/2", "2020-01-01", late)], SCHEMA)
    write_batch(latest_by_key(with_version_fields(second)), table, 1)
    got = {r.rec_key: r.record_id for r in current_records(spark, table).collect()}
    assert got == {"k/1": 2, "k/2": 5}
    write_batch(latest_by_key(with_version_fields(second)), table, 1)
    assert {r.rec_key: r.record_id for r in current_records(spark, table).collect()} == got
    batch = {r.rec_key: r.record_id for r in latest_by_key(with_version_fields(first.unionByName(second))).collect()}
    assert batch == got


def test_stream_resumes_after_a_stop_without_losing_or_repeating(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    rows = [rec(i, f"k/{i % 5}", "2020-01-01", datetime(2024, 1, 1 + i % 3)) for i in range(1, 31)]
    spark.createDataFrame(rows[:12], SCHEMA).write.parquet(os.path.join(incoming, "part1"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        stream = streaming.record_stream(spark, incoming + "/*", max_files_per_trigger=1)
        streaming.run(streaming.venue_record_counts(stream, sink, ckpt))

    def counts():
        rows = newest_rows(read_batches(spark, sink, "venue string, records long"), ["venue"])
        return {(r.venue, r.records) for r in rows.collect()}

    assert counts() == set()
    run()
    assert counts() == {("J", 12)}
    spark.createDataFrame(rows[12:], SCHEMA).write.parquet(os.path.join(incoming, "part2"))
    run()
    run()
    assert counts() == {("J", 30)}
