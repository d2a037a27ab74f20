"""The dump scan against a sequential brute-force scan, at many chunk sizes."""

import os
import uuid

import pytest

from bibrank.sources import dump_scan
from bibrank.functions.xml import PUBLICATION_TYPES


def brute_force(files: dict[str, str]):
    records, cut = [], []
    for path, text in files.items():
        data, pos = text.encode("utf-8"), 0
        while True:
            starts = [(data.find(f"<{t} ".encode(), pos), t) for t in PUBLICATION_TYPES]
            starts = [s for s in starts if s[0] >= 0]
            if not starts:
                break
            i, t = min(starts)
            j = data.find(f"</{t}>".encode(), i + 1)
            if j < 0:
                cut.append((path, i, t))
                break
            end = j + len(t) + 3
            records.append((path, end, t, data[i:end].decode("utf-8")))
            pos = end
    return sorted(records), sorted(cut)


# Made-up dump files with the layout defects real dumps have.
FILES = {
    "a.xml": "\n".join([
        '<?xml version="1.0"?>', "<bib>",
        '<article mdate="2020-01-01" key="k/1">', "<author>Zoë Ç</author>", "<journal>J</journal>", "</article>",
        '<www mdate="2020-01-01" key="h/1">', "<author>Ann</author>", "</www>",
        "<article>", "<author>No attributes</author>", "</article>",
        '<book mdate="2020-01-01" key="k/2">', "<booktitle>B</booktitle>",
        '<inproceedings mdate="2020-01-01" key="k/3">', "</inproceedings>", "</book>",
        '<phdthesis mdate="2020-01-01" key="k/4">', "<school>S λ</school>",
        '</phdthesis><mastersthesis mdate="2020-01-01" key="k/5">', "<school>T</school>", "</mastersthesis>",
        "<!-- comment -->",
        '<incollection mdate="2020-01-01" key="k/6">', "<author>Cut off</author>",
    ]),
    "b.xml": "\n".join([
        '<proceedings mdate="2020-01-01" key="k/7">', "  <editor>Ed</editor>", "</proceedings>",
        '<article mdate="2020-01-01" key="k/8"><author>One line</author></article>',
    ]),
}


def lines_df(spark, files):
    rows = [(p, i + 1, line) for p, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1000])
def test_scan_matches_sequential_scan_at_any_chunk_size(spark, chunk):
    result = dump_scan.scan_chunks(dump_scan.with_offsets(lines_df(spark, FILES), chunk))
    want_records, want_cut = brute_force({p: t + "\n" for p, t in FILES.items()})
    assert sorted(tuple(r) for r in result.records.collect()) == want_records
    assert sorted(tuple(r) for r in result.cut_off.collect()) == want_cut


def test_each_chunk_is_cut_into_records_once(spark, scratch, monkeypatch):
    def noted(tags, extract=dump_scan._extract):
        cut = extract(tags)

        def note(key, lines, entry):
            open(os.path.join(scratch, f"{key[1]}-{uuid.uuid4().hex}"), "w").close()
            return cut(key, lines, entry)

        return note

    monkeypatch.setattr(dump_scan, "_extract", noted)
    text = FILES["a.xml"]
    found = dump_scan.scan_chunks(dump_scan.with_offsets(lines_df(spark, {"a.xml": text}), 5)).records.collect()
    assert len(found) == len(brute_force({"a.xml": text})[0])
    assert len(os.listdir(scratch)) == -(-len(text.split("\n")) // 5)


def test_problems_and_file_summary(spark):
    lines = lines_df(spark, FILES)
    problems = {(r.path, r.record_type, r.problem) for r in dump_scan.unclosed_records(lines).collect()}
    assert problems == {("a.xml", "book", "swallows"), ("a.xml", "incollection", "cut_off")}
    summary = {r.path: (r.lines, r.bytes, r.records) for r in dump_scan.file_summary(lines).collect()}
    assert summary["a.xml"] == (25, len((FILES["a.xml"] + "\n").encode("utf-8")), 4)
    assert summary["b.xml"][2] == 2


@pytest.mark.parametrize("split, chunk", [(7, 5), (64, 50), (1 << 20, 1 << 20)])
def test_file_source_gives_the_same_records_at_any_split(spark, scratch, split, chunk):
    from bibrank.sources import dump_files

    paths = {}
    for name, text in FILES.items():
        path = f"{scratch}/{name}"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
        paths[path] = text + "\n"
    lines = dump_files.read_dump_lines(spark, scratch, split_bytes=split)
    assert lines.count() == sum(t.count("\n") for t in paths.values())
    result = dump_files.scan_dump_files(spark, scratch, split_bytes=split, chunk_bytes=chunk)
    want_records, want_cut = brute_force(paths)
    assert sorted(tuple(r) for r in result.records.collect()) == want_records
    assert sorted(tuple(r) for r in result.cut_off.collect()) == want_cut


def table_files(base: str) -> dict[str, str]:
    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT DISTINCT path, line_no, line FROM read_parquet('{base}/dump_lines.parquet') ORDER BY path, line_no"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for path, _, line in rows:
        files.setdefault(path, []).append(line + "\n")
    return {p: "".join(ls) for p, ls in files.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_of_the_line_tables_matches_sequential_scan(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    lines = spark.read.parquet(f"{base}/dump_lines.parquet")
    result = dump_scan.scan_chunks(dump_scan.with_offsets(lines, 500))
    want_records, want_cut = brute_force(table_files(base))
    assert sorted(tuple(r) for r in result.records.collect()) == want_records
    assert sorted(tuple(r) for r in result.cut_off.collect()) == want_cut


def test_ingest_adds_nothing_on_a_rerun(spark, scratch):
    from bibrank.plans import jobs

    lines = lines_df(spark, FILES)
    scanned = dump_scan.keyed_records(dump_scan.scan_tagged_records(lines))
    table = f"{scratch}/records"
    first = jobs.append_new_records(scanned, table).count()
    again = jobs.append_new_records(scanned, table)
    assert first == again.count() == 6
    assert {r.rec_key for r in again.collect()} == {"k/1", "k/2", "k/4", "k/5", "k/7", "k/8"}
