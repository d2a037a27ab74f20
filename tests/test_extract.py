from bibrank.operators import extract
from tests.records import T1, T5, T6, T7, record, records_df, roster_df
from bibrank.sources import roster


def authors_of(spark, xmls):
    rows = extract.extract_authors(records_df(spark, xmls)).orderBy("record_id").collect()
    return [r.authors for r in rows]


def venues_of(spark, xmls):
    rows = extract.extract_venue(records_df(spark, xmls)).orderBy("record_id").collect()
    return [r.venue for r in rows]


def test_authors_and_editors_in_order_with_entities_untouched(spark):
    assert authors_of(spark, [T1, T5, T6]) == [["Xi", "Yu"], ["Xi", "Z&ouml;e", "J&uuml;n"], []]


def test_author_line_edge_cases(spark):
    odd = record(
        "article",
        "t/8",
        [
            '<author orcid="0000-0001">Ann</author>',
            "<author>Ann</author><author>Bo</author>",
            "<author>Cy",
            "J</author>",
            "<author>Ann</author>",
        ],
    )
    assert authors_of(spark, [odd]) == [["Ann", "Bo", "Ann"]]


def test_venue_first_in_document_order_or_null(spark):
    empty = record("article", "t/9", ["<journal></journal>"])
    attr = record("book", "t/10", ['<publisher href="x">P</publisher>'])
    two = record("article", "t/11", ["<journal>A</journal><school>B</school>"])
    assert venues_of(spark, [T7, T6, empty, attr, two]) == ["C2", None, "", None, "A</journal><school>B"]


def test_resolution_keeps_roster_names_only_with_positions(spark):
    recs = records_df(spark, [record("article", "t/12", ["<author>Xi</author>", "<author>Bo K</author>", "<author>Bo</author>"])])
    aliases = roster.load_alias_table(roster_df(spark))
    rows = extract.resolve_aliases(recs, aliases).orderBy("name_pos").collect()
    assert [(r.name_pos, r.name, r.canonical) for r in rows] == [(2, "Bo K", "Bo"), (3, "Bo", "Bo")]


def test_record_without_roster_author_gives_no_row(spark):
    aliases = roster.load_alias_table(roster_df(spark))
    assert extract.rostered_records(records_df(spark, [T1]), aliases).count() == 0


def test_citations_skip_unknown_placeholder(spark):
    rec = record("article", "t/13", ["<cite>k/1</cite>", "<cite>...</cite>", "<cite>k/2</cite><cite>k/1</cite>"])
    rows = extract.extract_citations(records_df(spark, [rec, T6])).collect()
    assert [(r.record_id, r.cites) for r in rows] == [(1, ["k/1", "k/2", "k/1"])]
