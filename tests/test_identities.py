"""Which names are one person, on made-up records and against the roster's spellings."""

from collections import Counter

import pytest

from bibrank.operators import extract, identities
from bibrank.sources import roster, tables
from tests.conftest import data_dir
from tests.records import record, records_df


def people(spark, signed):
    """``{(record_id, name): person}`` for made-up records given as (key, names, journal)."""
    xmls = [
        record("article", key, [*(f"<author>{name}</author>" for name in names), f"<journal>{venue}</journal>"])
        for key, names, venue in signed
    ]
    return {(r.record_id, r.name): r.person for r in identities.author_identities(records_df(spark, xmls)).collect()}


def test_forms_and_evidence(spark):
    got = people(spark, [
        ("a/1", ["Jo&euml;l B. Berg", "Ann Lee"], "J1"),
        ("a/2", ["JOËL BERG", "J. Berg"], "J9"),
        ("a/3", ["Tom Ash", "Kim Oak"], "J2"),
        ("a/4", ["Tim Ash", "Lou Elm"], "J3"),
        ("a/5", ["Tim Ash", "Ida Fir"], "J3"),
        ("a/6", ["T. Ash", "Kim Oak"], "J7"),
        ("a/7", ["T. Ash"], "J8"),
        ("a/8", ["Eva Bay 0001", "Kim Oak"], "J4"),
        ("a/9", ["Eva Bay 0002", "Lou Elm"], "J5"),
        ("b/1", ["Eva Bay", "Lou Elm"], "J6"),
        ("b/2", ["Eva Bay"], "J8"),
        ("b/3", ["Jan van der Berg", "Prince", "...", "Jan Berg"], "J8"),
    ])
    assert got[1, "Jo&euml;l B. Berg"] == got[2, "JOËL BERG"]
    assert got[3, "Tom Ash"] != got[4, "Tim Ash"]
    assert got[6, "T. Ash"] == got[3, "Tom Ash"]
    assert got[7, "T. Ash"] == got[4, "Tim Ash"]
    assert got[8, "Eva Bay 0001"] != got[9, "Eva Bay 0002"] == got[10, "Eva Bay"]
    assert got[11, "Eva Bay"] not in (got[8, "Eva Bay 0001"], got[9, "Eva Bay 0002"])
    assert got[12, "Jan van der Berg"] != got[12, "Jan Berg"]
    assert len(got) == 24


def test_a_publication_is_kept_as_one_row(spark, monkeypatch):
    rows = {}

    def counted(df, label, saved=identities.saved):
        kept = saved(df, label)
        rows[label] = kept.count()
        return kept

    monkeypatch.setattr(identities, "saved", counted)
    crowd = [f"Ann{chr(97 + k)} Oak{chr(97 + k)}" for k in range(20)]
    got = people(spark, [("a/1", crowd, "J1"), ("a/1", crowd[:5], "J2"), ("a/2", crowd, "J1")])
    assert len(got) == 45 and len(set(got.values())) == 20
    assert rows["signed-works"] == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_agree_with_the_roster(spark, scale):
    base = data_dir(scale)
    records = extract.select_record_types(tables.pub_records(spark, base))
    aliases = {r.alias: r.canonical for r in roster.load_alias_table(tables.roster_lines(spark, base)).collect()}
    rows = identities.author_identities(records).collect()
    assert len(rows) == len({(r.record_id, r.name) for r in rows})
    pairs = Counter((aliases[r.name], r.person) for r in rows if r.name in aliases)
    by_canonical, by_person = Counter(), Counter()
    for (canonical, person), n in pairs.items():
        by_canonical[canonical] += n
        by_person[person] += n
    total = sum(pairs.values())
    precision = sum(n * n / by_person[person] for (_, person), n in pairs.items()) / total
    recall = sum(n * n / by_canonical[canonical] for (canonical, _), n in pairs.items()) / total
    assert precision >= 0.95 and recall >= 0.9, (precision, recall)
