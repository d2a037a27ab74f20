import pytest

from bibrank.sources import roster
from tests.records import roster_df


def as_dict(df):
    return {r["alias"]: r["canonical"] for r in df.collect()}


def test_last_duplicate_wins_and_blank_lines_are_skipped(spark):
    lines = ["A = X", "", "   ", "A = Y", "\tB\t=\t Z  "]
    assert as_dict(roster.load_alias_table(roster_df(spark, lines))) == {"A": "Y", "B": "Z"}


def test_values_keep_case_inner_spaces_entities_and_full_stops(spark):
    lines = ["Ann  B. M&uuml;ller = Ann B. M&uuml;ller.", "a = b = c"]
    table = as_dict(roster.load_alias_table(roster_df(spark, lines)))
    assert table == {"Ann  B. M&uuml;ller": "Ann B. M&uuml;ller.", "a": "b = c"}


def test_malformed_line_fails_the_job(spark):
    with pytest.raises(Exception, match="malformed roster line 2"):
        roster.load_alias_table(roster_df(spark, ["A = X", "no separator here"])).collect()


def test_conflicts_and_canonicals_not_listed_as_aliases(spark):
    lines = ["A = X", "A = Y", "A = X", "B = Q", "B = Q", "X = X"]
    conflicts = roster.roster_conflicts(roster_df(spark, lines)).collect()
    assert [(r.alias, r.canonicals, r.chosen) for r in conflicts] == [("A", ["X", "Y"], "X")]
    aliases = roster.load_alias_table(roster_df(spark, lines))
    missing = {(r.canonical, r.aliases) for r in roster.canonicals_not_aliases(aliases).collect()}
    assert missing == {("Q", 1)}
