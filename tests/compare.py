"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("pub_records", "roster_lines", "rank_state", "dump_lines")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``base_dir`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, str) and "\t" in value:
        # A "name<TAB>rank" line: compare the rank as a number, since engines sum in
        # different orders and may differ in the last binary digit.
        head, _, tail = value.rpartition("\t")
        try:
            return (head, round(float(tail), places))
        except ValueError:
            return value
    if isinstance(value, float):
        return round(value, places) if math.isfinite(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of_spark(df, places: int = 9) -> list:
    return sorted((tuple(_norm(v, places) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 9) -> list:
    return sorted((tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str, places: int = 9) -> None:
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the SQL"
    known, stated = set(got), set(want)
    missing = [r for r in want if r not in known][:5]
    extra = [r for r in got if r not in stated][:5]
    assert got == want, f"missing {missing}; unexpected {extra}"
