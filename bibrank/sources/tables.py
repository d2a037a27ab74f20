"""Readers for the Parquet tables a bibliography pipeline works on.

``pub_records``: scanned records ``(record_id, path, end_offset, record_type, loaded_at, xml)``.
``dump_lines``: raw dump files as ``(path, line_no, line)``.
``roster_lines``: the roster file as ``(line_no, line)``.
``rank_state``: saved ranks ``(node, rank, saved_round)`` of a stopped ranking run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PUB_RECORDS = "pub_records"
DUMP_LINES = "dump_lines"
ROSTER_LINES = "roster_lines"
RANK_STATE = "rank_state"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base_dir, name))


def pub_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PUB_RECORDS)


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DUMP_LINES)


def roster_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ROSTER_LINES)


def rank_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RANK_STATE)
