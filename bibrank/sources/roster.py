"""The roster: ``alias = canonical`` lines that both allow-list and normalise person names.

A roster line maps one spelling of a person's name to the canonical name.  Blank lines
are skipped; any other line that is not of that form fails the job.  When a spelling
is listed more than once, the line that comes last wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A roster line: both sides trimmed of whitespace, the alias ending at the first '='.
ROSTER_LINE_PATTERN = r"^\s*(.+?)\s*=\s*(.+?)\s*$"
BLANK_LINE_PATTERN = r"^\s*$"


def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """A roster text file as ``(line_no, line)``.

    ``line_no`` is an increasing position key, not a dense count: Spark reads a text
    file's splits in byte order, so ids rise with the line's place in the file, which
    is all the last-line-wins rule needs.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def parse_roster_lines(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Parse roster lines into ``(line_no, alias, canonical)``, one row per non-blank line.

    A non-blank line that does not match ``alias = canonical`` raises an error when
    the plan runs; the check sits in the filter, so column pruning cannot drop it.
    """
    line = F.col(line_col)
    well_formed = F.when(line.rlike(BLANK_LINE_PATTERN), F.lit(False)).otherwise(
        F.when(line.rlike(ROSTER_LINE_PATTERN), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed roster line "),
                    F.col(order_col).cast("string"),
                    F.lit(": "),
                    line,
                )
            )
        )
    )
    return lines.where(well_formed).select(
        F.col(order_col).alias("line_no"),
        F.regexp_extract(line, ROSTER_LINE_PATTERN, 1).alias("alias"),
        F.regexp_extract(line, ROSTER_LINE_PATTERN, 2).alias("canonical"),
    )


def load_alias_table(lines: DataFrame) -> DataFrame:
    """``(alias, canonical)``, one row per distinct alias; the last line listing an alias wins."""
    return (
        parse_roster_lines(lines)
        .groupBy("alias")
        .agg(F.max_by("canonical", "line_no").alias("canonical"))
    )


def roster_conflicts(lines: DataFrame) -> DataFrame:
    """Aliases listed with two or more different canonical names, and the one the table keeps.

    Columns ``(alias, canonicals, chosen)``; ``canonicals`` is sorted by code point.
    """
    return (
        parse_roster_lines(lines)
        .groupBy("alias")
        .agg(
            F.sort_array(F.collect_set("canonical")).alias("canonicals"),
            F.max_by("canonical", "line_no").alias("chosen"),
        )
        .where(F.size("canonicals") >= 2)
    )


def canonicals_not_aliases(aliases: DataFrame) -> DataFrame:
    """Canonical names that are not listed as their own alias, with how many aliases point at them.

    Such a name can never match a record written in exactly that spelling, since
    lookup goes by alias only.
    """
    counts = aliases.groupBy("canonical").agg(F.count("*").alias("aliases"))
    keys = aliases.select(F.col("alias").alias("canonical"))
    return counts.join(keys, "canonical", "left_anti")
