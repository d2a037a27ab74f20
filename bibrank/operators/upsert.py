"""Keeping one current row per publication key, also as records arrive in batches.

Snapshot dumps re-issue records: the same key appears again, identical or with a
newer modification date.  :func:`latest_by_key` picks the current row of each key.  Batches are
kept as a Parquet table with a partition for each, so a batch that comes again replaces its own
rows and no others, and the current rows are chosen when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.session import path_exists

LATEST_COLUMNS = ["record_id", "rec_key", "mdate", "record_type", "xml"]
RECORD_COLUMNS = "record_id long, rec_key string, mdate date, loaded_at timestamp, record_type string, xml string"
BATCH = "batch"
# Stands in for a missing load time, so that any known time wins a tie over it.
_EARLIEST = "0001-01-01 00:00:00"


def with_version_fields(records: DataFrame) -> DataFrame:
    """``(record_id, rec_key, mdate, loaded_at, record_type, xml)`` from raw records; keyless rows dropped."""
    return records.select(
        "record_id",
        fx.record_key("xml").alias("rec_key"),
        fx.modified_date("xml").alias("mdate"),
        "loaded_at",
        "record_type",
        "xml",
    ).where(F.col("rec_key").isNotNull())


def version_order() -> Column:
    """What the versions of a key are compared by; the greatest wins."""
    return F.struct(
        F.col("mdate"),
        F.coalesce(F.col("loaded_at"), F.to_timestamp(F.lit(_EARLIEST))).alias("loaded_at"),
        F.col("record_id"),
    )


def latest_by_key(versions: DataFrame) -> DataFrame:
    """One row per ``rec_key``: latest ``mdate``, then later ``loaded_at`` (null earliest), then larger ``record_id``.

    Winners are chosen from the short columns alone; their text is fetched by record id.
    """
    winners = versions.groupBy("rec_key").agg(F.max(version_order()).alias("best")).select("rec_key", F.col("best.record_id"))
    rows = versions.join(winners, ["record_id", "rec_key"], "left_semi")
    return rows.select("record_id", "rec_key", "mdate", "loaded_at", "record_type", "xml").dropDuplicates(["rec_key"])


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` as one batch of the table at ``path``; its earlier rows are replaced, other batches stay."""
    rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the table at ``path`` with their ``batch``; none before the first write."""
    with_batch = f"{schema}, {BATCH} long"
    return spark.read.schema(with_batch).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], with_batch)


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key; without ``keys`` all rows of the latest batch."""
    others = [name for name in rows.columns if name not in (*keys, BATCH)]
    if not keys:
        return rows.where(F.col(BATCH) == F.lit(rows.agg(F.max(BATCH)).first()[0])).drop(BATCH)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("latest"))
    return latest.select(*keys, "latest.*")


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """The current row per publication key of a table whose batches each hold one row per key.

    A late loser never replaces a winner.
    """
    rows = read_batches(spark, path, RECORD_COLUMNS)
    several = rows.select(BATCH).distinct().limit(2).count() > 1
    return latest_by_key(rows) if several else rows.drop(BATCH)
