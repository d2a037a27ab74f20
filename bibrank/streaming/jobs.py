"""Structured Streaming jobs over scanned records arriving as Parquet files.

Each job reads a folder of record files as a stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes to a sink table, so a stopped
job resumes where it left off without losing or repeating rows.  ``run`` starts a job
with ``trigger(availableNow=True)``: it processes what has arrived, in as many
micro-batches as the source limits allow, and stops.

Every sink is a Parquet table with a partition per micro-batch, which a replayed batch replaces:

* venue counts and daily load counts are stateful aggregations in update mode; a batch holds
  the new totals of the groups it changed, and the newest row of a group counts;
* of records, each batch holds the best version per key that it brought;
* the edge set is what all batches brought together, and the ranking is recomputed from round 0
  over the whole edge set after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bibrank.functions import xml as fx
from bibrank.operators import extract, graph, rank, report
from bibrank.operators.upsert import latest_by_key, read_batches, with_version_fields, write_batch
from bibrank.session import checkpointed

EDGE_COLUMNS = "src string, dst string"
# Files that one micro-batch takes, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 256
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("path", StringType()),
        StructField("end_offset", LongType()),
        StructField("record_type", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("xml", StringType()),
    ]
)


def record_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Records arriving as Parquet files: ``path`` is a folder, or a pattern of files and folders of files."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream_df: DataFrame, checkpoint: str, batch_fn, mode: str = "update") -> StreamingQuery:
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )


def venue_record_counts(records: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running ``(venue, records)`` over publication records, the empty venue included."""
    counts = (
        extract.select_record_types(records)
        .select(fx.venue("xml").alias("venue"))
        .where(F.col("venue").isNotNull())
        .groupBy("venue")
        .agg(F.count("*").alias("records"))
    )
    return _start(counts, checkpoint, lambda batch, number: write_batch(batch, sink, number))


def daily_load_counts(records: DataFrame, sink: str, checkpoint: str, session_time_zone: str = "UTC") -> StreamingQuery:
    """Running ``(load_date, record_type, rows)`` by UTC load day; late rows count in their own day.

    No watermark: a day's count stays open for rows arriving any time later.  The state
    holds one row per day and type.
    """
    utc = F.to_utc_timestamp("loaded_at", session_time_zone)
    counts = (
        records.where(F.col("loaded_at").isNotNull())
        .groupBy(F.to_date(utc).alias("load_date"), "record_type")
        .agg(F.count("*").alias("rows"))
    )
    return _start(counts, checkpoint, lambda batch, number: write_batch(batch, sink, number))


def latest_records(records: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the best version per publication key of each micro-batch at ``sink``."""

    def keep(batch: DataFrame, number: int) -> None:
        write_batch(latest_by_key(with_version_fields(batch)), sink, number)

    return _start(records, checkpoint, keep, mode="append")


def graph_edges(records: DataFrame, aliases: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the collaboration edges of all records seen so far at ``sink``; several batches may hold one."""

    def keep(batch: DataFrame, number: int) -> None:
        write_batch(graph.build_graph(extract.contributing_records(batch, aliases)), sink, number)

    return _start(records, checkpoint, keep, mode="append")


def known_edges(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct edges that :func:`graph_edges` has kept at ``sink``."""
    return read_batches(spark, sink, EDGE_COLUMNS).select("src", "dst").distinct()


def rank_refresh(
    records: DataFrame,
    aliases: DataFrame,
    edge_sink: str,
    ranking_sink: str,
    checkpoint: str,
    rounds: int = rank.ROUNDS,
) -> StreamingQuery:
    """Grow the edge set and recompute the author and venue ranking from round 0 after each batch."""

    def refresh(batch: DataFrame, number: int) -> None:
        write_batch(graph.build_graph(extract.contributing_records(batch, aliases)), edge_sink, number)
        ranks = rank.pagerank(checkpointed(known_edges(batch.sparkSession, edge_sink)), rounds=rounds)
        write_batch(report.ranked_report(ranks, aliases), ranking_sink, number)

    return _start(records, checkpoint, refresh, mode="append")


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
