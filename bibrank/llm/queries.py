"""The corpus operators over a folder of tables, one function per job.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds ``documents.parquet``
``(doc_id, text, lang, source, n_chars)`` and ``embeddings.parquet`` ``(vec_id, embedding)``,
and returns a DataFrame.  Ids and texts come back as digests where the full result would
repeat the corpus.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm import (
    chat, language, lines, merkle, minhash, mixing, neighbours, periodic, quality, secrets, simhash, surrogates, tokens,
)
from bibrank.sources.tables import read_table

# One query vector in so many; a quarter of the documents, by checksum, is held out.
QUERY_EVERY = 100
HELD_OUT_OF, HELD_OUT = 4, 2
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
RANK_FILE = "byte_bpe_50k.tiktoken"
SURROGATE_KEY_CONF = "bibrank.surrogate.key"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def rank_file() -> str:
    """The tokenizer's rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest other vectors found for every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest(index, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the bytes decoded from them."""
    tokenizer = tokens.Tokenizer(spark, rank_file())
    encoded = documents(spark, base_dir).select("doc_id", tokenizer.encode("text").alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_OF)) == HELD_OUT


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language, by a model that has not seen the held-out quarter."""
    docs = documents(spark, base_dir)
    model = language.fit(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(model, docs, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def surrogate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced.

    The session setting gives the secret key.  Without it, each run draws one that nobody knows.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, "") or token_hex(32)
    return surrogates.replace_personal_data(documents(spark, base_dir), key).withColumnRenamed("id", "doc_id")


def texts_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the offsets removed."""
    return lines.drop_repeated_passages(documents(spark, base_dir)).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(documents(spark, base_dir), SOURCE_WEIGHTS).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of base matches of each kind, a digest of them, and all secrets found."""
    docs = documents(spark, base_dir)
    found = docs.select("doc_id", secrets.find_secrets(secrets.fit(docs), docs, "text").alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != secrets.KINDS[-1])
    return found.select(
        "doc_id", *map(number, secrets.KINDS[:-1]), F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(documents(spark, base_dir))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Formats conversations given as rows ``(conv_id, turn, role, text)`` and digests what reads back."""
    pieces = chat.pieces(F.col("turns"))
    texts = chat.canonical_turns(chat.records_from_rows(rows)).select("conv_id", pieces.alias("pieces")).select(
        "conv_id", "pieces", chat.formatted("pieces").alias("formatted")
    )
    back = texts.select(
        "conv_id", "formatted", chat.read_turns("formatted").alias("turns"), chat.learned_text("pieces").alias("learned")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept."""
    return quality.judge(documents(spark, base_dir)).withColumnRenamed("id", "doc_id")


def checked_documents(docs: DataFrame) -> DataFrame:
    """Whether each document, as delivered, still belongs to the manifest of the documents as recorded.

    ``docs`` has the columns of ``documents`` and ``delivered_text``, the text that arrived.  Per
    row: its digest, its source's root and the manifest's, a digest of the proof, and the root
    that the proof gives for the delivered row.
    """

    def digest(text: str) -> Column:
        return merkle.row_digest(["doc_id", "source", "lang", "n_chars", text])

    unchanged = F.col("text").eqNullSafe(F.col("delivered_text"))
    rows = docs.select("doc_id", "source", digest("text").alias("leaf"), F.when(~unchanged, digest("delivered_text")).alias("delivered"))
    manifest = merkle.build(rows, group="source", order="doc_id", digest="leaf")
    folded = merkle.folded(F.coalesce("row.delivered", "row.leaf"), "steps")
    proved = merkle.proofs(manifest).withColumn("root", F.lit(manifest.root).cast("string")).withColumn("folded_root", folded)
    return proved.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.siblings("steps"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents of which 85 % of the three-word shingles are the same; the first of each is kept."""
    groups = minhash.near_duplicates(documents(spark, base_dir), size=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Per document ``(doc_id, text)``: its longest run, and digests of all runs and of the text with each cut to one period."""
    found = docs.select("doc_id", periodic.analyse("text").alias("found")).select("doc_id", "found.*")
    first = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]
    ))
    told = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.get(first, F.lit(0))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(told, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", *[F.col(f"longest.{name}").cast("bigint").alias(name) for name in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("longest.length").cast("bigint") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
