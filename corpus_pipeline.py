"""A training corpus from raw documents, in stages that each read what the one before wrote.

Documents in an unknown language go, one document of each group of near-duplicates stays,
secrets are masked, sources are mixed to their weights, and the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm import language, mixing, queries, secrets, simhash, tokens
from bibrank.session import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter are rejected.

    Without a single labelled text there is no language to tell, and all documents stay.
    """
    model = language.fit(docs)
    return docs.where(language.identify(model, docs, "text")["lang"] != language.UNKNOWN) if model.langs else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret masked."""
    spans = secrets.find_secrets(secrets.fit(docs), docs, "text")
    text = secrets.masked("text", spans)
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number of times."""
    return mixing.repeat_documents(docs, queries.SOURCE_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, source, lang, token_ids)`` of every document in the mix."""
    tokenizer = tokens.Tokenizer(spark, queries.rank_file())
    return docs.select("doc_id", "source", "lang", tokenizer.encode("text").alias("token_ids"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn on the documents in ``sf_dir``; each result is written and read again."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
