"""Prepare a corpus for training: five stages, each a function of (spark, docs, folder of the tables).

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import language, mixing, pieces, repeated_lines, simhash
from vitrine.llm.rows import long_rows
from vitrine.llm.vocabulary import model_path
from vitrine.session import settled


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language: without text or letters, or as likely in another language as in the best."""
    long_rows(spark)
    model = language.fit(docs, model_path())
    found = language.language_column(spark, model)(F.col("text"))
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= 0.5))


def without_repeated_runs(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take runs of lines that occurred before out of the texts; documents left without a word go."""
    left = repeated_lines.remove_repeated_runs(docs)
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    The text's hash tells documents with the same id, or without one, apart.
    """
    body = F.xxhash64("text")
    keyed = docs.select(F.struct("doc_id", body.alias("body")).alias("key"), "text")
    groups = simhash.near_duplicates(keyed, id_col="key", words=3, max_bits=2)
    kept = groups.where("key = component_id").select(F.col("key.doc_id").alias("id"), F.col("key.body").alias("kept_body"))
    return (
        docs.withColumn("body", body)
        .join(kept, F.expr("doc_id <=> id AND body = kept_body"), "leftsemi")
        .dropDuplicates(["doc_id", "body"])
        .select(docs.columns)
    )


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mix the sources to their weights; a document comes up to twice, or not at all.

    Rows without a source are a source of their own.  Null and empty texts
    count no words, and rows that repeat a document are drawn together.
    """
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts, each row on its own; ``n_tokens`` counts the ids: none for empty texts, null for null ones."""
    long_rows(spark)
    return pieces.encode(docs, model_path()).select(
        "row.doc_id", "row.source", "row.lang", F.size("ids").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_runs),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` under ``base``, each written and read again in the shared folder.

    Only the result stays there; what a stage has written goes once the later ones are done.
    """

    def after(done: int) -> DataFrame:
        if not done:
            return spark.read.parquet(f"{base}/documents.parquet")
        return settled(spark, lambda: STAGES[done - 1][1](spark, after(done - 1), base))

    return after(len(STAGES))
