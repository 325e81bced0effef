"""Jobs over the tables ``documents``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    archives,
    codes,
    language,
    main_text,
    mixing,
    nearest,
    pieces,
    repeated_bytes,
    repeated_lines,
    simhash,
    top_scores,
    vector_duplicates,
    vocabulary,
)
from vitrine.llm.rows import WORD, long_rows
from vitrine.session import checkpoint, shared_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    long_rows(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle fingerprints differ in at most two bits."""
    return simhash.near_duplicates(table(spark, base, "documents"), words=3, max_bits=2)


def corpus_without_repeated_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or its own beginning, already has."""
    return repeated_lines.remove_repeated_runs(table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix all sources by weight into shards of whole documents; list how many words of each document they hold."""
    docs = table(spark, base, "documents")
    plan = mixing.decide(docs, whole=True, keep=("doc_id",))
    mix = mixing.drawn(docs, plan)
    words = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
    # rows that repeat a document share its key and are drawn together
    taken = mix.groupBy("key", "pass").agg(F.max(words).alias("words")).groupBy("key").agg(F.sum("words").alias("taken"))
    return plan.documents.drop("taken").join(taken, "key", "left").select(
        "row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "draws"
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name one.

    ``held_out`` marks the fifth that the model has not seen.
    """
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out), vocabulary.model_path())
    found = language.language_column(spark, model)
    return docs.select("doc_id", held_out.alias("held_out"), found("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to the same text."""
    model = vocabulary.model_path()
    decoded = pieces.decode_column(spark, model)
    return pieces.encode(table(spark, base, "documents"), model).select(
        "row.doc_id", F.size("ids").alias("n_tokens"), "ids", decoded("ids").eqNullSafe(F.col("row.text")).alias("exact")
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to compressed web archives in the shared folder and list the records read back."""
    path = f"{shared_dir(spark)}/vitrine/archives/{uuid.uuid4().hex}"
    archives.write_archives(table(spark, base, "pages"), path)
    return archives.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract_main_text(table(spark, base, "pages")).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest.nearest(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of one label that are linked by a cosine of 0.98 or more, with the one to keep."""
    return vector_duplicates.near_duplicate_vectors(table(spark, base, "embeddings"), least=0.98)


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    return repeated_bytes.remove_repeated_bytes(table(spark, base, "documents")).drop("spans")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as the numbers of 16 codebook entries in hexadecimal, with its error and that of its label."""
    found, books = codes.compress(table(spark, base, "embeddings"), parts=16, entries=64, rounds=2, scale=256)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = checkpoint(found.select(
        "row.vec_id",
        F.lower(F.array_join(F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0")), "")).alias("code"),
        "error",
        "row.label",
    ))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def highest_scores(spark: SparkSession, base: str) -> DataFrame:
    """The 10 vectors with the largest whole-number inner product for every vector whose id is divisible by 100."""
    return top_scores.top_scores(table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
