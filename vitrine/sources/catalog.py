"""Publishing: datasets at paths, managed and external tables, key-wise appends.

Writers default to Parquet and take the format as a parameter, so a
deployment with a transactional table format can pass its own.  Appends use
a job-level commit (the file output committer's algorithm 1): a failed run
leaves no partial output behind, and a rerun's anti-join sees exactly the
rows a finished run stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATOMIC_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` if it does not exist yet (optionally at ``location``)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(name)}{where}")


def write_path(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` as a dataset at ``path``, replacing what is there by default."""
    df.write.mode(mode).format(format).options(**ATOMIC_COMMIT).save(path)


def save_table(df: DataFrame, name: str, replace: bool = True, format: str = "parquet") -> None:
    """Create or replace managed table ``name`` with the rows of ``df``.

    With ``replace=False`` the write fails if the table already exists.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).format(format).options(**ATOMIC_COMMIT).saveAsTable(name)


def recreate_table(spark: SparkSession, df: DataFrame, name: str, format: str = "parquet") -> None:
    """Drop managed table ``name`` if present, then create it from ``df``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.write.format(format).options(**ATOMIC_COMMIT).saveAsTable(name)


def register_table(
    spark: SparkSession, name: str, path: str, format: str = "parquet", schema: str | None = None
) -> DataFrame:
    """Name the dataset at ``path`` as table ``name`` if that name is free; return its rows."""
    columns = f" ({schema})" if schema else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)}{columns} USING {format} LOCATION '{path}'"
    )
    return spark.table(name)


def append_new_keys(spark: SparkSession, batch: DataFrame, table: str, key: str) -> None:
    """Append the rows of ``batch`` whose ``key`` is not stored in ``table`` yet.

    Batch rows with a NULL key are skipped and a key repeated inside the
    batch is added once.  Stored rows are never changed, so running the
    same batch again adds nothing.  Assumes a single writer at a time.
    """
    stored = spark.table(table).select(F.col(key).alias("_stored")).where("_stored IS NOT NULL")
    fresh = (
        batch.where(F.col(key).isNotNull())
        .dropDuplicates([key])
        .join(stored, F.col(key) == F.col("_stored"), "left_anti")
    )
    fresh.select(*spark.table(table).columns).write.mode("append").options(**ATOMIC_COMMIT).insertInto(table)


def table_detail(df: DataFrame) -> DataFrame:
    """One row describing the stored files behind ``df``.

    ``n_files, size_bytes, n_rows, n_columns`` -- computed from the hidden
    ``_metadata`` column of file sources, per file first and then in total,
    so it runs as an ordinary distributed aggregation.
    """
    per_file = df.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).groupBy("file").agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("bytes").alias("size_bytes"),
        F.sum("rows").alias("n_rows"),
    ).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column text frame as one file, keeping its row order.

    Meant for small, already ranked exports: the rows are moved into a
    single partition so the file keeps their order.
    """
    lines.coalesce(1).write.mode("overwrite").options(**ATOMIC_COMMIT).text(path)


def read_if_present(
    spark: SparkSession, path: str, format: str = "parquet", schema=None
) -> DataFrame | None:
    """The dataset at ``path``, or ``None`` when nothing has been stored there yet."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path).select("*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new_keys_at(
    spark: SparkSession, batch: DataFrame, path: str, key: str, format: str = "parquet"
) -> DataFrame:
    """Append to the dataset at ``path`` the batch rows whose ``key`` is not stored yet.

    The same rules as ``append_new_keys``: NULL keys are skipped, a key
    repeated in the batch is added once and stored rows are never changed.
    A run that stopped part-way is completed by running it again: keys it
    already stored are skipped, the rest are added.  Returns the stored rows.
    """
    fresh = batch.where(F.col(key).isNotNull()).dropDuplicates([key])
    stored = read_if_present(spark, path, format, batch.schema)
    if stored is not None:
        known = stored.select(F.col(key).alias("_stored"))
        fresh = fresh.join(known, F.col(key) == F.col("_stored"), "left_anti")
    fresh.select(*batch.columns).write.mode("append").format(format).options(**ATOMIC_COMMIT).save(path)
    return spark.read.format(format).schema(batch.schema).load(path)
