"""A replay-safe, append-only log of micro-batches with a latest-per-key view.

Structured Streaming replays a micro-batch with the same ``batch_id`` after
a failure, with exactly the same input.  ``KeyedLog.write`` stores each
batch under ``batch_id=<n>`` and replaces that folder on a replay, so a
batch lands exactly once however often it runs.  ``latest`` folds the log
into one row per key (newest by the given columns, later batches winning
ties), which is the current state of the table the stream maintains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vitrine.operators.cleaning import latest_per_key
from vitrine.sources.catalog import ATOMIC_COMMIT, read_if_present


class KeyedLog:
    """Micro-batch outputs under ``root``, folded to one row per ``key`` on read.

    ``compact`` writes the folded state up to a batch as a snapshot under
    ``root/_snapshots``; reads then start from the newest snapshot and add
    only the batches after it, so their cost follows the size of the state
    rather than the whole history of versions.  Snapshots are named by batch
    id and rewritten identically on a replay.
    """

    def __init__(self, root: str, schema: StructType, key: str, newest_first: Sequence[str] = ()) -> None:
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.newest_first = tuple(newest_first)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, replacing an earlier attempt of the same batch."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").options(**ATOMIC_COMMIT).parquet(
            f"{self.root}/batch_id={batch_id}"
        )

    def _with(self, column: str) -> StructType:
        return StructType([*self.schema.fields, StructField(column, IntegerType())])

    def _snapshot(self, spark: SparkSession, before_batch: int | None) -> int | None:
        """The newest snapshot taken before ``before_batch`` (a partition listing, no data read)."""
        snaps = read_if_present(spark, f"{self.root}/_snapshots", schema=self._with("through"))
        if snaps is None:
            return None
        ids = snaps.select("through")
        if before_batch is not None:
            ids = ids.where(F.col("through") < before_batch)
        return ids.agg(F.max("through")).first()[0]

    def read(
        self, spark: SparkSession, before_batch: int | None = None, snapshot_before: int | None = None
    ) -> DataFrame:
        """Stored rows with their ``batch_id``: the newest snapshot, then the batches after it.

        ``before_batch`` keeps only what was stored before that batch.
        Snapshot rows carry the id of the last batch they cover; only
        snapshots before ``snapshot_before`` (default ``before_batch``) are used.
        """
        stored = read_if_present(spark, self.root, schema=self._with("batch_id"))
        if stored is None:
            return spark.createDataFrame([], self._with("batch_id"))
        if before_batch is not None:
            stored = stored.where(F.col("batch_id") < before_batch)
        through = self._snapshot(spark, snapshot_before if snapshot_before is not None else before_batch)
        if through is None:
            return stored
        snapshot = (
            spark.read.schema(self._with("through"))
            .parquet(f"{self.root}/_snapshots")
            .where(F.col("through") == through)
            .drop("through")
            .withColumn("batch_id", F.lit(through))
        )
        return snapshot.unionByName(stored.where(F.col("batch_id") > through))

    def latest(
        self, spark: SparkSession, before_batch: int | None = None, snapshot_before: int | None = None
    ) -> DataFrame:
        """One row per key: the newest by ``newest_first``, then by the latest batch.

        ``before_batch`` gives the state as it was before that batch.
        """
        order = [F.col(c).desc_nulls_last() for c in self.newest_first] + [F.col("batch_id").desc()]
        rows = self.read(spark, before_batch, snapshot_before)
        return latest_per_key(rows, self.key, prefer=order).drop("batch_id")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows stored for one batch."""
        stored = read_if_present(spark, self.root, schema=self._with("batch_id"))
        return stored.where(F.col("batch_id") == batch_id).drop("batch_id")

    def compact(self, spark: SparkSession, through_batch: int) -> None:
        """Write the state after ``through_batch`` as a snapshot that later reads start from."""
        # start from an older snapshot, never from the one being (re)written
        state = self.latest(spark, before_batch=through_batch + 1, snapshot_before=through_batch)
        state.select(*self.schema.fieldNames()).write.mode("overwrite").options(**ATOMIC_COMMIT).parquet(
            f"{self.root}/_snapshots/through={through_batch}"
        )

    def maybe_compact(self, spark: SparkSession, batch_id: int, every: int | None) -> None:
        """Compact after every ``every``-th batch (never when ``every`` is falsy)."""
        if every and batch_id % every == every - 1:
            self.compact(spark, batch_id)
