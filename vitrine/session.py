"""Where jobs keep checkpoints and intermediate tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint`` and streaming
jobs keep their progress logs; both must live on storage every executor can
reach.  The cluster names that folder in ``spark.checkpoint.dir``; jobs read
it from the session.  Only a local-mode session without the setting gets a
fresh private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession

#: Spark setting: delete a query's shuffle files as soon as it ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders of the frames that the current step of this thread has materialised.
_step = threading.local()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set on local runs if unset).

    On a Spark Connect session, which has no SparkContext, the configured
    ``spark.checkpoint.dir`` is used as it is.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can reach"
            ) from None
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can reach"
            )
        named = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's outputs, stable for the same inputs.

    Re-running a job on the same inputs finds its earlier outputs (so
    "append only new keys" and "replace the table" behave as on a real
    warehouse), while different inputs never share state.  Spark places the
    checkpoint folder of each application in its own subfolder, so this
    state lasts for one application; jobs that must survive restarts take
    explicit folders instead.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/vitrine/{job}/{digest}"


def checkpoint(df, *metrics):
    """See ``materialize``; returns only the materialised frame."""
    return materialize(df, *metrics)[0]


def materialize(df, *metrics):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are written once as Parquet and read back, so they survive the
    loss of the executors that computed them (unlike a local checkpoint),
    the plan is computed a single time, and later joins see the real size
    of the data when choosing their strategy.  The shuffle files behind them
    are deleted at once, so disk use follows the largest step of a job and
    not the sum of all.

    ``metrics`` (aggregate columns) are computed while writing, through
    ``DataFrame.observe``, and returned as a dict beside the new frame.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/vitrine/materialized/{uuid.uuid4().hex}"
    if (paths := getattr(_step, "paths", None)) is not None:
        paths.append(path)
    observation = Observation() if metrics else None
    written = df.observe(observation, *metrics) if metrics else df
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        written.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    found = observation.get if observation is not None else {}
    return spark.read.schema(df.schema).parquet(path), found


def settled(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialise what ``step`` returns, then delete the frames materialised on the way to it.

    A chain of steps so keeps only its results.  Frames that ``step`` makes
    in threads of its own stay.  Steps may be nested: what an inner one
    returns belongs to the outer one.
    """
    outer, _step.paths = getattr(_step, "paths", None), []
    try:
        made = step()
        inner, _step.paths = _step.paths, outer
        result = checkpoint(made)
        for path in inner:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    finally:
        _step.paths = outer
    return result
