"""Session helpers: shared work folders, scoped settings and path checks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, staging and written tables.

    The folder comes from ``spark.checkpoint.dir``. On a cluster this must be
    a shared location (HDFS, object store); it is never invented there. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder so "
                "checkpoints and staged tables survive executor loss")
        root = tempfile.mkdtemp(prefix="ladderflow-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the work root and read it back.

    A lineage cut for intermediate results that several later steps read: the
    plan runs exactly once (``DataFrame.checkpoint`` without caching would run
    it twice), and the files live in the shared work folder, so a lost
    executor does not lose them. What the plan shuffled is deleted as soon as
    the table is written: a job of many such steps needs room for one at a time.
    """
    path = new_run_dir(df.sparkSession, name)
    return _stored(df, path)


@contextmanager
def stored_meanwhile(df, name: str) -> Iterator:
    """Like :func:`materialize`, but the table is there only inside the ``with`` block.

    For wide tables that a few steps read: what is built from them must be
    stored before the block ends. The folder removed is the one made here.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    try:
        yield _stored(df, path)
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _stored(df, path: str):
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.parquet(path)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def configure_json_session(spark: SparkSession) -> None:
    """Session settings the JSON validation jobs rely on.

    - ``spark.sql.variant.allowDuplicateKeys``: a repeated object key keeps its
      last value instead of making the whole payload unparseable. The parser
      reads it whenever the optimizer rebuilds the expression, so it must stay
      set until the job's actions have run.
    - ``spark.sql.constraintPropagation.enabled`` off: payload validation is a
      wide stack of aliased expressions; with filters and joins above it,
      constraint inference grows exponentially and can exhaust the driver's
      memory while planning. The rule only derives extra filters, so results
      do not change.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(df, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path`` unless a finished write is already there.

    Each such folder belongs to one job output (a run's table, a micro-batch's
    folder, a table version). A committed folder is kept as it is, so a replay
    publishes nothing new; a folder without a commit marker can only be the
    leftover of this job's own interrupted attempt, and is replaced.
    """
    if committed(df.sparkSession, path):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
