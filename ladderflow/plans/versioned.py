"""Versioned tables on plain files: each change writes a new complete version.

A version is a folder ``v=<n>.<run id>`` written whole; it counts once Spark's
commit marker (``_SUCCESS``) is in it, so a crash mid-write leaves the
previous version in force and a rerun overwrites the half-written folder.
The run id in the folder name makes merging the same run twice a no-op, and
since the version's commit is the only write that matters, a crash at any
point can neither lose a run nor apply it twice. Readers always take the
newest committed version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladderflow.session import committed, is_dir, write_once


def committed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, str]]:
    """(number, run id, folder) of the versions whose write finished, oldest first."""
    if not is_dir(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and "." in name:
            number, run_id = name[2:].split(".", 1)
            if committed(spark, f"{table_dir}/{name}"):
                versions.append((int(number), run_id, f"{table_dir}/{name}"))
    return sorted(versions)


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version, or None for a new table."""
    versions = committed_versions(spark, table_dir)
    return spark.read.parquet(versions[-1][2]) if versions else None


def merge_run(spark: SparkSession, table_dir: str, incoming: DataFrame,
              merge: Callable[[DataFrame, DataFrame], DataFrame], run_id: str) -> DataFrame:
    """Upsert one run's rows into the table and return the table as it now stands.

    ``merge(current, incoming)`` combines the stored rows with the run's rows.
    A run whose id is already in a committed version changes nothing.
    """
    if "." in run_id or "/" in run_id:
        raise ValueError(f"run id must not contain '.' or '/': {run_id!r}")
    versions = committed_versions(spark, table_dir)
    if any(v[1] == run_id for v in versions):
        return spark.read.parquet(versions[-1][2])
    current = spark.read.parquet(versions[-1][2]) if versions else None
    combined = incoming if current is None else merge(current, incoming)
    target = f"{table_dir}/v={(versions[-1][0] + 1) if versions else 1}.{run_id}"
    write_once(combined, target)
    return spark.read.parquet(target)
