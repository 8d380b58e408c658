"""Readers for the landed Parquet tables, batch and streaming, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderflow.schemas import TABLES
from ladderflow.session import is_dir, path_exists

BYTES_PER_TRIGGER = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Read a landed table as a stream, in micro-batches of whole files up to ``max_bytes_per_trigger``.

    The bound keeps a backlog from arriving as one micro-batch. A table is either a folder
    of Parquet files or a single file beside other tables; in the second case the folder is
    watched with a file-name filter, so only that table's files feed the stream.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(root, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
