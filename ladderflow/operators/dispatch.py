"""Spreading valid requests over the endpoint pool, with per-worker quota windows.

Worker ``i`` uses the endpoint at pool position ``i``; a request goes to worker
``player_id mod n`` (non-negative), so the same player always lands on the
same worker. Each worker may make 100 calls per 60-second interval, so its
requests, numbered by increasing request_id, fall into windows of 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.operators.audit import valid_requests
from ladderflow.operators.lookup import checked_broadcast
from ladderflow.operators.ordering import ordinals

QUOTA_CALLS = 100
QUOTA_SECONDS = 60
EMPTY_POOL = "the endpoint pool is empty: no worker can take requests"


def worker_of(player_id: Column, pool_size: Column) -> Column:
    """Worker for a player: ``player_id mod n`` taken non-negative; an empty pool is an error."""
    return (F.when(pool_size == 0, F.raise_error(F.lit(EMPTY_POOL)))
            .otherwise(F.pmod(player_id, pool_size))).cast("bigint")


def assign_workers(valid: DataFrame, pool: DataFrame) -> DataFrame:
    """Add ``worker_id`` to valid requests; the pool size is a one-row scalar subquery."""
    n = pool.agg(F.count(F.lit(1))).scalar()
    return valid.withColumn("worker_id", worker_of(F.col("id"), n))


def quota_windows(assigned: DataFrame, limit: int = QUOTA_CALLS) -> DataFrame:
    """Number each worker's requests by request_id and cut them into windows of ``limit``.

    Numbering is bucketed by request_id ranges, so a worker that serves a hot
    player is still numbered by many tasks.
    """
    numbered = ordinals(assigned, ["worker_id"], ["request_id"], "_number")
    return numbered.withColumn("quota_window", F.floor((F.col("_number") - 1) / limit).cast("bigint")).drop("_number")


def scrape_dispatch(requests: DataFrame, pool: DataFrame) -> DataFrame:
    """(request_id, player_id, worker_id, quota_window) of every distinct valid request."""
    assigned = assign_workers(valid_requests(requests).select("request_id", "id"), pool)
    return quota_windows(assigned).select("request_id", F.col("id").alias("player_id"), "worker_id", "quota_window")


def drain_estimate(dispatch: DataFrame, pool: DataFrame, limit: int = QUOTA_CALLS) -> DataFrame:
    """Per busy worker: its requests, the minutes needed at ``limit`` per minute, its endpoint."""
    per_worker = dispatch.groupBy("worker_id").agg(F.count(F.lit(1)).alias("requests"))
    endpoints = checked_broadcast(pool.select(F.col("idx").alias("worker_id"), F.col("url").alias("endpoint")))
    return (per_worker.join(endpoints, "worker_id", "left")
            .select("worker_id", F.col("requests").cast("bigint"),
                    F.ceil(F.col("requests") / limit).cast("bigint").alias("minutes"), "endpoint"))
