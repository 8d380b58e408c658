"""Planning the next full round of requests: who is asked for when, and by which worker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.operators.dispatch import EMPTY_POOL, QUOTA_CALLS
from ladderflow.operators.ordering import ordinals
from ladderflow.schemas import PLAYER_FIELDS

NEVER = -(2**63)
BUCKET_BITS = 26


def known_players(routed: DataFrame) -> DataFrame:
    """Every player with a valid request: the record of its latest one, and when its latest scraped one was produced."""
    record = F.max_by(F.struct(*(f for f in PLAYER_FIELDS if f != "id")), F.struct("produced_at", "request_id"))
    return (routed.where(~F.col("reason").eqNullSafe("invalid")).groupBy("id")
            .agg(record.alias("_record"), F.max(F.when(F.col("outcome") == "scraped", F.col("produced_at"))).alias("last_scraped"))
            .select("id", "_record.*", "last_scraped"))


def rescrape_plan(routed: DataFrame, pool: DataFrame, limit: int = QUOTA_CALLS) -> DataFrame:
    """Known players with their worker, ``place`` in its queue (from 1) and minute, at ``limit`` requests a minute.

    A worker starts with players never scraped and goes on with those scraped longest ago;
    ties go to the lower id. An empty pool is an error.
    """
    workers = pool.count()
    if not workers:
        raise ValueError(EMPTY_POOL)
    waiting = known_players(routed).withColumn("worker_id", F.pmod("id", F.lit(workers)).cast("bigint")).withColumn(
        "_since", F.coalesce(F.unix_micros("last_scraped"), F.lit(NEVER)))
    # Players never scraped are told apart by id alone, so they are spread over buckets of ids.
    bucket = F.struct(F.shiftright("_since", BUCKET_BITS), F.when(F.col("last_scraped").isNull(), F.shiftright("id", 16)).otherwise(0))
    placed = ordinals(waiting, ["worker_id"], ["_since", "id"], "place", bucket=bucket)
    return placed.withColumn("minute", F.floor((F.col("place") - 1) / limit).cast("bigint")).drop("_since")
