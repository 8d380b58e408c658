"""The enrichment stream with its endpoint pool: every request is given a worker of the pool in force on its day.

Before each micro-batch the stream looks at the landed listings. A request made on some
UTC day uses the pool that the listings fetched until the end of that day give, so a
result depends on the tables only: not on how the stream was cut into micro-batches, nor
on when it was stopped and started again. A rejected or incomplete listing changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.operators import enrich, pool
from ladderflow.session import materialize
from ladderflow.streaming.enrich_stream import published_outcomes, start_enrich_stream

NO_POOL = "no endpoint listing has been accepted yet: requests wait for the first pool"
LOOK_EVERY_SECONDS = 10


def utc_day(at: str) -> Column:
    """Days from 1970 on, whatever the session's time zone."""
    return F.floor(F.unix_seconds(at) / 86400)


def pools_by_day(listings: DataFrame) -> DataFrame:
    """The pool in force from each day on which listing pages were fetched: (from_day, listing_id, pool_size).

    Each listing is judged by the pages it had at the end of each day on which it got some. Both
    later columns are null from a day on when no listing is accepted. One row per day, so a small table.
    """
    landed = listings.withColumn("day", utc_day("fetched_at"))
    days = landed.select(F.col("listing_id").alias("of"), F.col("day").alias("from_day")).distinct()
    seen = landed.join(days, (F.col("listing_id") == F.col("of")) & (F.col("day") <= F.col("from_day"))).withColumn(
        "listing_id", F.struct("from_day", F.col("listing_id").alias("id"))).select(listings.columns)
    audit = materialize(pool.listing_audit(seen).select("listing_id", "accepted"), "listing_verdicts")
    sizes = pool.pool_versions(seen, audit).groupBy("listing_id").agg(F.count("*").alias("pool_size"))
    later = Window.partitionBy("listing_id.id").orderBy("listing_id.from_day")
    verdicts = materialize(audit.join(sizes, "listing_id", "left").select(
        F.col("listing_id.id").alias("listing_id"), F.col("listing_id.from_day").alias("since"),
        F.lead("listing_id.from_day").over(later).alias("until"), "accepted", F.coalesce("pool_size", F.lit(0)).alias("pool_size")), "listing_verdicts")
    valid = (F.col("since") <= F.col("from_day")) & (F.col("until").isNull() | (F.col("until") > F.col("from_day")))
    newest = F.max_by(F.struct("listing_id", "pool_size"), "listing_id")
    return (verdicts.select(F.col("since").alias("from_day")).distinct().join(verdicts.where("accepted"), valid, "left")
            .groupBy("from_day").agg(newest.alias("p")).select("from_day", "p.listing_id", "p.pool_size"))


def pools_of(days: DataFrame, pools: DataFrame) -> DataFrame:
    """For each ``day`` its pool, or the first one after it if there is none: (day, listing_id, pool_size)."""
    pair, known = F.struct("listing_id", "pool_size"), F.col("listing_id").isNotNull()
    past = F.col("from_day") <= F.col("day")
    chosen = days.join(pools, past | known, "left").groupBy("day").agg(
        F.max_by(pair, F.when(past, F.col("from_day"))).alias("now"),
        F.min_by(pair, F.when(~past & known, F.col("from_day"))).alias("next"))
    now = F.when(F.col("now.listing_id").isNotNull(), F.col("now")).otherwise(F.col("next"))
    return chosen.select("day", now.alias("p")).select("day", "p.listing_id", "p.pool_size")


class PoolWatch:
    """Gives outcomes their pool and worker, with the listings as they are when it is asked."""

    def __init__(self, read_listings: Callable[[], DataFrame], patience: float, sleep: Callable[[float], None] = time.sleep) -> None:
        self.read_listings, self.patience, self.sleep = read_listings, patience, sleep
        self.seen, self.pools = None, None

    def look(self) -> DataFrame:
        """The pools by day, worked out again only if more pages have landed; waits while there is none at all."""
        waited = 0
        while True:
            listings = self.read_listings()
            landed = listings.agg(F.count("*"), F.max("fetched_at")).first()
            if landed != self.seen:
                self.pools, self.seen = materialize(pools_by_day(listings), "pools_by_day"), landed
            if not self.pools.where("pool_size > 0").isEmpty():
                return self.pools
            if waited >= self.patience:
                raise RuntimeError(NO_POOL)
            self.sleep(LOOK_EVERY_SECONDS)
            waited += LOOK_EVERY_SECONDS

    def add_worker(self, routed: DataFrame) -> DataFrame:
        """Add listing_id and worker_id to outcomes; both are null for an invalid message."""
        routed = materialize(routed.withColumn("day", utc_day("produced_at")), "routed")
        # One row per day of a micro-batch: small enough to send to every task.
        pools = F.broadcast(pools_of(routed.select("day").distinct(), self.look()))
        valid = F.col("player_id").isNotNull()
        return routed.join(pools, "day", "left").withColumns({
            "listing_id": F.when(valid, F.col("listing_id")),
            "worker_id": F.when(valid, F.pmod("player_id", "pool_size")).cast("bigint")}).drop("day", "pool_size")


def run_pool_stream(spark: SparkSession, messages: DataFrame, stats: DataFrame, faults: DataFrame,
                    read_listings: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                    topic_dir: str | None = None, patience: float = 0) -> DataFrame:
    """Route all available messages and return their outcomes, each with its listing and worker.

    ``read_listings`` gives the landed listings afresh. Without any accepted listing the stream
    waits up to ``patience`` seconds and then fails; its messages stay unread, so a later start takes them.
    """
    watch = PoolWatch(read_listings, patience)
    start_enrich_stream(spark, messages, stats, faults, out_dir, checkpoint, topic_dir, complete=watch.add_worker).awaitTermination()
    return published_outcomes(spark, out_dir).select(*enrich.RESULT_COLUMNS, "listing_id", "worker_id")
