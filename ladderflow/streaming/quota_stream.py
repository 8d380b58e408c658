"""Quota windows on a stream, with each worker's count carried across micro-batches.

Each micro-batch numbers its valid requests per worker by request_id (with
the same bucketed numbering as the batch job), then adds the count each
worker had reached before the batch. Those counts are the job's state: one
row per worker, so bounded by the pool size. They are written as a new state
version per batch under the checkpoint folder, next to the batch's output.
A replayed batch reads the state version before it and rewrites the same
output and state, so restarts neither skip nor repeat numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators.audit import validate_messages
from ladderflow.operators.dispatch import QUOTA_CALLS, worker_of
from ladderflow.operators.lookup import checked_broadcast
from ladderflow.operators.ordering import ordinals
from ladderflow.plans.batch_jobs import read_pool_in_force
from ladderflow.session import committed, is_dir, write_once
from ladderflow.streaming.enrich_stream import drop_landing_copies

STATE_SCHEMA = "worker_id BIGINT, served BIGINT"


def _state_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The newest committed worker-count version older than ``batch_id`` (empty when none)."""
    best = None
    if is_dir(spark, state_dir):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(state_dir)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch_id="):
                n = int(name.split("=", 1)[1])
                if n < batch_id and (best is None or n > best) and committed(spark, f"{state_dir}/{name}"):
                    best = n
    if best is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/batch_id={best}")


def number_batch(batch: DataFrame, pool_size: int, served: DataFrame, limit: int = QUOTA_CALLS) -> DataFrame:
    """Quota windows of one micro-batch given each worker's count before it."""
    valid = (validate_messages(batch, ("request_id", "produced_at", "value")).where(F.col("valid"))
             .select("request_id", "produced_at", F.col("id").alias("player_id")))
    assigned = valid.withColumn("worker_id", worker_of(F.col("player_id"), F.lit(pool_size)))
    numbered = ordinals(assigned, ["worker_id"], ["request_id"], "_number")
    return (numbered.join(checked_broadcast(served), "worker_id", "left")
            .withColumn("_number", F.col("_number") + F.coalesce("served", F.lit(0)))
            .select("request_id", "produced_at", "player_id", "worker_id",
                    F.floor((F.col("_number") - 1) / limit).cast("bigint").alias("quota_window"),
                    "_number"))


def start_quota_stream(spark: SparkSession, messages: DataFrame, pool: DataFrame | str, out_dir: str,
                       checkpoint: str, available_now: bool = True):
    """Start labelling a stream of request messages with per-worker quota windows.

    ``pool`` is either a fixed pool DataFrame or the folder where pool versions
    are published; with a folder, every micro-batch reads the pool then in
    force, so a refresh applies from the next micro-batch on.
    """
    state_dir = f"{checkpoint}/worker_counts"
    messages = messages.select("request_id", "produced_at", "value")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/windows/batch_id={batch_id}"
        state_target = f"{state_dir}/batch_id={batch_id}"
        if committed(spark, target) and committed(spark, state_target):
            return
        current = read_pool_in_force(spark, pool) if isinstance(pool, str) else pool
        n = current.count()
        if n == 0:
            raise ValueError("the endpoint pool is empty: no worker can take requests")
        served = _state_before(spark, state_dir, batch_id)
        new = drop_landing_copies(batch, ["request_id"], f"{out_dir}/windows", batch_id)
        labelled = number_batch(new, n, served)
        write_once(labelled.drop("_number"), target)
        stored = spark.read.parquet(target)
        reached = stored.groupBy("worker_id").agg(F.count(F.lit(1)).alias("added"))
        write_once(served.join(reached, "worker_id", "full")
                   .select("worker_id",
                           (F.coalesce("served", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("served")),
                   state_target)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_quota_stream(spark: SparkSession, messages: DataFrame, pool: DataFrame | str, out_dir: str,
                     checkpoint: str) -> DataFrame:
    """Run the quota stream over all available input and return every labelled request."""
    start_quota_stream(spark, messages, pool, out_dir, checkpoint).awaitTermination()
    return spark.read.parquet(f"{out_dir}/windows").select("request_id", "player_id", "worker_id", "quota_window")
