"""Requests per minute of producer time, counted on the request stream.

Landing copies are dropped with a watermarked de-duplication, and minutes are
counted with an event-time window aggregation whose watermark allows messages
up to six hours late. Each micro-batch writes the minutes it changed, under
its batch id; a minute's count in the newest batch that touched it is its
current count. A minute is final once its end lies six hours behind the
newest minute seen (no accepted message can still fall into it); each
micro-batch also publishes, once, the minutes that became final with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.session import committed, write_once

LATENESS = "6 hours"


def minute_counts(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming count of distinct requests per one-minute window of produced_at."""
    return (messages.select("request_id", "produced_at")
            .withWatermark("produced_at", lateness)
            .dropDuplicates(["request_id", "produced_at"])
            .groupBy(F.window("produced_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), F.col("requests").cast("bigint")))


LATENESS_SECONDS = 6 * 3600


def newly_final(updates: DataFrame, batch_id: int, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Minutes that became final with ``batch_id``, with their final counts.

    ``updates`` holds every batch's changed minutes (window_start, requests,
    batch_id). The newest minute seen bounds the newest event time from
    below, so the cut-off never declares a minute final too early.
    """
    def cutoff(upto):
        newest = updates.where(upto).agg(F.max("window_start")).scalar()
        return newest - F.expr(f"INTERVAL {lateness_seconds} SECONDS")

    end = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    now, before = cutoff(F.col("batch_id") <= batch_id), cutoff(F.col("batch_id") < batch_id)
    latest = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return (updates.where(F.col("batch_id") <= batch_id)
            .withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .where((end <= now) & (before.isNull() | (end > before)))
            .select("window_start", "requests"))


def start_minute_counts(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Start counting; every micro-batch writes its changed minutes once, under
    its batch id, and publishes the minutes that became final with it."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/updates/batch_id={batch_id}"
        write_once(batch, target)
        final = f"{out_dir}/final/batch_id={batch_id}"
        if not committed(spark, final):
            write_once(newly_final(spark.read.parquet(f"{out_dir}/updates"), batch_id), final)

    writer = (minute_counts(messages).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each minute's count from the newest micro-batch that changed it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    newest = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .select("window_start", "requests"))


def run_minute_counts(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    start_minute_counts(spark, messages, out_dir, checkpoint).awaitTermination()
    return current_counts(spark, out_dir)
