"""Streaming jobs: several micro-batches, restarts from the checkpoint, replays.

The landed table is cut into parts by request_id (landing order), each part
its own folder, and the stream reads one part per micro-batch.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from ladderflow.operators import dispatch, enrich, pool
from ladderflow.schemas import SCRAPE_REQUESTS
from ladderflow.sources.tables import read_table
from ladderflow.streaming import minute_counts, quota_stream


def _land(spark, root, parts, extra_copies=False):
    req = read_table(spark, root, "scrape_requests")
    bounds = req.agg(F.min("request_id"), F.max("request_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    topic = tempfile.mkdtemp(prefix="topic-")
    for k in range(parts):
        part = req.where((F.col("request_id") >= lo + k * step) & (F.col("request_id") < lo + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{topic}/part-{k:03d}")
    if extra_copies:
        # Landing copies of early messages that arrive again in a later batch.
        req.where(F.col("request_id") < lo + 40).coalesce(1).write.parquet(f"{topic}/part-{parts:03d}")
    return topic


def _stream(spark, topic, files_per_trigger=1):
    return (spark.readStream.schema(SCRAPE_REQUESTS).option("maxFilesPerTrigger", str(files_per_trigger))
            .parquet(f"{topic}/*"))


def _rows(df, cols):
    return sorted(tuple(dict(v) if isinstance(v, dict) else v for v in (r[c] for c in cols)) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return [read_table(spark, sf001, t) for t in ("scrape_requests", "leaderboard_stats", "lookup_faults")]


def test_quota_stream_carries_counts_across_batches_and_restarts(spark, sf001, inputs):
    req = inputs[0]
    current = pool.endpoint_pool_load(read_table(spark, sf001, "proxy_listings")).cache()
    topic = _land(spark, sf001, 5)
    run = tempfile.mkdtemp(prefix="run-")
    first = (spark.readStream.schema(SCRAPE_REQUESTS).option("maxFilesPerTrigger", "1")
             .parquet(f"{topic}/part-00[01]"))
    quota_stream.run_quota_stream(spark, first, current, f"{run}/out", f"{run}/ck")
    got = quota_stream.run_quota_stream(spark, _stream(spark, topic), current, f"{run}/out", f"{run}/ck")
    cols = ["request_id", "player_id", "worker_id", "quota_window"]
    assert _rows(got, cols) == _rows(dispatch.scrape_dispatch(req, current), cols)


def test_requests_per_minute_equals_whole_table_count(spark, sf001, inputs):
    req = inputs[0]
    topic = _land(spark, sf001, 3, extra_copies=True)
    run = tempfile.mkdtemp(prefix="run-")
    got = minute_counts.run_minute_counts(spark, _stream(spark, topic), f"{run}/out", f"{run}/ck")
    exp = (req.dropDuplicates(["request_id"])
           .groupBy(F.window("produced_at", "1 minute").start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("requests")))
    assert _rows(got, ["window_start", "requests"]) == _rows(exp, ["window_start", "requests"])
    final = spark.read.parquet(f"{run}/out/final")
    assert final.count() == final.select("window_start").distinct().count() > 0
    expected = {r.window_start: r.requests for r in exp.collect()}
    assert all(expected[r.window_start] == r.requests for r in final.collect())
    newest = max(expected)
    assert final.agg(F.max("window_start")).first()[0] <= newest


def test_quota_stream_applies_a_pool_refresh_from_the_next_batch(spark, sf001):
    from ladderflow.plans import batch_jobs

    listings = read_table(spark, sf001, "proxy_listings")
    run = tempfile.mkdtemp(prefix="run-")
    accepted = sorted(r.listing_id for r in pool.listing_audit(listings).where("accepted").collect())
    older = listings.where(F.col("listing_id") <= accepted[0])
    n_old = batch_jobs.publish_pools(spark, older, f"{run}/pool").count()
    topic = _land(spark, sf001, 3)
    first = (spark.readStream.schema(SCRAPE_REQUESTS).option("maxFilesPerTrigger", "1")
             .parquet(f"{topic}/part-000"))
    quota_stream.run_quota_stream(spark, first, f"{run}/pool", f"{run}/out", f"{run}/ck")
    n_new = batch_jobs.publish_pools(spark, listings, f"{run}/pool").count()
    got = quota_stream.run_quota_stream(spark, _stream(spark, topic), f"{run}/pool", f"{run}/out", f"{run}/ck")
    batches = spark.read.parquet(f"{run}/out/windows")
    first_batch = batches.where("batch_id = 0")
    later = batches.where("batch_id > 0")
    assert first_batch.where(F.col("worker_id") != F.pmod("player_id", F.lit(n_old))).count() == 0
    assert later.count() > 0
    assert later.where(F.col("worker_id") != F.pmod("player_id", F.lit(n_new))).count() == 0
    assert got.count() == got.select("request_id").distinct().count()
