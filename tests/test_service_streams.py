"""The service stream with its endpoint pool, the not-found feed behind it, and bounded micro-batches."""

import datetime as dt
import json
import tempfile

import brute
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ladderflow.operators import enrich, pool
from ladderflow.schemas import SCRAPE_REQUESTS
from ladderflow.sources.tables import read_table, stream_table
from ladderflow.streaming import  pool_stream

COLUMNS = [*enrich.RESULT_COLUMNS, "listing_id", "worker_id"]


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return [read_table(spark, odd, t) for t in ("scrape_requests", "leaderboard_stats", "lookup_faults", "proxy_listings")]


@pytest.fixture(scope="module")
def topic(inputs):
    """The requests in three parts by request_id; the last one brings copies of early messages again."""
    req = inputs[0]
    low, high = req.agg(F.min("request_id"), F.max("request_id")).first()
    folder, cut = tempfile.mkdtemp(prefix="topic-"), low + (high - low) // 2
    for i, part in enumerate((req.where(F.col("request_id") < cut), req.where(F.col("request_id") >= cut), req.where(F.col("request_id") < low + 300))):
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def _stream(spark, topic, parts="*"):
    return spark.readStream.schema(SCRAPE_REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{topic}/part-{parts}")


def _expected_pools(inputs):
    """(listing_id, size) for each day of a request, from the plain rules for the pages fetched until its end."""
    pages = [tuple(r) for r in inputs[3].select("listing_id", "page_no", "http_status", "body", F.unix_seconds("fetched_at")).collect()]
    days = sorted({r[0] for r in inputs[0].select(pool_stream.utc_day("produced_at")).distinct().collect()})
    last, out = (max(days + [p[4] // 86400 for p in pages])), {}
    for day in range(days[0], last + 1):
        accepted = {i: a for i, a in brute.listings([p[:4] for p in pages if p[4] < (day + 1) * 86400]).items() if a["accepted"]}
        out[day] = (max(accepted), len(accepted[max(accepted)]["pool"])) if accepted else None
    return {day: next(out[d] for d in range(day, last + 1) if out[d]) for day in days}


def test_requests_use_the_pool_of_their_day_across_a_restart(spark, inputs, topic):
    req, stats, faults, listings = inputs
    run = tempfile.mkdtemp(prefix="run-")
    for parts in ("[0]", "*"):
        got = pool_stream.run_pool_stream(spark, _stream(spark, topic, parts), stats, faults, lambda: listings, f"{run}/out", f"{run}/ck", f"{run}/again")
    pools = _expected_pools(inputs)
    assert len(set(pools.values())) > 1
    days = dict(req.select("request_id", pool_stream.utc_day("produced_at")).distinct().collect())
    expected = {r.request_id: r for r in enrich.enrich_batch(req, stats, faults).collect()}
    rows = got.select(COLUMNS).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e, (listing, size) = expected[r.request_id], pools[days[r.request_id]]
        assert (r.outcome, r.reason, r.player_id, r.name, r.skills, r.activities) == (e.outcome, e.reason, e.player_id, e.name, e.skills, e.activities)
        assert (r.listing_id, r.worker_id) == ((None, None) if r.reason == "invalid" else (listing, r.player_id % size))
    for output, outcome in (("scraped", "scraped"), ("not_found", "not_found"), ("dead_letter", "failed")):
        assert spark.read.parquet(f"{run}/out/{output}").count() == sum(r.outcome == outcome for r in rows)


def test_requests_wait_for_the_first_pool(spark, inputs, topic):
    req, stats, faults, listings = inputs
    run = tempfile.mkdtemp(prefix="run-")
    landed = [listings.where("http_status <> 200")]

    def start():
        return pool_stream.run_pool_stream(spark, _stream(spark, topic, "[1]"), stats, faults, lambda: landed[-1], f"{run}/out", f"{run}/ck")

    with pytest.raises(StreamingQueryException, match="no endpoint listing has been accepted"):
        start()
    landed.append(listings)
    assert start().count() == spark.read.parquet(f"{topic}/part-1").select("request_id").distinct().count()


def test_a_backlog_arrives_in_several_micro_batches(spark):
    """Made-up messages in five files, read with room for about two."""
    root = tempfile.mkdtemp(prefix="landed-")
    rows = [(i, 0, i, dt.datetime(2026, 11, 2), bytes(1000)) for i in range(500)]
    spark.createDataFrame(rows, SCRAPE_REQUESTS).repartition(5).write.parquet(f"{root}/scrape_requests.parquet")
    seen = []
    stream = stream_table(spark, root, "scrape_requests", max_bytes_per_trigger=5000)
    stream.writeStream.foreachBatch(lambda batch, _: seen.append(sorted(r.request_id for r in batch.collect()))).option(
        "checkpointLocation", tempfile.mkdtemp(prefix="ck-")).trigger(availableNow=True).start().awaitTermination()
    assert len(seen) > 1 and sorted(sum(seen, [])) == list(range(500))
