"""Batch jobs that write: seeding a topic, versioned merges, stored outputs."""

import tempfile

from pyspark.sql import functions as F

from ladderflow.operators import enrich, merge
from ladderflow.operators.audit import validate_messages
from ladderflow.plans import batch_jobs
from ladderflow.sources.tables import read_table


def test_latest_stats_merge_is_order_free_and_idempotent(spark, sf001):
    req, stats, faults = (read_table(spark, sf001, t) for t in ("scrape_requests", "leaderboard_stats", "lookup_faults"))
    routed = enrich.enrich_first_attempt(req, stats, faults)
    whole = {r.player_id: tuple(r) for r in merge.latest_player_stats(merge.latest_stats_rows(routed)).collect()}
    table = tempfile.mkdtemp(prefix="table-")
    slices = [routed.where(F.col("request_id") % 2 == k) for k in (1, 0)]
    batch_jobs.merge_latest_stats_run(spark, slices[0], table, "odd-ids")
    batch_jobs.merge_latest_stats_run(spark, slices[1], table, "even-ids")
    again = batch_jobs.merge_latest_stats_run(spark, slices[1], table, "even-ids")
    got = {r.player_id: tuple(r) for r in again.collect()}
    assert got == whole
