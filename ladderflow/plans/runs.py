"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, runs one job over the whole tables and returns its result DataFrame.

Jobs that write outputs (quarantine, dead letters, topics, versioned tables,
stream checkpoints) write them under a fresh folder below the session's
``spark.checkpoint.dir``, so reruns never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators import dispatch, enrich, pool, refresh, remote, reports, snapshot
from ladderflow.operators.ban_scores import ban_scores as score_undecided
from ladderflow.plans import batch_jobs
from ladderflow.session import new_run_dir, write_once
from ladderflow.sources.tables import read_table, stream_table
from ladderflow.sources.topics import from_kafka_records, keep_records
from ladderflow.streaming import enrich_stream, minute_counts, not_found_stream, pool_stream, quota_stream


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _enrich_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return _tables(spark, root, "scrape_requests", "leaderboard_stats", "lookup_faults")


# Statistics table -----------------------------------------------------------

def stats_maps(spark: SparkSession, root: str) -> DataFrame:
    """Sparse skill and activity maps per name, written as a name-keyed table."""
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return batch_jobs.write_stats_maps(spark, stats, new_run_dir(spark, "stats_maps"))


def snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return snapshot.snapshot_quality(stats)


def skill_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return snapshot.skill_leaderboard(stats)


def activity_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return snapshot.activity_leaderboard(stats)


def player_skill_totals(spark: SparkSession, root: str) -> DataFrame:
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return snapshot.player_skill_totals(stats)


def approx_xp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    (stats,) = _tables(spark, root, "leaderboard_stats")
    return snapshot.approx_xp_quantiles(stats)


def stats_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The statistics table after the recorded answers; what lookups can use of it is written beside it."""
    stats, answers = _tables(spark, root, "leaderboard_stats", "lookup_answers")
    run = new_run_dir(spark, "stats_refresh")
    batch_jobs.merge_entries_run(spark, refresh.stored_entries(stats), f"{run}/entries", "stored")
    merged = batch_jobs.merge_entries_run(spark, refresh.answered_entries(answers), f"{run}/entries", "answers")
    write_once(refresh.statistics_table(merged), f"{run}/leaderboard_stats")
    return merged.select("name", "found", "skills", "activities", "captured_at")


def player_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gains per player and stat since the statistics were stored."""
    return refresh.player_gains(*_tables(spark, root, "leaderboard_stats", "lookup_answers"))


# Request topic ----------------------------------------------------------------

def topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validation of every distinct message; invalid ones go to a quarantine table."""
    (req,) = _tables(spark, root, "scrape_requests")
    return batch_jobs.run_topic_audit(spark, req, new_run_dir(spark, "topic_audit"))


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    return batch_jobs.run_request_dedup(spark, req, new_run_dir(spark, "request_dedup"))


def player_request_counts(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    return reports.player_request_counts(req)


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    return reports.late_message_report(req)


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    return reports.approx_distinct_players(req)


def player_registry(spark: SparkSession, root: str) -> DataFrame:
    """Latest validated record per player, upserted into a player-keyed table."""
    (req,) = _tables(spark, root, "scrape_requests")
    return batch_jobs.merge_registry_run(spark, req, new_run_dir(spark, "player_registry"), "full")


def player_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's names, ban flags and labels as dated versions, merged into a stored history."""
    (req,) = _tables(spark, root, "scrape_requests")
    return batch_jobs.merge_history_run(spark, req, new_run_dir(spark, "player_history"), "full")


# Enrichment -------------------------------------------------------------------

def enrich_batch(spark: SparkSession, root: str) -> DataFrame:
    """Route every landed request once; outputs are derived from the stored outcomes."""
    req, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "enrich_batch")
    return batch_jobs.run_enrich_batch(spark, req, stats, faults, run, topic_dir=f"{run}/request_topic")


def scraped_entries(spark: SparkSession, root: str) -> DataFrame:
    """Flagship read: positive skill and activity entries of every scraped request."""
    req, stats, faults = _enrich_inputs(spark, root)
    return enrich.scraped_entries(enrich.enrich_first_attempt(req, stats, faults))


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    req, stats, faults = _enrich_inputs(spark, root)
    return enrich.outcome_counts(enrich.enrich_first_attempt(req, stats, faults))


def name_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    req, stats, faults = _enrich_inputs(spark, root)
    return reports.name_mismatch_report(enrich.enrich_first_attempt(req, stats, faults), stats, req)


def not_found_feed(spark: SparkSession, root: str) -> DataFrame:
    """Unknown players, once each, published as JSON for the follow-up service."""
    req, stats, faults = _enrich_inputs(spark, root)
    routed = enrich.enrich_first_attempt(req, stats, faults)
    return batch_jobs.publish_not_found(spark, routed, new_run_dir(spark, "not_found_feed"))


def latest_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current statistics per player, upserted into a player-keyed table."""
    req, stats, faults = _enrich_inputs(spark, root)
    routed = enrich.enrich_first_attempt(req, stats, faults)
    return batch_jobs.merge_latest_stats_run(spark, routed, new_run_dir(spark, "latest_player_stats"), "full")


def ban_stat_profile(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of banned and other players compared, stat by stat."""
    req, stats, faults = _enrich_inputs(spark, root)
    return reports.ban_stat_profile(enrich.enrich_first_attempt(req, stats, faults))


def ban_scores(spark: SparkSession, root: str) -> DataFrame:
    """Undecided players with the chance that they belong among the banned."""
    req, stats, faults = _enrich_inputs(spark, root)
    return score_undecided(enrich.enrich_first_attempt(req, stats, faults))


def rescrape_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next full round of requests, published to the topic: every known player once, the longest unseen first."""
    req, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "rescrape_plan")
    plan = batch_jobs.publish_rescrape(spark, enrich.enrich_first_attempt(req, stats, faults),
                                       _current_pool(spark, root, "rescrape_pool"), req, run, f"{run}/request_topic")
    return plan.select("id", "name", "last_scraped", "worker_id", "minute")


def dead_letter_redrive(spark: SparkSession, root: str) -> DataFrame:
    """Players whose every request failed in the end, each published as a fresh request."""
    req, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "dead_letter_redrive")
    return batch_jobs.redrive_lost_players(spark, enrich.final_outcomes(req, stats, faults), req, run, f"{run}/request_topic")


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """How requests end after the retry cycle, by final attempt, outcome and reason."""
    req, stats, faults = _enrich_inputs(spark, root)
    final = enrich.final_outcomes(req, stats, faults)
    return final.groupBy("attempt", "outcome", "reason").agg(F.count(F.lit(1)).alias("n"))


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The service as a stream over the request topic, run until the input is drained."""
    _, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "stream_enrich")
    messages = stream_table(spark, root, "scrape_requests")
    return enrich_stream.run_stream_enrich(spark, messages, stats, faults, f"{run}/out", f"{run}/checkpoint",
                                           topic_dir=f"{run}/request_topic")


def stream_retry(spark: SparkSession, root: str) -> DataFrame:
    """The retry cycle through the topic, rerun until no requeued request remains."""
    _, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "stream_retry")
    landed = stream_table(spark, root, "scrape_requests")
    return enrich_stream.run_retry_cycle(spark, landed, stats, faults, f"{run}/out", f"{run}/checkpoint",
                                         f"{run}/requeued")


def pool_aware_stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The service stream, with each request's worker in the endpoint pool of its day."""
    _, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "pool_aware_stream_enrich")
    return pool_stream.run_pool_stream(spark, stream_table(spark, root, "scrape_requests"), stats, faults,
                                       lambda: read_table(spark, root, "proxy_listings"), f"{run}/out", f"{run}/checkpoint",
                                       topic_dir=f"{run}/request_topic")


def stream_not_found_feed(spark: SparkSession, root: str) -> DataFrame:
    """Unknown players, published once each by a stream that follows the service stream's outcomes."""
    _, stats, faults = _enrich_inputs(spark, root)
    run = new_run_dir(spark, "stream_not_found_feed")
    enrich_stream.run_stream_enrich(spark, stream_table(spark, root, "scrape_requests"), stats, faults,
                                    f"{run}/service", f"{run}/service_checkpoint")
    not_found_stream.start_not_found_feed(spark, f"{run}/service/outcomes", f"{run}/feed", f"{run}/feed_checkpoint").awaitTermination()
    return not_found_stream.published_players(spark, f"{run}/feed")


def request_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """The whole request topic, requeued attempts included, as broker records, and what reading them back gives."""
    requests, faults = _tables(spark, root, "scrape_requests", "lookup_faults")
    records = keep_records(enrich.all_attempts(requests, faults), new_run_dir(spark, "request_topic_publish"))
    return from_kafka_records(records, "topic", "headers").select("request_id", "attempt", "topic", "value", "headers")


def requests_per_minute(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "requests_per_minute")
    messages = stream_table(spark, root, "scrape_requests")
    return minute_counts.run_minute_counts(spark, messages, f"{run}/out", f"{run}/checkpoint")


# Names and endpoints -------------------------------------------------------------

def seed_players(spark: SparkSession, root: str) -> DataFrame:
    """Player records for every roster name, published to a request topic."""
    (roster,) = _tables(spark, root, "name_roster")
    run = new_run_dir(spark, "seed_players")
    return batch_jobs.run_seed(spark, roster, f"{run}/request_topic")


def endpoint_pool_load(spark: SparkSession, root: str) -> DataFrame:
    """The pool in force; every accepted listing is published as a pool version."""
    (listings,) = _tables(spark, root, "proxy_listings")
    return batch_jobs.publish_pools(spark, listings, new_run_dir(spark, "endpoint_pool"))


def pool_refresh(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _tables(spark, root, "proxy_listings")
    batch_jobs.publish_pools(spark, listings, new_run_dir(spark, "pool_refresh"))
    return pool.pool_refresh(listings)


def _current_pool(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish the pool versions of the landed listings and read back the pool in force."""
    (listings,) = _tables(spark, root, "proxy_listings")
    return batch_jobs.publish_pools(spark, listings, new_run_dir(spark, name))


def listing_audit(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _tables(spark, root, "proxy_listings")
    return batch_jobs.run_listing_audit(spark, listings, new_run_dir(spark, "listing_audit"))


def pool_changes(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _tables(spark, root, "proxy_listings")
    return pool.pool_changes(listings)


def endpoint_by_index(spark: SparkSession, root: str) -> DataFrame:
    current = _current_pool(spark, root, "endpoint_by_index")
    return pool.endpoint_by_index(pool.probe_positions(current), current)


def scrape_dispatch(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    return dispatch.scrape_dispatch(req, _current_pool(spark, root, "scrape_dispatch"))


def remote_enrich_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How every request ends against the recorded source, asked again after redirects."""
    requests, answers = _tables(spark, root, "scrape_requests", "lookup_answers")
    run = new_run_dir(spark, "remote_enrich_outcomes")
    ended = remote.remote_outcomes(requests, _current_pool(spark, root, "remote_outcomes_pool"),
                                   remote.recorded_source(answers), f"{run}/answers")
    return ended.select("request_id", "attempt", "worker_id", "outcome", "reason", "player_id", "name", "skills", "activities")


def drain_estimate(spark: SparkSession, root: str) -> DataFrame:
    (req,) = _tables(spark, root, "scrape_requests")
    current = _current_pool(spark, root, "drain_estimate")
    return dispatch.drain_estimate(dispatch.scrape_dispatch(req, current), current)


def stream_rate_quota(spark: SparkSession, root: str) -> DataFrame:
    """Quota windows on the request stream, counts carried in checkpointed state."""
    (listings,) = _tables(spark, root, "proxy_listings")
    run = new_run_dir(spark, "stream_rate_quota")
    batch_jobs.publish_pools(spark, listings, f"{run}/pool")
    messages = stream_table(spark, root, "scrape_requests")
    return quota_stream.run_quota_stream(spark, messages, f"{run}/pool", f"{run}/out", f"{run}/checkpoint")

