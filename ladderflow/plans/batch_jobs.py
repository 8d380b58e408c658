"""Batch jobs over the landed tables. Each stores its result once and derives its
outputs from the stored copy, so every output agrees with every other and a
rerun rewrites the same folders instead of adding to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.json_codec import to_json_bytes, to_json_text
from ladderflow.operators import audit, enrich, history, merge, pool, refresh, rescrape, seed, snapshot
from ladderflow.operators.ordering import ordinals
from ladderflow.plans.versioned import committed_versions, merge_run
from ladderflow.session import committed, is_dir, write_once
from ladderflow.schemas import PLAYER_FIELDS
from ladderflow.sources.topics import append_messages, last_request_id, new_messages


def _player_struct() -> F.Column:
    return F.struct(*[F.col("player_id").alias("id") if f == "id" else F.col(f) for f in PLAYER_FIELDS])


def scraped_records(stored: DataFrame) -> DataFrame:
    """Scraped outcomes as output records: the player and its two sparse maps."""
    record = F.struct(_player_struct().alias("player_data"),
                      F.struct("skills", "activities").alias("hiscore_data"))
    return stored.where(F.col("outcome") == "scraped").select("request_id", to_json_text(record).alias("json"))


def not_found_records(stored: DataFrame) -> DataFrame:
    """Not-found outcomes as output records: the validated player, unchanged."""
    return stored.where(F.col("outcome") == "not_found").select("request_id", to_json_text(_player_struct()).alias("json"))


def dead_letters(stored: DataFrame) -> DataFrame:
    """Failed outcomes with their raw payload and reason."""
    return stored.where(F.col("outcome") == "failed").select("request_id", "attempt", "value", "reason")


def retry_messages(stored: DataFrame) -> DataFrame:
    """Retry outcomes as the next attempt's topic messages: same payload and request_id."""
    return (stored.where(F.col("outcome") == "retry")
            .select("request_id", "topic_partition", "topic_offset", "produced_at", "value",
                    (F.col("attempt") + 1).alias("attempt")))


def write_outputs(stored: DataFrame, out_dir: str, topic_dir: str | None, writer_id: str) -> None:
    """Write every routed output of one stored outcome set."""
    write_once(scraped_records(stored), f"{out_dir}/scraped")
    write_once(not_found_records(stored), f"{out_dir}/not_found")
    write_once(dead_letters(stored), f"{out_dir}/dead_letter")
    if topic_dir is not None:
        append_messages(retry_messages(stored), topic_dir, writer_id)


def run_enrich_batch(spark: SparkSession, requests: DataFrame, stats: DataFrame, faults: DataFrame,
                     out_dir: str, topic_dir: str | None = None, run_id: str = "batch") -> DataFrame:
    """Decode, validate, look up and route every landed request (first attempt).

    Outcomes are written once to ``out_dir/outcomes``; scraped, not-found and
    dead-letter outputs are derived from that copy, and retry rows go to the
    request topic as attempt 2. Returns the stored outcomes in result shape.
    """
    routed = enrich.enrich_first_attempt(requests, stats, faults)
    write_once(routed, f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    write_outputs(stored, out_dir, topic_dir, f"retry-{run_id}")
    return stored.select(*enrich.RESULT_COLUMNS)


def run_topic_audit(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Validate every distinct message; quarantine the invalid ones with payload and error."""
    checked = audit.validate_messages(audit.request_dedup(requests))
    write_once(checked, f"{out_dir}/checked")
    stored = spark.read.parquet(f"{out_dir}/checked")
    write_once(audit.quarantine(stored), f"{out_dir}/quarantine")
    return stored.select("request_id", "valid", *PLAYER_FIELDS)


def run_request_dedup(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the topic without landing copies; returns the written table."""
    write_once(audit.request_dedup(requests), f"{out_dir}/requests")
    return spark.read.parquet(f"{out_dir}/requests")


def write_stats_maps(spark: SparkSession, stats: DataFrame, out_dir: str) -> DataFrame:
    """Write the sparse maps as a name-keyed table: range-partitioned and sorted by name,
    so a lookup by name reads only the files and row groups whose range holds it."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range-partition the raw rows first: the partitioner samples plain names,
    # and the maps are built once, in parallel, after the shuffle.
    maps = snapshot.stats_maps(stats.repartitionByRange(parts, "name"))
    write_once(maps.sortWithinPartitions("name"), f"{out_dir}/stats_maps")
    return spark.read.parquet(f"{out_dir}/stats_maps")


def run_seed(spark: SparkSession, roster: DataFrame, topic_dir: str, writer_id: str = "seed") -> DataFrame:
    """Publish one request per roster row, under ids after those on the topic, and return the seeded player records."""
    players = seed.seed_players(roster)
    append_messages(new_messages(seed.player_messages(players), after=last_request_id(spark, topic_dir)), topic_dir, writer_id)
    return players


def publish_pools(spark: SparkSession, listings: DataFrame, pool_dir: str) -> DataFrame:
    """Publish the pool versions of the landed listings; return the pool in force.

    Each publish writes a new folder ``publish-<n>`` (the audit and one pool
    version per accepted listing) and never touches earlier ones, so readers
    keep the previous pool until the new folder is complete. Rejected or
    incomplete listings add no version and leave the previous pool in force.
    """
    begun = _publishes(spark, pool_dir, finished=False)
    target = f"{pool_dir}/publish-{(begun[-1][0] + 1) if begun else 1:08d}"
    write_once(pool.listing_audit(listings), f"{target}/audit")
    stored_audit = spark.read.parquet(f"{target}/audit")
    write_once(pool.pool_versions(listings, stored_audit), f"{target}/versions", ["listing_id"])
    return read_pool_in_force(spark, pool_dir)


def _publishes(spark: SparkSession, pool_dir: str, finished: bool = True) -> list[tuple[int, str]]:
    """(number, folder) of the finished publishes in ``pool_dir``, or of all that began, oldest first."""
    if not is_dir(spark, pool_dir):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pool_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        folder = f"{pool_dir}/{name}"
        if name.startswith("publish-") and (not finished or committed(spark, f"{folder}/versions")):
            found.append((int(name.split("-", 1)[1]), folder))
    return sorted(found)


def read_pool_in_force(spark: SparkSession, pool_dir: str) -> DataFrame:
    """The pool of the newest accepted listing that ``pool_dir`` holds, listed afresh on each call.

    A publish of rejected listings holds no pool, so the one before stays in force.
    """
    newest, in_force = None, spark.createDataFrame([], "idx BIGINT, url STRING, listing_id BIGINT")
    for _, folder in _publishes(spark, pool_dir):
        versions = spark.read.schema("idx BIGINT, url STRING, listing_id BIGINT").parquet(f"{folder}/versions")
        last = versions.agg(F.max("listing_id")).first()[0]
        if last is not None and (newest is None or last >= newest):
            newest, in_force = last, pool.pool_in_force(spark.read.parquet(f"{folder}/audit"), versions)
    return in_force


def run_listing_audit(spark: SparkSession, listings: DataFrame, out_dir: str) -> DataFrame:
    """Audit every listing and quarantine its bad records with listing, page and position."""
    write_once(pool.bad_records(listings), f"{out_dir}/bad_records")
    return pool.listing_audit(listings)


def publish_not_found(spark: SparkSession, routed: DataFrame, out_dir: str) -> DataFrame:
    """Publish each unknown player once, as JSON with nulls written out."""
    feed = merge.not_found_feed(routed)
    write_once(feed, f"{out_dir}/not_found_feed")
    stored = spark.read.parquet(f"{out_dir}/not_found_feed")
    write_once(stored.select(to_json_text(F.struct(*PLAYER_FIELDS)).alias("json")), f"{out_dir}/not_found_topic")
    return stored


def merge_registry_run(spark: SparkSession, requests: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Upsert one run's players into the player-keyed registry."""
    return merge_run(spark, table_dir, merge.player_registry(requests), merge.merge_registry, run_id)


def merge_latest_stats_run(spark: SparkSession, routed: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Upsert one run's scraped results (routed rows with produced_at) into the
    player-keyed statistics table; the newest request wins."""
    rows = merge.latest_stats_rows(routed)
    incoming = merge.latest_player_stats(rows)
    return merge_run(spark, table_dir, incoming,
                     lambda cur, new: merge.latest_player_stats(cur.unionByName(new)), run_id)



def merge_history_run(spark: SparkSession, requests: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Merge one run's requests into the stored history and return the history as it now stands.

    What each request says is kept beside the versions, as a late request can fall
    inside a version and split it. Only players that the run mentions are worked out
    anew. Runs may come in any order, overlap, or be merged twice.
    """
    said, versions = f"{table_dir}/requests", f"{table_dir}/versions"
    earlier = {run for _, run, _ in committed_versions(spark, versions)} - {run_id}
    write_once(history.player_states(requests), f"{said}/{run_id}")
    states = new = spark.read.parquet(f"{said}/{run_id}")
    players = new.select("id").distinct()
    if earlier:
        known = spark.read.parquet(*(f"{said}/{run}" for run in sorted(earlier)))
        states = new.unionByName(known.join(players, "id", "left_semi"))
    return merge_run(spark, versions, history.player_versions(states),
                     lambda current, found: current.join(players, "id", "left_anti").unionByName(found), run_id)


def merge_entries_run(spark: SparkSession, entries: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Merge dated entries (stored rows, answers or both) into the name-keyed statistics table; the latest wins."""
    return merge_run(spark, table_dir, refresh.latest_entries(entries),
                     lambda current, new: refresh.latest_entries(current.unionByName(new)), run_id)


def publish_fresh(spark: SparkSession, numbered: DataFrame, requests: DataFrame, topic_dir: str, run_id: str) -> None:
    """Publish player records, numbered from 1 by ``number``, as new requests.

    Their ids follow every id of ``requests`` and of the topic, so none of them passes
    for a copy of an earlier message.
    """
    landed = requests.agg(F.max("request_id")).first()[0] or 0
    messages = numbered.select("number", to_json_bytes(F.struct(*PLAYER_FIELDS)).alias("value"))
    append_messages(new_messages(messages, "number", after=max(landed, last_request_id(spark, topic_dir))), topic_dir, run_id)


def redrive_lost_players(spark: SparkSession, final: DataFrame, requests: DataFrame, out_dir: str, topic_dir: str,
                         run_id: str = "redrive") -> DataFrame:
    """Publish a fresh request for every player whose requests all failed; return those players."""
    write_once(merge.lost_players(final), f"{out_dir}/lost_players")
    lost = spark.read.parquet(f"{out_dir}/lost_players")
    publish_fresh(spark, ordinals(lost, [], ["request_id"], "number"), requests, topic_dir, run_id)
    return lost


def publish_rescrape(spark: SparkSession, routed: DataFrame, pool_in_force: DataFrame, requests: DataFrame, out_dir: str, topic_dir: str,
                     run_id: str = "rescrape") -> DataFrame:
    """Plan a request for every known player, publish them in the order of the plan, and return the plan."""
    write_once(rescrape.rescrape_plan(routed, pool_in_force), f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    numbered = ordinals(plan, [], ["minute", "worker_id", "place"], "number", bucket=F.col("minute"))
    publish_fresh(spark, numbered, requests, topic_dir, run_id)
    return plan
