"""Player-keyed summaries that merge run after run.

Each summary is an aggregate that is closed under merging: the summary of two
disjoint slices of the topic, merged, equals the summary of both slices
together, in any order. The latest record is chosen with ``max_by`` on
(produced_at, request_id), counts add up, and first/last times take min/max.
All of them are hash aggregations with map-side combining, so a hot player
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.operators.audit import valid_requests
from ladderflow.schemas import PLAYER_FIELDS

REGISTRY_FIELDS = tuple(f for f in PLAYER_FIELDS if f != "id")


def _latest(cols: list[str], when_col: str) -> F.Column:
    return F.max_by(F.struct(*cols), F.struct(when_col, "request_id"))


def player_registry(requests: DataFrame) -> DataFrame:
    """Per player id: the nine fields of its latest valid message, first/last seen, count."""
    valid = valid_requests(requests).select(*PLAYER_FIELDS, "request_id", "produced_at")
    return registry_from_rows(valid.withColumn("first_seen", F.col("produced_at"))
                              .withColumn("last_seen", F.col("produced_at"))
                              .withColumn("requests", F.lit(1).cast("bigint")))


def registry_from_rows(rows: DataFrame) -> DataFrame:
    """Aggregate registry rows (single messages or earlier summaries) per player id."""
    latest = _latest([*REGISTRY_FIELDS, "request_id"], "last_seen")
    return (rows.groupBy("id")
            .agg(latest.alias("_w"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.sum("requests").alias("requests"))
            .select("id", *[F.col(f"_w.{f}").alias(f) for f in REGISTRY_FIELDS],
                    F.col("_w.request_id").alias("request_id"), "first_seen", "last_seen",
                    F.col("requests").cast("bigint")))


def merge_registry(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: merge a run's registry into the stored one."""
    return registry_from_rows(current.unionByName(incoming))


def latest_stats_rows(routed: DataFrame) -> DataFrame:
    """Per scraped request: the columns a player's current statistics row needs."""
    return (routed.where(F.col("outcome") == "scraped")
            .select("player_id", "name", "request_id", "produced_at", "skills", "activities",
                    F.lit(1).cast("bigint").alias("scrapes")))


def latest_player_stats(rows: DataFrame) -> DataFrame:
    """Per player: the newest scraped request's statistics and the number of scrapes.

    Accepts single scraped rows or earlier summaries, so it also merges.
    """
    latest = _latest(["name", "request_id", "produced_at", "skills", "activities"], "produced_at")
    return (rows.groupBy("player_id")
            .agg(latest.alias("_w"), F.sum("scrapes").alias("scrapes"))
            .select("player_id", "_w.name", "_w.request_id", "_w.produced_at", "_w.skills",
                    "_w.activities", F.col("scrapes").cast("bigint")))


def not_found_feed(routed: DataFrame) -> DataFrame:
    """Per player the source does not know: its latest not-found record and number of misses."""
    rows = routed.where(F.col("outcome") == "not_found")
    latest = _latest([*REGISTRY_FIELDS, "request_id"], "produced_at")
    return (rows.groupBy("id")
            .agg(latest.alias("_w"), F.count(F.lit(1)).alias("misses"))
            .select("id", *[F.col(f"_w.{f}").alias(f) for f in REGISTRY_FIELDS],
                    F.col("_w.request_id").alias("request_id"), F.col("misses").cast("bigint")))


def lost_players(final: DataFrame) -> DataFrame:
    """Per player whose every request failed in the end: its latest request, why that failed, and the number of failures.

    ``final`` has one routed row per request. Invalid messages name no player and are left out.
    """
    valid = final.where(~F.col("reason").eqNullSafe("invalid"))
    latest = _latest([*REGISTRY_FIELDS, "request_id", "reason"], "produced_at")
    return (valid.groupBy("id")
            .agg(latest.alias("_w"), F.count(F.lit(1)).alias("failures"), F.every(F.col("outcome") == "failed").alias("_lost"))
            .where("_lost").select("id", "_w.*", "failures"))
