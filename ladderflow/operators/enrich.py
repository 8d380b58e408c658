"""Lookup and routing: each request attempt gets exactly one outcome.

Outcome rules, in order: an invalid message fails (``invalid``); a redirect
answer for the attempt asks for a retry, or fails as ``exhausted`` on the last
allowed attempt; any other failure answer fails (``lookup_error``); a name the
statistics source does not hold, byte for byte, is ``not_found``; statistics
that cannot be reduced fail (``bad_stats``); everything else is ``scraped``
with its two sparse maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.operators.audit import request_dedup, validate_messages
from ladderflow.operators.lookup import DEFAULT_HOT_SHARE, hot_keys, skew_safe_join
from ladderflow.operators.snapshot import lookup_table
from ladderflow.schemas import PLAYER_FIELDS

DEFAULT_MAX_ATTEMPTS = 3

RESULT_COLUMNS = ("request_id", "outcome", "reason", "player_id", "name", "skills", "activities")


def fault_answers(faults: DataFrame, attempt: int | None = None) -> DataFrame:
    """Per request_id: the attempts the source redirected and the attempts it failed.

    Keyed by request_id alone, so joining it to requests that are already
    hash-partitioned by request_id shuffles only this (smaller) side. Rows
    logged twice collapse in the sets; the aggregate is map-side combined.
    """
    if attempt is not None:
        faults = faults.where(F.col("attempt") == attempt)
    return faults.groupBy("request_id").agg(
        F.collect_set(F.when(F.col("fault") == "redirect", F.col("attempt"))).alias("redirected_attempts"),
        F.collect_set(F.when(F.col("fault") == "error", F.col("attempt"))).alias("failed_attempts"))


def outcome_columns(max_attempts: int) -> tuple[Column, Column]:
    """(outcome, reason) from validity, fault answers and the lookup result."""
    redirected = F.coalesce(F.array_contains("redirected_attempts", F.col("attempt")), F.lit(False))
    errored = F.coalesce(F.array_contains("failed_attempts", F.col("attempt")), F.lit(False))
    found = F.col("bad_stats").isNotNull()
    outcome = (F.when(~F.col("valid"), "failed")
               .when(redirected & (F.col("attempt") < max_attempts), "retry")
               .when(redirected, "failed")
               .when(errored, "failed")
               .when(~found, "not_found")
               .when(F.col("bad_stats"), "failed")
               .otherwise("scraped"))
    reason = (F.when(~F.col("valid"), "invalid")
              .when(redirected & (F.col("attempt") < max_attempts), None)
              .when(redirected, "exhausted")
              .when(errored, "lookup_error")
              .when(~found, None)
              .when(F.col("bad_stats"), "bad_stats"))
    return outcome, reason


def with_validity(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Messages with their verdict and typed player fields, which stored ones may have already."""
    return messages if "valid" in messages.columns else validate_messages(messages, keep)


def resolve_attempts(messages: DataFrame, lookup: DataFrame, answers: DataFrame | None,
                     max_attempts: int = DEFAULT_MAX_ATTEMPTS, raw: DataFrame | None = None) -> DataFrame:
    """Route distinct request attempts.

    ``messages`` holds one row per (request_id, attempt) with the message
    columns and an ``attempt`` column; ``lookup`` is :func:`lookup_table`;
    ``answers`` is :func:`fault_answers`, or None when ``messages`` already
    carry its columns. The result keeps the raw payload,
    produced_at, the typed player fields and the outcome, reason and maps.
    Popular names are counted on ``raw`` (the landed messages, copies
    included) when given, so the de-duplicated input is not recomputed.
    ``messages`` from :func:`with_validity` are not validated again.
    """
    carried = ("redirected_attempts", "failed_attempts") if answers is None else ()
    keep = tuple(c for c in ("request_id", "attempt", "topic_partition", "topic_offset",
                             "produced_at", "value", *carried) if c in messages.columns)
    checked = with_validity(messages, keep)
    with_answers = checked if answers is None else checked.join(answers, "request_id", "left")
    joined = skew_safe_join(with_answers, lookup.withColumnRenamed("skills", "_skills")
                            .withColumnRenamed("activities", "_activities"),
                            ["name"], how="left", salt_by=["request_id", "attempt"],
                            hot=hot_names(raw if raw is not None else messages))
    outcome, reason = outcome_columns(max_attempts)
    routed = joined.select("*", outcome.alias("outcome"), reason.alias("reason"))
    scraped = F.col("outcome") == "scraped"
    return routed.select(
        *[c for c in keep if c not in carried], "outcome", "reason", F.col("id").alias("player_id"), *PLAYER_FIELDS,
        F.when(scraped, F.col("_skills")).alias("skills"),
        F.when(scraped, F.col("_activities")).alias("activities"))


def raw_name(value: Column) -> Column:
    """The ``name`` field read straight from the payload text, without validation.

    Only used to find popular names cheaply; results never depend on it.
    """
    return F.get_json_object(value.cast("string"), "$.name")


def hot_names(messages: DataFrame, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Names carried by at least ``share`` of the messages (at most ``1 / share`` rows)."""
    name = F.col("name") if "valid" in messages.columns else raw_name(F.col("value"))
    return hot_keys(messages.select(name.alias("name")), ["name"], share)


def enrich_first_attempt(requests: DataFrame, stats: DataFrame, faults: DataFrame,
                         max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Full routed rows of every distinct landed request on its first attempt."""
    messages = request_dedup(requests).withColumn("attempt", F.lit(1))
    return resolve_attempts(messages, lookup_table(stats), fault_answers(faults, 1), max_attempts, raw=requests)


def enrich_batch(requests: DataFrame, stats: DataFrame, faults: DataFrame) -> DataFrame:
    """One routed row per distinct request (first attempt), in the result shape."""
    return enrich_first_attempt(requests, stats, faults).select(*RESULT_COLUMNS)


def scraped_entries(routed: DataFrame) -> DataFrame:
    """Long form of the scraped rows: one row per map entry, kind 'skill' or 'activity'.

    A scraped request with two empty maps keeps one row with null kind, stat
    and amount.
    """
    def tagged(map_col: str, kind: str) -> Column:
        return F.transform(F.map_entries(F.col(map_col)), lambda e: F.struct(
            F.lit(kind).alias("kind"), e["key"].alias("stat"), e["value"].alias("amount")))

    both = F.concat(tagged("skills", "skill"), tagged("activities", "activity"))
    return (routed.where(F.col("outcome") == "scraped")
            .select("request_id", "player_id", "name",
                    F.explode_outer(F.when(F.size(both) > 0, both)).alias("e"))
            .select("request_id", "player_id", "name", "e.kind", "e.stat", "e.amount"))


def outcome_counts(routed: DataFrame) -> DataFrame:
    """Number of distinct requests per (outcome, reason)."""
    return routed.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("n"))


def last_attempt(max_attempts: int) -> Column:
    """The attempt that ends a request with ``redirected_attempts``: the first that isn't redirected, or the last allowed."""
    redirected = F.coalesce(F.col("redirected_attempts"), F.array().cast("array<int>"))
    return F.aggregate(
        F.sequence(F.lit(max_attempts), F.lit(1), F.lit(-1)), F.lit(max_attempts),
        lambda acc, a: F.when(~F.array_contains(redirected, a), a).otherwise(acc)).cast("int")


def all_attempts(requests: DataFrame, faults: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Every message that the topic holds in the end: each distinct request, and each attempt that a redirect caused.

    An invalid message is never looked up, so it has only its first attempt.
    """
    keep = ("request_id", "topic_partition", "topic_offset", "produced_at", "value")
    answers = fault_answers(faults.where(F.col("attempt") < max_attempts)).select("request_id", "redirected_attempts")
    checked = validate_messages(request_dedup(requests), keep).select(*keep, "valid").join(answers, "request_id", "left")
    last = F.when(F.col("valid"), last_attempt(max_attempts)).otherwise(1)
    return checked.select(*keep, F.explode(F.sequence(F.lit(1), last)).alias("attempt"))


def final_outcomes(requests: DataFrame, stats: DataFrame, faults: DataFrame,
                   max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """How each distinct request ends after the retry cycle, computed in one pass.

    A request is retried after each redirect, so it ends on the first attempt
    without a redirect answer, or fails as exhausted after ``max_attempts``
    redirects; invalid messages end on attempt 1. This equals running the
    cycle through the topic, without the round trips.
    """
    answers = fault_answers(faults.where(F.col("attempt") <= max_attempts))
    # One join of the per-request answer sets, on the request_id partitioning
    # the de-duplication already made.
    messages = (request_dedup(requests).join(answers, "request_id", "left")
                .withColumn("attempt", last_attempt(max_attempts)))
    routed = resolve_attempts(messages, lookup_table(stats), None, max_attempts, raw=requests)
    return routed.withColumn("attempt", F.when(F.col("reason") == "invalid", F.lit(1)).otherwise(F.col("attempt")))
