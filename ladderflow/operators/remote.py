"""Lookups against a statistics source that is asked, not joined: a live one or a recording.

A source is a function from questions to answers, both DataFrames. A question is one
attempt of a request (``request_id, attempt, player_id, name, worker_id``); its answer adds
``status`` (``found``, ``not_found``, ``redirect`` or ``error``) and the two entry lists.
:func:`live_source` asks through a session per worker endpoint, :func:`recorded_source`
looks answers up in a table.

A live source must not be asked twice because a result is used twice. Every round of
questions is therefore written to an answer log before anything reads it, and requests
that were redirected are asked again in the next round, from that log.

The caller of a live source supplies ``open_session(endpoint_url)``, which returns a function
``lookup(name) -> dict`` with ``status`` and, for players found, ``skills`` and ``activities``.
Each worker's calls run in one task. It waits ``interval / calls`` seconds before every call,
which holds the cap per endpoint (100 calls per 60 s) from one round to the next without
shared state, and 10 seconds after a lookup that failed. Run live lookups with speculative
execution off. A task that is lost is run again, with the calls it had made.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.stats import add_positive_map, has_null_value
from ladderflow.operators.audit import request_dedup, validate_messages
from ladderflow.operators.dispatch import QUOTA_CALLS, QUOTA_SECONDS, worker_of
from ladderflow.operators.lookup import checked_broadcast, skew_safe_join
from ladderflow.session import materialize, write_once

PAUSE_SECONDS = 10
ANSWER_SCHEMA = ("request_id BIGINT, attempt INT, player_id BIGINT, name STRING, worker_id BIGINT, status STRING, "
                 "skills ARRAY<STRUCT<name: STRING, xp: BIGINT>>, "
                 "activities ARRAY<STRUCT<name: STRING, score: BIGINT>>")


QUESTION = ("request_id", "attempt", "player_id", "name", "worker_id")
Source = Callable[[DataFrame], DataFrame]


def live_source(pool: DataFrame, open_session: Callable[[str], Callable[[str], dict]],
                calls: int = QUOTA_CALLS, interval: float = QUOTA_SECONDS, pause: float = PAUSE_SECONDS,
                clock: Callable[[], float] = time.monotonic,
                sleep: Callable[[float], None] = time.sleep) -> Source:
    """A source that asks through the pool's endpoints, worker ``i`` through the one at position ``i``."""
    pace = interval / calls
    endpoints = checked_broadcast(pool.select(F.col("idx").alias("worker_id"), F.col("url").alias("endpoint_url")))
    workers = max(1, pool.count())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions: dict[int, Callable[[str], dict]] = {}
        free_at: dict[int, float] = {}
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                worker = int(rec.worker_id)
                if worker not in sessions:
                    sessions[worker], free_at[worker] = open_session(rec.endpoint_url), clock() + pace
                wait = free_at[worker] - clock()
                if wait > 0:
                    sleep(wait)
                called = clock()
                try:
                    answer = sessions[worker](rec.name)
                except Exception:
                    answer = {"status": "error"}
                failed = answer.get("status", "error") not in ("found", "not_found", "redirect")
                free_at[worker] = max(called + pace, clock() + pause if failed else 0)
                rows.append((rec.request_id, rec.attempt, rec.player_id, rec.name, worker,
                             "error" if failed else answer["status"], answer.get("skills"), answer.get("activities")))
            yield pd.DataFrame(rows, columns=[*QUESTION, "status", "skills", "activities"])

    def source(questions: DataFrame) -> DataFrame:
        # One partition per worker: none waits for another's pauses.
        routed = (questions.select(*QUESTION).join(endpoints, "worker_id", "left")
                  .repartitionById(workers, F.col("worker_id").cast("int"))
                  .sortWithinPartitions("worker_id", "request_id"))
        return routed.mapInPandas(ask, ANSWER_SCHEMA)

    return source


def recorded_source(answers: DataFrame) -> Source:
    """A source that gives the recorded answer (``name, attempt, http_status, skills, activities``) of a name and attempt.

    Status 200 means found, 404 not found and 302 redirected; anything else, or no record, is an error.
    Repeated rows are copies. Popular names are spread over many tasks.
    """
    code = F.col("http_status")
    status = F.when(code == 200, "found").when(code == 404, "not_found").when(code == 302, "redirect").otherwise("error")
    known = answers.groupBy("name", "attempt").agg(F.first(F.struct(status.alias("status"), "skills", "activities")).alias("answer"))

    def source(questions: DataFrame) -> DataFrame:
        asked = skew_safe_join(questions.select(*QUESTION), known, ["name", "attempt"], how="left", salt_by=["request_id"])
        return asked.select(*QUESTION, F.coalesce("answer.status", F.lit("error")).alias("status"), "answer.skills", "answer.activities")

    return source


def route_answers(answers: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Outcome, reason and sparse maps of each live answer."""
    bad = has_null_value(F.col("skills"), "xp") | has_null_value(F.col("activities"), "score")
    status = F.col("status")
    outcome = (F.when(status == "redirect", F.when(F.col("attempt") < max_attempts, "retry").otherwise("failed"))
               .when(status == "not_found", "not_found")
               .when((status == "found") & ~bad, "scraped")
               .otherwise("failed"))
    reason = (F.when(status == "redirect", F.when(F.col("attempt") < max_attempts, None).otherwise("exhausted"))
              .when(status == "not_found", None)
              .when(status == "found", F.when(bad, "bad_stats"))
              .otherwise("lookup_error"))
    routed = answers.select("request_id", "attempt", "player_id", "name", "worker_id", outcome.alias("outcome"),
                            reason.alias("reason"), "skills", "activities")
    scraped = F.col("outcome") == "scraped"
    mapped = add_positive_map(add_positive_map(routed, "skills", "xp", "_sk"), "activities", "score", "_ac")
    return mapped.select("request_id", "attempt", "player_id", "name", "worker_id", "outcome", "reason",
                         F.when(scraped, F.col("_sk")).alias("skills"),
                         F.when(scraped, F.col("_ac")).alias("activities"))


def questions_and_rejects(requests: DataFrame, pool: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First questions of the distinct valid requests, and the routed rows of the invalid ones, which are never asked.

    A request's worker is ``player_id mod n``, n being the size of the pool; an empty pool is an error.
    """
    checked = validate_messages(request_dedup(requests).withColumn("attempt", F.lit(1)), ("request_id", "attempt", "value"))
    stored = materialize(checked.select("request_id", "attempt", "valid", F.col("id").alias("player_id"), "name"), "remote_requests")
    valid = stored.where("valid").withColumn("worker_id", worker_of(F.col("player_id"), pool.agg(F.count(F.lit(1))).scalar()))
    invalid = stored.where("NOT valid").select(
        "request_id", "attempt", "player_id", "name", F.lit(None).cast("bigint").alias("worker_id"),
        F.lit("failed").alias("outcome"), F.lit("invalid").alias("reason"),
        F.lit(None).cast("map<string,bigint>").alias("skills"), F.lit(None).cast("map<string,bigint>").alias("activities"))
    return valid.select(*QUESTION), invalid


def ask_until_answered(questions: DataFrame, source: Source, log_dir: str, max_attempts: int = 3) -> DataFrame:
    """Ask every question, and redirected ones again as the next attempt; return the answer log in ``log_dir``.

    Each round is written once, as ``attempt=<n>``: running the job again on the same log
    asks only the rounds that are missing.
    """
    spark = questions.sparkSession
    for attempt in range(1, max_attempts + 1):
        target = f"{log_dir}/attempt={attempt}"
        write_once(source(questions).drop("attempt"), target)
        redirected = spark.read.parquet(target).where("status = 'redirect'")
        if attempt == max_attempts or redirected.isEmpty():
            break
        questions = redirected.withColumn("attempt", F.lit(attempt + 1))
    return spark.read.parquet(log_dir)


def remote_outcomes(requests: DataFrame, pool: DataFrame, source: Source, log_dir: str, max_attempts: int = 3) -> DataFrame:
    """How every distinct request ends with ``source``: one row, with the attempt that ended it.

    Returns request_id, attempt, player_id, name, worker_id, outcome, reason, skills and activities.
    A redirect on the last attempt fails as ``exhausted``.
    """
    questions, invalid = questions_and_rejects(requests, pool)
    log = ask_until_answered(questions, source, log_dir, max_attempts)
    ended = log.where((F.col("status") != "redirect") | (F.col("attempt") == max_attempts))
    return route_answers(ended, max_attempts).unionByName(invalid)


def remote_enrich(requests: DataFrame, pool: DataFrame, open_session: Callable[[str], Callable[[str], dict]],
                  **pacing) -> DataFrame:
    """Route every distinct landed request through a live source, asking each once; redirected ones are left to retry.

    Returns the columns of :func:`remote_outcomes`.
    """
    questions, invalid = questions_and_rejects(requests, pool)
    answers = materialize(live_source(pool, open_session, **pacing)(questions), "live_answers")
    return route_answers(answers).unionByName(invalid)
