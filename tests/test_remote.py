"""Live-source lookups with an in-process fake source and a virtual clock."""

import datetime as dt
import json
import os
import sys
import tempfile
import uuid

import brute
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ladderflow.operators import enrich, pool, remote
from ladderflow.operators.remote import remote_enrich
from ladderflow.schemas import SCRAPE_REQUESTS
from ladderflow.sources.tables import read_table


# Executors do not import the test modules: ship this one's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class VirtualClock:
    """A clock whose sleep advances time instead of waiting."""

    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def _fake_source(snapshot):
    """Answers from a dict built in the test: found with its lists, else not found."""
    def open_session(endpoint_url):
        assert endpoint_url.startswith("http://")

        def lookup(name):
            if name not in snapshot:
                return {"status": "not_found"}
            skills, activities = snapshot[name]
            return {"status": "found", "skills": skills, "activities": activities}
        return lookup
    return open_session


def test_live_lookups_route_like_table_lookups(spark, sf001):
    req = read_table(spark, sf001, "scrape_requests")
    stats = read_table(spark, sf001, "leaderboard_stats")
    no_faults = spark.createDataFrame([], "request_id BIGINT, attempt INT, fault STRING, detail STRING, "
                                          "logged_at TIMESTAMP")
    snapshot = {r.name: ([x.asDict() for x in r.skills] if r.skills is not None else None,
                         [x.asDict() for x in r.activities] if r.activities is not None else None)
                for r in stats.collect()}
    current = pool.endpoint_pool_load(read_table(spark, sf001, "proxy_listings")).cache()
    clock = VirtualClock()
    live = remote_enrich(req, current, _fake_source(snapshot), clock=clock, sleep=clock.sleep)
    got = {r.request_id: r for r in live.collect()}
    exp = {r.request_id: r for r in enrich.enrich_batch(req, stats, no_faults).collect()}
    assert set(got) == set(exp)
    for rid, e in exp.items():
        g = got[rid]
        assert (g.outcome, g.reason, g.player_id, g.name) == (e.outcome, e.reason, e.player_id, e.name), rid
        assert (dict(g.skills) if g.skills is not None else None) == (dict(e.skills) if e.skills is not None else None)
    n = current.count()
    assert live.where(F.col("worker_id").isNotNull() & (F.col("worker_id") != F.pmod("player_id", F.lit(n)))).count() == 0


def test_source_errors_and_redirects_are_routed(spark, sf001):
    req = read_table(spark, sf001, "scrape_requests")
    current = pool.endpoint_pool_load(read_table(spark, sf001, "proxy_listings")).cache()

    def open_session(endpoint_url):
        def lookup(name):
            if name.startswith("m"):
                raise RuntimeError("connection reset")
            return {"status": "redirect"}
        return lookup

    clock = VirtualClock()
    out = remote_enrich(req, current, open_session, clock=clock, sleep=clock.sleep)
    reasons = {(r.outcome, r.reason) for r in out.select("outcome", "reason").distinct().collect()}
    assert reasons <= {("failed", "lookup_error"), ("retry", None), ("failed", "invalid")}
    assert ("retry", None) in reasons and ("failed", "lookup_error") in reasons


def test_recorded_outcomes_follow_the_rules(spark, odd):
    """Against a plain walk through the recorded answers, with one request at a time."""
    req, recorded = read_table(spark, odd, "scrape_requests"), read_table(spark, odd, "lookup_answers")
    current = pool.endpoint_pool_load(read_table(spark, odd, "proxy_listings")).cache()
    got = remote.remote_outcomes(req, current, remote.recorded_source(recorded), tempfile.mkdtemp(prefix="answers-"))
    answers = {(r.name, r.attempt): r for r in recorded.collect()}
    n, expected = current.count(), {}
    for rid, value in req.select("request_id", "value").distinct().collect():
        p = brute.validate(value)
        if p is None:
            expected[rid] = (1, None, "failed", "invalid", None, None, None, None)
            continue
        row = None
        for attempt in (1, 2, 3):
            row = answers.get((p["name"], attempt))
            if row is None or row.http_status != 302:
                break
        maps = (None, None)
        if row is None or row.http_status not in (200, 302, 404):
            end = ("failed", "lookup_error")
        elif row.http_status == 302:
            end = ("failed", "exhausted")
        elif row.http_status == 404:
            end = ("not_found", None)
        elif brute.bad_stats(row.skills, row.activities):
            end = ("failed", "bad_stats")
        else:
            end, maps = ("scraped", None), (brute.positive_map(row.skills, "xp"), brute.positive_map(row.activities, "score"))
        expected[rid] = (attempt, p["id"] % n, *end, p["id"], p["name"], *maps)
    found = {r.request_id: (r.attempt, r.worker_id, r.outcome, r.reason, r.player_id, r.name, r.skills, r.activities) for r in got.collect()}
    assert found == expected
    assert {e[2:4] for e in expected.values()} >= {("failed", "exhausted"), ("scraped", None), ("not_found", None)}


def _requests(spark, names):
    """Made-up valid messages, one per name, with player ids from 0 on."""
    rest = {"created_at": "", "updated_at": None, "possible_ban": 0, "confirmed_ban": 0, "confirmed_player": 0, "label_id": 0, "label_jagex": 0}
    rows = [(i, 0, i, dt.datetime(2026, 11, 2), json.dumps({"id": i, "name": name} | rest).encode()) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, SCRAPE_REQUESTS)


def test_each_attempt_is_asked_once_however_often_the_result_is_used(spark):
    calls = tempfile.mkdtemp(prefix="calls-")

    def open_session(endpoint_url):
        def lookup(name):
            earlier = [f for f in os.listdir(calls) if f.startswith(f"{name}.")]
            open(f"{calls}/{name}.{uuid.uuid4().hex}", "w").close()
            return {"status": "redirect"} if len(earlier) < int(name[1:]) else {"status": "not_found"}
        return lookup

    clock = VirtualClock()
    current = spark.createDataFrame([(0, "http://a"), (1, "http://b")], "idx bigint, url string")
    source, log = remote.live_source(current, open_session, clock=clock, sleep=clock.sleep), tempfile.mkdtemp(prefix="answers-")
    requests = _requests(spark, ["n0", "n1", "n2", "n5"])
    for _ in range(2):
        got = remote.remote_outcomes(requests, current, source, f"{log}/log")
        for _ in range(2):
            assert {r.name: (r.attempt, r.outcome, r.reason) for r in got.collect()} == {
                "n0": (1, "not_found", None), "n1": (2, "not_found", None), "n2": (3, "not_found", None), "n5": (3, "failed", "exhausted")}
    assert len(os.listdir(calls)) == 1 + 2 + 3 + 3


def test_a_worker_keeps_its_pace_and_pauses_after_a_failure(spark):
    times = tempfile.mkdtemp(prefix="times-")
    clock = VirtualClock()

    def open_session(endpoint_url):
        def lookup(name):
            with open(f"{times}/{endpoint_url[-1]}", "a") as file:
                file.write(f"{clock.now} {name}\n")
            if name.startswith("bad"):
                raise RuntimeError("connection reset")
            return {"status": "not_found"}
        return lookup

    names = [f"bad{i}" if i in (20, 21, 400) else f"ok{i}" for i in range(500)]
    current = spark.createDataFrame([(0, "http://a"), (1, "http://b")], "idx bigint, url string")
    got = remote.remote_enrich(_requests(spark, names), current, open_session, clock=clock, sleep=clock.sleep)
    assert got.where("reason = 'lookup_error'").count() == 3
    for endpoint in "ab":
        with open(f"{times}/{endpoint}") as file:
            calls = [(float(t), name) for t, name in map(str.split, file)]
        assert len(calls) == 250
        assert all(calls[i + 100][0] - calls[i][0] >= 60 - 1e-6 for i in range(150))
        assert all(after[0] - before[0] >= 10 for before, after in zip(calls, calls[1:], strict=False) if before[1].startswith("bad"))
