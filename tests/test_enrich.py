import pytest

import brute
from ladderflow.operators import enrich as E
from ladderflow.operators.audit import topic_audit
from ladderflow.sources.tables import read_table


def _inputs(spark, root):
    req = read_table(spark, root, "scrape_requests")
    stats = read_table(spark, root, "leaderboard_stats")
    faults = read_table(spark, root, "lookup_faults")
    raw = [(r.request_id, r.value) for r in req.select("request_id", "value").collect()]
    snap = {r.name: ([x.asDict() for x in r.skills] if r.skills is not None else None,
                     [x.asDict() for x in r.activities] if r.activities is not None else None)
            for r in stats.collect()}
    fset = {(r.request_id, r.attempt, r.fault) for r in faults.collect()}
    return req, stats, faults, raw, snap, fset


def _as_dict(m):
    return None if m is None else dict(m)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_topic_audit_matches_python_rules(spark, request, table):
    root = request.getfixturevalue(table)
    req = read_table(spark, root, "scrape_requests")
    got = {r.request_id: r for r in topic_audit(req).collect()}
    raw = dict((r.request_id, r.value) for r in req.select("request_id", "value").collect())
    assert len(got) == len(raw)
    for rid, value in raw.items():
        exp = brute.validate(value)
        assert got[rid].valid == (exp is not None), rid
        if exp is not None:
            assert {k: getattr(got[rid], k) for k in brute.FIELDS} == exp


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_enrich_batch_matches_brute_force(spark, request, table):
    root = request.getfixturevalue(table)
    req, stats, faults, raw, snap, fset = _inputs(spark, root)
    exp = brute.enrich(raw, snap, fset)
    got = {r.request_id: r for r in E.enrich_batch(req, stats, faults).collect()}
    assert set(got) == set(exp)
    for rid, e in exp.items():
        g = got[rid]
        assert (g.outcome, g.reason, g.player_id, g.name) == (e["outcome"], e["reason"], e["player_id"], e["name"]), rid
        assert _as_dict(g.skills) == e["skills"]
        assert _as_dict(g.activities) == e["activities"]


def test_scraped_entries_expand_maps(spark, sf001):
    req, stats, faults, raw, snap, fset = _inputs(spark, sf001)
    exp = brute.enrich(raw, snap, fset)
    rows = E.scraped_entries(E.enrich_batch(req, stats, faults)).collect()
    expected = set()
    for rid, e in exp.items():
        if e["outcome"] != "scraped":
            continue
        if not e["skills"] and not e["activities"]:
            expected.add((rid, None, None, None))
        for k, v in e["skills"].items():
            expected.add((rid, "skill", k, v))
        for k, v in e["activities"].items():
            expected.add((rid, "activity", k, v))
    got = [(r.request_id, r.kind, r.stat, r.amount) for r in rows]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected


def test_final_outcomes_follow_the_retry_cycle(spark, odd):
    req, stats, faults, raw, snap, fset = _inputs(spark, odd)
    attempts = brute.final_attempts({rid for rid, _ in raw}, fset)
    exp = brute.enrich(raw, snap, fset, attempt_of=attempts)
    got = {r.request_id: r for r in E.final_outcomes(req, stats, faults).collect()}
    assert set(got) == set(exp)
    for rid, e in exp.items():
        g = got[rid]
        assert (g.attempt, g.outcome, g.reason) == (e["attempt"], e["outcome"], e["reason"]), rid
        assert g.outcome != "retry"


def test_enrich_without_broadcast_joins(spark, odd):
    """The shape a large cluster sees: every join shuffles, hot names are salted."""
    req, stats, faults, raw, snap, fset = _inputs(spark, odd)
    exp = brute.enrich(raw, snap, fset)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed = E.enrich_batch(req, stats, faults)
        plan = routed._jdf.queryExecution().executedPlan().toString()
        got = {r.request_id: r for r in routed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert {rid: (g.outcome, g.reason, _as_dict(g.skills)) for rid, g in got.items()} == {
        rid: (e["outcome"], e["reason"], e["skills"]) for rid, e in exp.items()}
