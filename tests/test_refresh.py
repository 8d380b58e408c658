"""Merging newer answers into the statistics, and gains between the two, against plain Python."""

import tempfile

import pytest
from pyspark.sql import functions as F

import brute
from ladderflow.operators import refresh
from ladderflow.plans import batch_jobs
from ladderflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return [read_table(spark, f"{data_root}/{request.param}", t) for t in ("leaderboard_stats", "lookup_answers")]


def _complete(row):
    return all(lst is not None and all(e is not None and e[key] is not None for e in lst)
               for lst, key in ((row.skills, "xp"), (row.activities, "score")))


def test_refresh_keeps_the_latest_of_each_name_in_any_order(spark, inputs):
    stats, answers = inputs
    expected = {r.name: ((r.captured_at, 0), True, r.skills, r.activities) for r in stats.collect()}
    for r in answers.collect():
        if r.http_status == 404 or (r.http_status == 200 and _complete(r)):
            found = r.http_status == 200
            new = ((r.answered_at, r.attempt), found, r.skills if found else None, r.activities if found else None)
            expected[r.name] = max(expected.get(r.name, new), new, key=lambda e: e[0])
    table = tempfile.mkdtemp(prefix="entries-")
    half = F.xxhash64("name", "attempt") % 2 == 0
    for run, entries in (("a", answers.where(half)), ("stored", None), ("b", answers.where(~half)), ("a", answers.where(half)), ("c", answers)):
        entries = refresh.stored_entries(stats) if entries is None else refresh.answered_entries(entries)
        got = batch_jobs.merge_entries_run(spark, entries, table, run)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {r.name: ((r.captured_at, r.attempt), r.found, r.skills, r.activities) for r in rows} == expected
    usable = refresh.statistics_table(got)
    assert usable.columns == stats.columns and usable.count() == sum(e[1] for e in expected.values())


def test_gains_between_stored_and_newer_statistics(inputs):
    stats, answers = inputs
    latest = {}
    for r in answers.collect():
        if r.http_status == 200 and _complete(r):
            latest[r.name] = max(latest.get(r.name, r), r, key=lambda a: (a.answered_at, a.attempt))
    expected = {}
    for old in stats.collect():
        new = latest.get(old.name)
        if new is None or brute.bad_stats(old.skills, old.activities) or new.answered_at <= old.captured_at:
            continue
        days = (new.answered_at - old.captured_at).total_seconds() / 86_400
        for kind, column, value in (("skill", "skills", "xp"), ("activity", "activities", "score")):
            before, after = (brute.positive_map(row[column], value) for row in (old, new))
            for stat in before.keys() | after.keys():
                gain = after[stat] - before[stat] if stat in before and stat in after else None
                per_day = None if gain is None else pytest.approx(gain / days)
                expected[old.name, kind, stat] = (before.get(stat), after.get(stat), gain, per_day)
    rows = refresh.player_gains(stats, answers).collect()
    assert expected and len(rows) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected
