"""Player history, ban profile and redrive of lost players against plain Python."""

import statistics
import tempfile
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

import brute
from ladderflow.operators import enrich
from ladderflow.operators.audit import validate_messages
from ladderflow.operators.history import STATE_FIELDS, player_states, player_versions
from ladderflow.operators.ordering import exact_medians
from ladderflow.plans import batch_jobs
from ladderflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return [read_table(spark, f"{data_root}/{request.param}", t) for t in ("scrape_requests", "leaderboard_stats", "lookup_faults")]


def _by_player(requests):
    """Each player's valid requests as (produced_at, request_id, record), in order."""
    players = defaultdict(dict)
    for r in requests.collect():
        record = brute.validate(r.value)
        if record:
            players[record["id"]][r.request_id] = (r.produced_at, r.request_id, record)
    return {p: sorted(rows.values(), key=lambda x: x[:2]) for p, rows in players.items()}


def _expected_history(requests):
    out = set()
    for player, rows in _by_player(requests).items():
        found = [(state, list(run)) for state, run in groupby(rows, lambda r: tuple(r[2][f] for f in STATE_FIELDS))]
        for i, (state, run) in enumerate(found):
            until = found[i + 1][1][0][0] if i + 1 < len(found) else None
            out.add((player, i + 1, *state, run[0][0], until, len(run)))
    return out


def test_history_is_the_same_in_any_order_of_runs(spark, inputs):
    requests = inputs[0]
    expected = _expected_history(requests)
    table = tempfile.mkdtemp(prefix="history-")
    for k in (1, 2, 0, 1):
        got = batch_jobs.merge_history_run(spark, requests.where(F.col("request_id") % 3 == k), table, f"part-{k}")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    again = batch_jobs.merge_history_run(spark, requests.where(F.col("request_id") % 3 == 2), table, "same-rows-once-more")
    assert {tuple(r) for r in again.collect()} == expected


def test_history_does_not_depend_on_slices(spark, inputs):
    states = player_states(inputs[0]).cache()
    expected = _expected_history(inputs[0])
    for seconds in (60, 10**9):
        assert {tuple(r) for r in player_versions(states, seconds).collect()} == expected
    assert player_versions(states.limit(0)).count() == 0


def test_exact_medians_of_any_integers(spark):
    values = {"even": [1, 2, 2**62, 5], "odd": [-(2**40), -3, -3], "one": [7], "hot": [*range(-500, 70_000, 7)] * 2, "wide": [0, 2**33 + 1]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    assert {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()} == {g: statistics.median(v) for g, v in values.items()}
