"""Scores of undecided players, learned from invented players whose status follows a known rule."""

import datetime as dt
import math
import random

import pytest

from ladderflow.operators.ban_scores import ban_scores

ROUTED = ("player_id long, name string, request_id long, produced_at timestamp, outcome string, reason string, "
          "confirmed_ban long, confirmed_player long, skills map<string,long>, activities map<string,long>")
START = dt.datetime(2026, 11, 2)


def players(rule, n=2200, seed=1):
    """Routed rows of ``n`` invented players, the second half undecided, and who of those ``rule`` bans."""
    rng, rows, hidden = random.Random(seed), [], {}
    for i in range(n):
        skills = {f"skill{k}": int(rng.lognormvariate(12, 2)) + 1 for k in range(20) if rng.random() < 0.9}
        activities = {f"activity{k}": rng.randint(1, 500) for k in range(30) if rng.random() < 0.4}
        banned = rule(skills, activities, rng)
        if i >= n // 2:
            hidden[i] = banned
        flags = ((1, 0) if banned else (0, 1)) if i < n // 2 else rng.choice([(0, 0), (1, 1)])
        rows.append((i, f"p{i}", i, START, "scraped", None, *flags, skills, activities))
    return rows, hidden


def scores(spark, rows):
    return {r.player_id: r.score for r in ban_scores(spark.createDataFrame(rows, ROUTED)).collect()}


@pytest.mark.parametrize("rule", [lambda s, a, _: s.get("skill3", 0) > 2_200_000, lambda s, a, _: a.get("activity7", 0) > 350,
                                  lambda s, a, _: s.get("skill5", 0) > 15_000], ids=["few banned", "activity", "few genuine"])
def test_one_telling_stat_orders_the_undecided(spark, rule):
    rows, hidden = players(rule)
    got = scores(spark, rows)
    assert got.keys() == hidden.keys() and all(0 <= s <= 1 for s in got.values())
    pairs = [got[b] > got[g] for b in hidden if hidden[b] for g in hidden if not hidden[g]]
    assert sum(pairs) >= 0.95 * len(pairs) > 0


def test_statistics_that_say_nothing_give_the_banned_share(spark):
    rows, hidden = players(lambda s, a, rng: rng.random() < 0.12)
    got = scores(spark, rows)
    share = sum(r[6] for r in rows[:1100]) / 1100
    loss = lambda p: -sum(math.log(p(i) if banned else 1 - p(i)) for i, banned in hidden.items())
    assert loss(got.get) <= 1.1 * loss(lambda _: share)


def test_latest_flags_and_statistics_count(spark):
    rows, _ = players(lambda s, a, _: s.get("skill3", 0) > 1_000_000)
    later = START + dt.timedelta(days=1)
    same = [(5000 + i, f"q{i}", 5000 + i, START, "scraped", None, 0, 0, {"skill3": 5_000_000}, {}) for i in range(2)]
    # One was settled before; a failed lookup brought its newer flags. An invalid message counts for nothing.
    changed = [(6000, "old", 6000, START, "scraped", None, 1, 0, {"skill3": 5_000_000}, {}),
               (6000, "new", 6001, later, "not_found", None, 0, 0, None, None),
               (None, None, 6002, later, "failed", "invalid", None, None, None, None),
               (6003, "unseen", 6003, later, "not_found", None, 0, 0, None, None),
               (6004, "bare", 6004, later, "scraped", None, None, None, {}, {})]
    frame = spark.createDataFrame(rows + same + changed, ROUTED)
    got = {r.player_id: (r.name, r.score) for r in ban_scores(frame).where("player_id >= 5000").collect()}
    assert got.keys() == {5000, 5001, 6000, 6004} and got[6000][0] == "old"
    assert got[5000][1] == got[5001][1] == got[6000][1] > 0.5 > got[6004][1]
    with pytest.raises(ValueError, match="0 banned"):
        ban_scores(frame.where("confirmed_ban = 0"))
