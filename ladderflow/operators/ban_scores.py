"""How likely a player belongs among the banned, learned from the statistics of banned and genuine players.

Each stat is cut at the values that tell the two kinds apart. A cut is made only where it
explains more about who is banned than it takes to state the cut itself, so statistics that
say nothing leave every player with the overall share of banned players. A logistic
regression weighs the cuts against each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.session import materialize

STEPS_PER_DOUBLING = 1024
LEVELS = 4


def rated_players(routed: DataFrame) -> DataFrame:
    """Per scraped player: id, name, ``banned`` (1 or 0; null while undecided) and a step per positive stat.

    Flags come from the player's latest valid request, name and statistics from its latest
    scraped one. A step is a range of values, less than a thousandth wide.
    """
    when = F.struct("produced_at", "request_id")
    latest = F.max_by(F.struct("name", "skills", "activities"), F.when(F.col("outcome") == "scraped", when))
    players = (routed.where(~F.col("reason").eqNullSafe("invalid")).groupBy("player_id")
               .agg(F.max_by(F.struct("confirmed_ban", "confirmed_player"), when).alias("flags"), latest.alias("found"))
               .where("found IS NOT NULL"))
    ban, genuine = F.col("flags.confirmed_ban") == 1, F.col("flags.confirmed_player") == 1

    def steps(kind: str, stats: str) -> Column:
        named = F.transform_keys(stats, lambda stat, _: F.concat(F.lit(f"{kind} "), stat))
        return F.transform_values(named, lambda _, value: F.floor(F.log2(value) * STEPS_PER_DOUBLING).cast("int"))

    return players.select("player_id", "found.name", F.when(ban & ~genuine, 1.0).when(genuine & ~ban, 0.0).alias("banned"),
                          F.map_concat(steps("skill", "found.skills"), steps("activity", "found.activities")).alias("stats"))


def _nats(banned: np.ndarray, genuine: np.ndarray) -> np.ndarray:
    """What it takes to state who is banned among so many players, in nats."""
    total = banned + genuine
    return sum(-n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in (banned, genuine))


def telling_cuts(banned: np.ndarray, genuine: np.ndarray, cost: float, levels: int = LEVELS) -> list[int]:
    """Places at which to cut the ordered counts so that each cut saves more than ``cost`` nats."""
    if levels == 0 or len(banned) < 2:
        return []
    low = banned.cumsum()[:-1], genuine.cumsum()[:-1]
    all_of = banned.sum(), genuine.sum()
    saved = _nats(*all_of) - _nats(*low) - _nats(all_of[0] - low[0], all_of[1] - low[1])
    at = int(saved.argmax()) + 1
    if saved[at - 1] <= cost:
        return []
    return [*telling_cuts(banned[:at], genuine[:at], cost, levels - 1), at,
            *(at + cut for cut in telling_cuts(banned[at:], genuine[at:], cost, levels - 1))]


def stat_cuts(settled: DataFrame, banned: int, genuine: int) -> DataFrame:
    """The telling cuts (stat, step) of every stat; players without a stat stand below all who have it.

    Players are counted per stat and step first, so a task sees the counts of one stat, never its players.
    """
    counts = materialize(settled.select("banned", F.explode("stats").alias("stat", "step")).groupBy("stat", "step").agg(
        F.sum("banned").alias("banned"), F.sum(1 - F.col("banned")).alias("genuine")), "stat_counts")
    cost = math.log(max(1, counts.count())) + math.log(banned + genuine) / 2

    def cut(of_stat: pd.DataFrame) -> pd.DataFrame:
        of_stat = of_stat.sort_values("step")
        sides = [np.concatenate([[total - of_stat[kind].sum()], of_stat[kind]]) for kind, total in (("banned", banned), ("genuine", genuine))]
        places = telling_cuts(*sides, cost)
        return pd.DataFrame({"stat": of_stat.stat.iloc[0], "step": of_stat.step.to_numpy()[np.array(places, int) - 1]})

    return counts.groupBy("stat").applyInPandas(cut, "stat string, step int")


def ban_scores(routed: DataFrame) -> DataFrame:
    """One row per scraped player whose status is undecided: player_id, name and score, the chance that it is banned.

    A player is settled if exactly one of confirmed_ban and confirmed_player is 1. Without
    settled players of both kinds there is nothing to learn from, which is an error.
    """
    players = materialize(rated_players(routed), "rated_players")
    settled, undecided = players.where("banned IS NOT NULL"), players.where("banned IS NULL")
    banned, genuine = settled.agg(F.count_if(F.col("banned") == 1), F.count_if(F.col("banned") == 0)).first()
    if not banned or not genuine:
        raise ValueError(f"scores need banned and genuine players to learn from; found {banned} banned and {genuine} genuine")
    cuts = sorted(map(tuple, stat_cuts(settled, banned, genuine).collect()))
    if not cuts:
        return undecided.select("player_id", "name", F.lit(banned / (banned + genuine)).alias("score"))
    stated = F.array(*(F.struct(F.lit(stat).alias("stat"), F.lit(step).alias("step")) for stat, step in cuts))
    reached = F.transform(stated, lambda cut: F.coalesce(F.try_element_at("stats", cut["stat"]) >= cut["step"], F.lit(False)).cast("double"))
    model = LogisticRegression(labelCol="banned", regParam=1 / (banned + genuine)).fit(
        settled.select("banned", array_to_vector(reached).alias("features")))
    scored = model.transform(undecided.select("player_id", "name", array_to_vector(reached).alias("features")))
    return scored.select("player_id", "name", vector_to_array("probability")[1].alias("score"))
