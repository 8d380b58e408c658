"""Turning a list of names into new player requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.json_codec import to_json_bytes
from ladderflow.operators.ordering import ordinals
from ladderflow.schemas import PLAYER_FIELDS


def seed_players(roster: DataFrame) -> DataFrame:
    """One player record per roster row: id is the 1-based rank by ``seq`` without gaps.

    Names are copied exactly; both dates are the empty string and the five
    flags and labels are 0. Repeated names are all kept. Ids come from bucketed
    counts over ``seq``, so the list is never funnelled through one task.
    """
    numbered = ordinals(roster.select("seq", "name"), [], ["seq"], "id")
    zero = F.lit(0).cast("bigint")
    return numbered.select(
        "id", "name", F.lit("").alias("created_at"), F.lit("").alias("updated_at"),
        zero.alias("possible_ban"), zero.alias("confirmed_ban"), zero.alias("confirmed_player"),
        zero.alias("label_id"), zero.alias("label_jagex"))


def player_messages(players: DataFrame) -> DataFrame:
    """Each player record as one UTF-8 JSON message (``value``), nulls written out."""
    return players.select("id", to_json_bytes(F.struct(*PLAYER_FIELDS)).alias("value"))
