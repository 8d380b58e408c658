"""Renders pairs of conversations, one preferred over the other, for preference training.

Both conversations of a pair usually begin alike. Their longest common prefix of
turns is rendered once, as the prompt; what follows in each is its completion.
A completion comes with the spans of its text that the model should learn to
produce: what the assistant says and the marker that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_BEGIN, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _common_turns(a: Column, b: Column) -> Column:
    """Number of leading turns that are equal in both arrays; nulls equal nulls."""
    shared = F.least(F.size(a), F.size(b))
    same = F.transform(F.slice(a, 1, shared), lambda turn, i: turn.eqNullSafe(F.get(b, i)))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other > 0, first_other.cast("int") - 1).otherwise(shared)


def _head(turn: Column) -> Column:
    before, after = TURN_BEGIN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Text of an array of (role, text) turns; nulls are rendered as empty."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _said(t))), "")


def learned_spans(turns: Column) -> Column:
    """Where :func:`render` puts what the assistant says: (begin, end) in characters, end excluded."""
    empty = F.expr("cast(array() AS array<struct<begin: int, end: int, learned: boolean>>)")

    def add(spans: Column, turn: Column) -> Column:
        begin = F.coalesce(F.element_at(F.slice(spans, -1, 1), 1)["end"], F.lit(0)) + F.length(_head(turn))
        return F.concat(spans, F.array(F.struct(
            begin.alias("begin"), (begin + F.length(_said(turn))).alias("end"),
            F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False)).alias("learned"))))

    placed = F.aggregate(turns, empty, lambda spans, t: F.when(F.size(spans) > 0, add(spans, t)).otherwise(
        F.array(F.struct(F.length(_head(t)).alias("begin"), (F.length(_head(t)) + F.length(_said(t))).alias("end"),
                         F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")))))
    return F.transform(F.filter(placed, lambda s: s["learned"]), lambda s: F.struct(s["begin"], s["end"]))


def format_preferences(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """Return ``key``, shared_turns, prompt, and text and learned spans of both completions.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of (role, text) in turn
    order. ``usable`` tells whether the pair can train anything: both
    completions hold something to learn, and they differ.

    A null conversation counts as one without turns. If one conversation is a
    prefix of the other, its completion is empty. Rows that repeat or share a
    key are rendered one by one. Other columns are ignored.
    """
    none = F.expr("cast(array() AS array<struct<role: string, text: string>>)")
    both = pairs.select(F.col(key), *(
        F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), none).alias(c)
        for c in ("chosen", "rejected")))
    cut = both.withColumn("shared_turns", _common_turns(F.col("chosen"), F.col("rejected")))
    rest = {c: F.slice(F.col(c), F.col("shared_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    parts = cut.select(key, "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"),
                       *(v.alias(c) for c, v in rest.items()))
    out = parts.select(key, "shared_turns", render(F.col("prompt")).alias("prompt"),
                       *(f(F.col(c)).alias(n) for c in rest for f, n in ((render, c), (learned_spans, f"{c}_learned"))))
    return out.withColumn("usable", (F.size("chosen_learned") > 0) & (F.size("rejected_learned") > 0)
                          & (F.col("chosen") != F.col("rejected")))
