"""Newer answers of the statistics source: merged into the statistics table, and compared with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.stats import add_positive_map, has_null_value
from ladderflow.operators.audit import spread

ENTRY = ("found", "skills", "activities", "captured_at", "attempt")


def _complete(entries: str, value: str) -> Column:
    """Whether a list is there and none of its entries lacks a value."""
    return F.coalesce(~F.exists(entries, lambda e: e[value].isNull()), F.lit(False))


def stored_entries(stats: DataFrame) -> DataFrame:
    """Rows of the statistics table as dated entries; they count as attempt 0."""
    return stats.select("name", F.lit(True).alias("found"), "skills", "activities", "captured_at", F.lit(0).alias("attempt"))


def answered_entries(answers: DataFrame) -> DataFrame:
    """Answers that say something new, as dated entries: complete statistics, or that a name is unknown (without lists)."""
    unknown, found = F.col("http_status") == 404, F.col("http_status") == 200
    return (answers.where(unknown | (found & _complete("skills", "xp") & _complete("activities", "score")))
            .select("name", found.alias("found"), F.when(found, F.col("skills")).alias("skills"),
                    F.when(found, F.col("activities")).alias("activities"), F.col("answered_at").alias("captured_at"), "attempt"))


def latest_entries(entries: DataFrame) -> DataFrame:
    """The latest entry of each name, ties to the higher attempt. Takes earlier results too, so it also merges."""
    latest = F.max_by(F.struct(*ENTRY), F.struct("captured_at", "attempt"))
    return entries.groupBy("name").agg(latest.alias("entry")).select("name", "entry.*")


def statistics_table(entries: DataFrame) -> DataFrame:
    """The entries that lookups can use, shaped as the statistics table; names that vanished are left out."""
    return entries.where("found").select("name", "skills", "activities", "captured_at")


def _dated_maps(entries: DataFrame, prefix: str) -> DataFrame:
    """Each name's sparse maps and their date; entries that a lookup couldn't use are left out."""
    usable = spread(entries).where(~(has_null_value(F.col("skills"), "xp") | has_null_value(F.col("activities"), "score")))
    mapped = add_positive_map(add_positive_map(usable, "skills", "xp", "_sk"), "activities", "score", "_ac")
    return mapped.select("name", F.col("_sk").alias(f"{prefix}_skill"), F.col("_ac").alias(f"{prefix}_activity"),
                         F.unix_micros("captured_at").alias(f"{prefix}_at"))


def player_gains(stats: DataFrame, answers: DataFrame) -> DataFrame:
    """What each player gained per stat between its stored statistics and its latest answer, where that is newer.

    A stat that only one side ranks has a null for the other, and no gain.
    """
    new = latest_entries(answered_entries(answers.where("http_status = 200")))
    both = _dated_maps(stats, "old").join(_dated_maps(new, "new"), "name").where("new_at > old_at")

    def compared(kind: str) -> Column:
        old, new = F.col(f"old_{kind}"), F.col(f"new_{kind}")
        return F.transform(F.array_union(F.map_keys(old), F.map_keys(new)), lambda stat: F.struct(
            F.lit(kind).alias("kind"), stat.alias("stat"), F.try_element_at(old, stat).alias("old_value"), F.try_element_at(new, stat).alias("new_value")))

    gain, days = F.col("new_value") - F.col("old_value"), (F.col("new_at") - F.col("old_at")) / 86_400_000_000
    return (both.select("name", "old_at", "new_at", F.inline(F.concat(compared("skill"), compared("activity"))))
            .select("name", "kind", "stat", "old_value", "new_value", gain.alias("gain"), (gain / days).alias("per_day")))
