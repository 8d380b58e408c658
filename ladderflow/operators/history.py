"""Dated versions of what requests say about a player: name, ban flags and labels.

A version is a longest run of a player's consecutive requests, by time, that agree.
Requests are compared within slices of time first, so that a player with many
requests is spread over tasks; one row per player and slice then tells where a run
goes on in the next slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.operators.audit import valid_requests

STATE_FIELDS = ("name", "possible_ban", "confirmed_ban", "confirmed_player", "label_id", "label_jagex")
SLICE_SECONDS = 3600


def player_states(requests: DataFrame) -> DataFrame:
    """What each distinct valid request says about its player."""
    return valid_requests(requests).select("id", "produced_at", "request_id", *STATE_FIELDS)


def player_versions(states: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The versions of every player in ``states`` (from :func:`player_states`; repeated rows count once).

    ``version`` numbers a player's versions from 1. ``valid_to`` is the start of the
    next version, null for the last. The result doesn't depend on ``slice_seconds``.
    """
    rows = states.distinct().select("id", F.floor(F.unix_micros("produced_at") / (slice_seconds * 1_000_000)).alias("slice"),
                                    "produced_at", "request_id", F.struct(*STATE_FIELDS).alias("state"))
    inside = Window.partitionBy("id", "slice").orderBy("produced_at", "request_id")
    begins = F.coalesce(F.lag("state").over(inside) != F.col("state"), F.lit(True))
    runs = (rows.withColumn("begins", begins.cast("bigint")).withColumn("run", F.sum("begins").over(inside))
            .groupBy("id", "slice", "run", "state").agg(F.min("produced_at").alias("since"), F.count("*").alias("n")))

    slices = runs.groupBy("id", "slice").agg(F.min_by("state", "run").alias("opens"), F.max_by("state", "run").alias("closes"),
                                             F.max("run").alias("runs"))
    by_time = Window.partitionBy("id").orderBy("slice")
    goes_on = F.coalesce(F.lag("closes").over(by_time) == F.col("opens"), F.lit(False)).cast("bigint")
    # Versions that began before the slice, less one if its first run belongs to the last of them.
    shift = (slices.withColumn("goes_on", goes_on)
             .withColumn("shift", F.sum(F.col("runs") - F.col("goes_on")).over(by_time) - F.col("runs"))
             .select("id", "slice", "shift"))

    # A run tells its own version when it began, and the version before when it ended.
    own = F.struct((F.col("run") + F.col("shift")).alias("version"), F.col("since").alias("valid_from"),
                   F.lit(None).cast("timestamp").alias("valid_to"), "state", "n")
    before = F.struct((F.col("run") + F.col("shift") - 1).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
                      F.col("since").alias("valid_to"), F.lit(None).alias("state"), F.lit(0).cast("bigint").alias("n"))
    return (runs.join(shift, ["id", "slice"]).select("id", F.inline(F.array(own, before))).where("version > 0")
            .groupBy("id", "version")
            .agg(F.max("state").alias("state"), F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"),
                 F.sum("n").alias("requests"))
            .select("id", "version", "state.*", "valid_from", "valid_to", "requests"))
