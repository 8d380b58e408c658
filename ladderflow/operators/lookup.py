"""Keyed lookups that survive hot keys.

Requests follow a steep popularity curve: one player can account for a large
share of all messages. A sort-merge join on the player name would send all of
that player's rows to one task. :func:`skew_safe_join` finds the hot keys with
a map-side-combined count, spreads each hot key's left rows over several salt
values and replicates only the matching right rows, so no task receives more
than a slice of a hot key. The hot-key list is bounded by ``1 / share`` rows by
construction, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.005


def hot_keys(df: DataFrame, keys: list[str], share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows: at most ``1 / share`` rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    total = counts.agg(F.sum("_key_rows")).scalar()
    return counts.where(F.col("_key_rows") >= total * F.lit(share)).select(*keys)


def salt_count(df: DataFrame) -> int:
    """Salts per hot key: one per shuffle partition, so a hot key spans them all."""
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(2, int(n))
    except ValueError:
        return 200


def skew_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
                   share: float = DEFAULT_HOT_SHARE, salt_by: list[str] | None = None,
                   salts: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``keys``, salting the hot keys of ``left``.

    ``right`` must hold at most one row per key (a lookup table); ``how`` is
    ``left`` or ``inner``. Left rows of a hot key get a salt from a hash of
    ``salt_by`` (all columns by default), which is deterministic so recomputed
    partitions after an executor loss give the same rows. Right rows of hot
    keys are copied once per salt; that copy is bounded by the hot-key count.

    ``hot`` may supply the hot keys (at most ``1 / share`` rows) from a cheaper
    source than ``left`` itself, such as raw messages; which keys are salted
    never changes the result, only how evenly the work spreads.
    """
    n = salts or salt_count(left)
    hot_list = hot if hot is not None else hot_keys(left, keys, share)
    hot = F.broadcast(hot_list.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    hash_cols = [F.col(c) for c in (salt_by or left.columns)]
    # Null keys never match but would all hash to one partition: spread them too.
    spread = F.col("_hot").isNotNull()
    for k in keys:
        spread = spread | F.col(k).isNull()
    left_salted = (left.join(hot, keys, "left")
                   .withColumn("_salt", F.when(spread, F.pmod(F.xxhash64(*hash_cols), F.lit(n)).cast("int"))
                               .otherwise(F.lit(0)))
                   .drop("_hot"))
    right_salted = (right.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return left_salted.join(right_salted, [*keys, "_salt"], how).drop("_salt")


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after counting it: within ``max_rows`` it is hinted for
    broadcast, beyond that it is returned as is and joins shuffle normally."""
    return F.broadcast(df) if df.count() <= max_rows else df
