"""Order-dependent numbering that stays distributed when one group is huge.

A plain ``row_number()`` or ``rank()`` over ``Window.partitionBy(group)`` sorts a
whole group inside one task, so a hot group (one worker, one skill, one topic
partition) becomes a single straggler or an out-of-memory task. The helpers
here split each group into ordered buckets, count the buckets, turn the counts
into offsets with a window over the (small) bucket table, and number rows
within each bucket. Every window then holds at most one bucket of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.operators.lookup import DEFAULT_HOT_SHARE, skew_safe_join
from ladderflow.session import materialize


def ordinals(df: DataFrame, group: list[str], order: list[str], out: str,
             start: int = 1, bucket: Column | None = None, bucket_bits: int = 16) -> DataFrame:
    """Number rows 1, 2, ... (or from ``start``) within each group, gap-free, by ``order``.

    ``order`` must be unique within a group, and ``bucket`` must be monotone in
    ``order`` (by default the first order column shifted right by
    ``bucket_bits``, which bounds each bucket to 2**bucket_bits order values).
    """
    bcol = bucket if bucket is not None else F.shiftright(F.col(order[0]), bucket_bits)
    within = Window.partitionBy(*group, "_bkt").orderBy(*order)
    numbered = df.withColumn("_bkt", bcol).withColumn("_rn", F.row_number().over(within))
    # Bucket sizes come from the numbered rows, which are already clustered by
    # bucket: the input is computed and shuffled once for both uses.
    counts = numbered.groupBy(*group, "_bkt").agg(F.max("_rn").alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bkt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, [*group, "_bkt"])
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1 + start).cast("bigint"))
            .drop("_bkt", "_rn", "_off"))


def _value_bucket(v: Column) -> Column:
    """Monotone bucket of a numeric value: 16 buckets per power of two."""
    return (F.when(v > 0, F.floor(F.log2(v) * 16))
            .when(v == 0, F.lit(-1))
            .otherwise(-2 - F.floor(F.log2(-v) * 16))).cast("int")


def rank_desc(df: DataFrame, group: list[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + number of rows in the group with a strictly greater value.

    Ties share a rank and the next rank skips, as SQL ``rank()`` over a
    descending order. Ties are first collapsed into counts per distinct value,
    then ranks come from bucket offsets plus a window inside each value bucket.
    The ranks join back on (group, value) with hot pairs salted.
    """
    distinct = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_ties"))
    distinct = distinct.withColumn("_bkt", _value_bucket(F.col(value)))
    per_bucket = distinct.groupBy(*group, "_bkt").agg(F.sum("_ties").alias("_bn"))
    higher = Window.partitionBy(*group).orderBy(F.desc("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(*group, "_bkt", F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_above"))
    inside = Window.partitionBy(*group, "_bkt").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (distinct.withColumn("_gt", F.coalesce(F.sum("_ties").over(inside), F.lit(0)))
              .join(above, [*group, "_bkt"])
              .select(*group, value, (1 + F.col("_above") + F.col("_gt")).cast("bigint").alias(out)))
    # The tie counts are the key frequencies: popular (group, value) pairs come
    # from them without another pass over the rows.
    total = distinct.agg(F.sum("_ties")).scalar()
    hot = distinct.where(F.col("_ties") >= total * F.lit(DEFAULT_HOT_SHARE)).select(*group, value)
    return skew_safe_join(df, ranked, [*group, value], how="inner", hot=hot)


def running_max_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
                       bucket_bits: int = 16) -> DataFrame:
    """Add the greatest ``value`` among earlier rows of the group (by ``order``), null for the first.

    Buckets of 2**bucket_bits order values get their maxima, a window over the
    bucket table carries the maximum of all earlier buckets, and a window within
    each bucket carries the rest.
    """
    inside = Window.partitionBy(*group, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    marked = (df.withColumn("_bkt", F.shiftright(F.col(order), bucket_bits))
              .withColumn("_inside", F.max(value).over(inside)))
    bucket_max = marked.groupBy(*group, "_bkt").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(*group, "_bkt", F.max("_bmax").over(earlier).alias("_carry"))
    return (marked.join(carried, [*group, "_bkt"])
            .withColumn(out, F.greatest(F.col("_carry"), F.col("_inside")))
            .drop("_bkt", "_carry", "_inside"))


def exact_medians(df: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """One row per group with the exact median of ``value`` (integers); for an even count the mean of the two middle ones.

    The middle values are found 16 bits at a time, from the highest: values are counted
    by their leading bits, and only those that share them with a middle value are
    looked at further. No task ever holds more than 2**16 counts of a group.
    """
    ties = materialize(df.groupBy(*group, F.col(value).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    n = F.sum("_n")
    middle = (ties.groupBy(*group).agg(F.array(F.floor((n - 1) / 2), F.floor(n / 2)).alias("_places"))
              .select(*group, F.posexplode("_places").alias("_side", "_place")))
    here = Window.partitionBy(*group, "_side").orderBy("_lead").rowsBetween(Window.unboundedPreceding, -1)
    for bits in (48, 32, 16, 0):
        keys = [*group] if bits == 48 else [*group, "_lead"]
        among = (ties if bits == 48 else ties.withColumn("_lead", F.shiftright("_v", bits + 16))).join(middle, keys)
        counted = (among.groupBy(*group, "_side", "_place", F.shiftright("_v", bits).alias("_next")).agg(F.sum("_n").alias("_n"))
                   .withColumnRenamed("_next", "_lead").withColumn("_below", F.coalesce(F.sum("_n").over(here), F.lit(0))))
        middle = (counted.where((F.col("_below") <= F.col("_place")) & (F.col("_place") < F.col("_below") + F.col("_n")))
                  .select(*group, "_side", (F.col("_place") - F.col("_below")).alias("_place"), "_lead"))
    return middle.groupBy(*group).agg(F.avg("_lead").alias(out))
