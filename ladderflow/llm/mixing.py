"""Mixes documents of many sources so that each source meets a target number of words.

Every document of a source is wanted ``target / size`` times, a number that is
rarely whole. The whole part is taken outright. The fractions are rounded
together by pivotal duels: two documents' fractions are combined, and a random
draw moves mass from one to the other until one of them is 0 or 1. That one is
decided; the other goes on to the next duel. Each document keeps its expected
number of copies, and the total stays within one document of the wanted total.

Duels run as a reduction tree. Documents of a source are grouped by length
class and a hash of their id into small groups; each group is folded in one
row, and its one undecided document moves up a level, until one is left per
source. Duels between documents of like length keep the number of words, not
only of documents, near the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
GROUP = 64

# One duel of the undecided document s.left with x. The draw depends only on the two
# documents, so reruns agree. Below a joint mass of 1 the loser is dropped and the
# winner carries the sum; from 1 on the winner is taken and the loser carries the rest.
_MASS = "(s.left.p + x.p)"
_DRAW = "(shiftrightunsigned(xxhash64(s.left.id, x.id, {seed}), 11) / 9007199254740992D)"
_WINS = f"({_DRAW} * if({_MASS} < 1, {_MASS}, 2 - {_MASS}) < if({_MASS} < 1, s.left.p, 1 - x.p))"
_STAYS = f"(({_MASS} < 1) = {_WINS})"
_DUELS = f"""
aggregate(slice(units, 2, size(units)),
  named_struct('left', units[0], 'done', filter(units, u -> false)),
  (s, x) -> named_struct(
    'left', named_struct('size', if({_STAYS}, s.left.size, x.size), 'id', if({_STAYS}, s.left.id, x.id),
                         'p', {_MASS} - if({_MASS} < 1, 0D, 1D)),
    'done', concat(s.done, array(named_struct('size', if({_STAYS}, x.size, s.left.size),
                                              'id', if({_STAYS}, x.id, s.left.id),
                                              'p', if({_MASS} < 1, 0D, 1D))))))
"""


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Return source, source_size and target for the rows (source, size).

    All words are shared out by weight; the weights repeat over the sources in
    code point order, null last. A target stops at ``max_repeat`` times its
    source's size, and what it would have had beyond is shared out again.
    """
    order = F.col("source").asc_nulls_last()
    # One row per source. With targets min(weight * level, cap), the level is the greatest
    # of those found by taking the sources as capped one after another, least cap first.
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("turn", (F.row_number().over(Window.orderBy(order)) - 1) % len(weights))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat))))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), order)
    every = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", (F.sum("source_size").over(every) - capped) / open_weight)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT, seed: int = 0) -> DataFrame:
    """Return doc_id, source, size, source_size, target, copies and taken (words) of every document.

    No document is taken more than ``max_repeat`` times. The same documents and
    seed give the same mix, however they are partitioned.

    A null or empty text has size 0 and adds no words. A null source is a source
    of its own. Rows that share a doc_id are rounded one by one. Columns other
    than doc_id, source and text are ignored.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    targets = materialize(source_targets(sizes, weights, max_repeat), "mix_targets")
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (sizes.join(targets.select(F.col("source").alias("of"), (wanted - F.floor(wanted)).alias("p")),
                        F.col("source").eqNullSafe(F.col("of")))
             .select("source", F.struct("size", F.col("doc_id").alias("id"), "p").alias("unit"))
             .withColumn("band", F.floor(4 * F.log2(F.col("unit.size") + 1)).cast("int"))
             .withColumn("slot", F.xxhash64("unit.id", F.lit(seed))))
    fullest = units.groupBy("source", "band").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, fullest) / GROUP)))
    step = int(math.log2(GROUP))
    done = []
    while True:
        keys = ["source", "band", F.expr(f"slot & {2**bits - 1}").alias("slot")] if bits is not None else ["source"]
        units = materialize(
            units.groupBy(*keys).agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
            .select(*(k if isinstance(k, str) else "slot" for k in keys),
                    F.expr(_DUELS.format(seed=f"{seed}L")).alias("s")), "mix_duels")
        done.append(units.select("source", F.explode("s.done").alias("unit")))
        if bits is None:
            break
        units = units.withColumn("unit", F.col("s.left"))
        bits = max(0, bits - step) if bits else None
    last = F.col("s.left")
    draw = F.shiftrightunsigned(F.xxhash64(last["id"], F.lit(seed)), 11) / F.lit(2.0**53)
    decided = units.select("source", last.withField("p", (draw < last["p"]).cast("double")).alias("unit"))
    for part in done:
        decided = decided.unionByName(part)
    copies = (F.floor(wanted) + F.col("unit.p")).cast("int")
    return (decided.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("unit.id").alias("doc_id"), "source", F.col("unit.size").alias("size"), "source_size",
                    "target", copies.alias("copies"), (copies * F.col("unit.size")).alias("taken")))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every document repeated as often as :func:`mix` takes it, columns unchanged.

    Of rows that share a doc_id, or have none, each is repeated as often as the most taken one.
    """
    copies = mix(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_of")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*(docs[c] for c in docs.columns)))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix of all documents takes each of them."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
