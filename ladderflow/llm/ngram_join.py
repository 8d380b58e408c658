"""Finds documents that share most of their word n-grams (Jaccard similarity of shingle sets).

All shingles have one global order, frequent ones last. Two sets that are similar
enough share a shingle among the first few of both, their prefixes; only documents
that do are compared, first by a small sketch of each set. Sketches say little about
long documents, whose prefixes are therefore lengthened: one that is ``l - 1`` shingles
longer must share ``l`` of them. By how much follows from a document's estimated cost, the
number of documents that its own prefix would have it compared with: expensive ones
must show more common shingles before their whole texts are fetched and compared.
Where two similar sets differ in size, more must be shared than the smaller alone would
allow, so the smaller one has a shared shingle even earlier. Hence documents that consist largely of
one passage, but have too much text of their own to link, don't meet through the passage.

The result is a class per document, so not every pair needs a comparison. Documents
with equal sets are one. Those that share a prefix shingle are first compared with two
leaders, which joins nearly all of a group of near copies; what is then in different
classes although it shares a prefix shingle is compared pair by pair. No link between
classes is lost, and a large group is never expanded into all of its pairs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm.components import connected
from ladderflow.llm.shingles import shingle_sets
from ladderflow.session import materialize, stored_meanwhile

COUNTED_SHINGLES = 4_000_000
LISTED_SHINGLES = 4_000_000
LEAST_FREQUENT = 8
LEADERS = 8
CANDIDATES_PER_SHINGLE = 4
SKETCH_BITS = 1024
SIGNATURE = "doc_id bigint, n_shingles bigint, print binary, sketch array<bigint>, prefix array<bigint>"


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (text.as_py() for text in batch.column("text"))


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once, and how often; sorts ``values`` in place, as copies of so many would fill the memory."""
    values.sort()
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
    return values[first], last - first + 1


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents have, sorted, and about how many documents those are.

    Every document is counted, with all of its shingles. A shingle is reported where several documents of a few
    million shingles have it, so counts are lower bounds; they only decide the order of
    shingles, never a result. How often a shingle must occur follows from how many were
    counted, so that at most ``LISTED_SHINGLES`` reach the driver, whatever the size of the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(COUNTED_SHINGLES, np.uint64), 0

        def often(counted: np.ndarray) -> pa.RecordBatch:
            found, times = _repeated(counted)
            shingles = np.append(found, np.uint64(0)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(shingles, mask=np.arange(len(shingles)) == len(shingles) - 1),
                                               pa.array(np.append(times, len(counted)))], ["shingle", "n"])

        for batch in batches:
            for found in shingle_sets(_texts(batch), words):
                if size and size + len(found) > len(held):
                    yield often(held[:size])
                    size = 0
                if len(found) > len(held):
                    yield often(found)
                    continue
                held[size : size + len(found)] = found
                size += len(found)
        if size:
            yield often(held[:size])

    counted = materialize(docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(
        F.sum("n").alias("n")).where(F.col("shingle").isNull() | (F.col("n") >= LEAST_FREQUENT)), "shingle_counts")
    # The row without a shingle holds how many were counted.
    total = counted.where("shingle IS NULL").agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("shingle").isNotNull() & (F.col("n") >= total / LISTED_SHINGLES)).toPandas()
    shingles = found.shingle.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.n.to_numpy(np.int64)[order]


def _spare(n: int, percent: int) -> int:
    """How many of its ``n`` shingles a set can have for itself and still link."""
    return n - -(-percent * n // 100)


def _ranked(found: np.ndarray, often: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The shingles ``found`` in their global order."""
    if not len(often) or not len(found):
        return found
    at = np.minimum(np.searchsorted(often, found), len(often) - 1)
    return found[np.argsort(np.where(often[at] == found, times[at], 0), kind="stable")]


def signatures(docs: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per document its set's size, fingerprint, sketch and prefix; ``frequent`` holds :func:`frequent_shingles`.

    The sketch has a bit for every hash value modulo its length, set if an odd number
    of shingles fall there: two sets differ in at least as many shingles as their sketches in bits.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, sketches, prefixes = [], [], [], []
            for found in shingle_sets(_texts(batch), words):
                n = len(found)
                sizes.append(n)
                prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                odd = np.bincount((found % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                prefixes.append(_ranked(found, *frequent.value)[: _spare(n, percent) + 1].view(np.int64).copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))], [c.split()[0] for c in SIGNATURE.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE)


def longer_prefixes(texts: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Return id, more and the prefix with ``more`` shingles than needed, for the rows (id, text, more)."""
    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [_ranked(found, *frequent.value)[: _spare(len(found), percent) + 1 + more].view(np.int64).copy()
                        for found, more in zip(shingle_sets(_texts(batch), words), batch.column("more").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("more"), pa.array(prefixes, pa.list_(pa.int64()))], ["id", "more", "prefix"])

    return texts.select("id", "more", "text").mapInArrow(lengthen, "id bigint, more int, prefix array<bigint>")


def _short_sketch_length(percent: int) -> int:
    """Numbers of 64 bits in a sketch that still tells unrelated sets of about a thousand shingles apart."""
    length = SKETCH_BITS // 64
    while length > 1 and 32 * length * (100 + percent) >= 4096 * (100 - percent):
        length //= 2
    return length


def _shortened(sketch: str, length: int) -> Column:
    """The sketch with only ``length`` numbers: its hash values modulo fewer bits."""
    return F.array(*(functools.reduce(Column.bitwiseXOR, (F.col(sketch)[i] for i in range(first, SKETCH_BITS // 64, length)))
                     for first in range(length)))


def _alike(a: str, b: str, n: str, m: str, percent: int, length: int = SKETCH_BITS // 64) -> Column:
    """Whether the sketches ``a`` and ``b`` of sets with ``n`` and ``m`` shingles leave room for a link."""
    differ = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(length))
    return differ * (100 + percent) <= (100 - percent) * (F.col(n) + F.col(m))


def _similar(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough: by sketch, by longer prefix, then by whole text."""
    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, its = None, None
        for part in parts:
            keep = []
            sets = shingle_sets(part.text_b, words)
            for a, text, other in zip(part.a, part.text_a, sets, strict=True):
                if a != leader:
                    leader, its = a, next(shingle_sets([text], words))
                shared = len(np.intersect1d(its, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(its) + len(other) - shared))
            yield part.loc[keep, ["a", "b"]]

    with ExitStack() as steps:
        maybe = _keep(steps, pairs.join(side(docs, "a", "n_shingles", "sketch", "more"), "a").join(side(docs, "b", "n_shingles", "sketch", "more"), "b")
                      .where(_alike("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b", percent))
                      .select("a", "b", F.least("more_a", "more_b").alias("more")), "pairs")
        long = maybe.where("more > 0")
        wanted = long.select(F.explode(F.array("a", "b")).alias("id"), "more").groupBy("id").agg(F.max("more").alias("more"))
        longer = _keep(steps, longer_prefixes(texts.join(wanted, "id"), words, percent, frequent), "longer_prefixes")
        both = long.join(side(longer, "a", "prefix", "more"), "a").join(side(longer, "b", "prefix", "more"), "b")
        common = F.array_intersect(*(F.slice(f"prefix_{x}", F.lit(1), F.size(f"prefix_{x}") - F.col(f"more_{x}") + F.col("more")) for x in "ab"))
        left = _keep(steps, maybe.join(both.where(F.size(common) <= F.col("more")).select("a", "b"), ["a", "b"], "left_anti"), "pairs")
        needed_texts = _keep(steps, texts.join(left.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "pair_texts")
        return materialize(left.join(side(needed_texts, "b", "text"), "b").join(side(needed_texts, "a", "text"), "a")
                           .select("a", "b", "text_a", "text_b").mapInPandas(compare, "a bigint, b bigint"), "links")


def _keep(steps: ExitStack, table: DataFrame, name: str) -> DataFrame:
    """``table`` as stored until ``steps`` ends."""
    return steps.enter_context(stored_meanwhile(table, name))


def _close(n: Column, m: Column, percent: int) -> Column:
    return (100 * n >= percent * m) & (100 * m >= percent * n)


def _more(percent: int) -> Column:
    """By how much a set's prefix is lengthened: only if a quarter of the sketch's bits may differ in a link, and by its ``cost``."""
    n = F.col("n_shingles")
    needed = F.expr(f"({percent} * n_shingles + 99) div 100")
    extra = F.when(8 * n * (100 - percent) > SKETCH_BITS * (100 + percent), F.least(n - needed, needed - 1)).otherwise(0)
    return F.least(extra, F.floor(F.col("cost") / CANDIDATES_PER_SHINGLE)).cast("int")


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix shingles that several sets have, a row for each of those sets; ``df`` is how many they are."""
    # ``early``: the place is one where a set shares a shingle with any similar set that is not smaller.
    common = F.expr(f"({2 * percent} * n + {99 + percent}) div {100 + percent}")
    listed = sets.select("id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle")).select(
        "id", "n", "shingle", (F.col("place") <= F.col("n") - common).alias("early"))
    several = materialize(listed.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1"), "shared_shingles")
    return listed.join(several, "shingle")


def _with_leaders(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each shingle's two leaders with the other documents that have it.

    One leader is the document that shares most with others: an edit takes away shingles that others have,
    so the least edited of many near copies links with most of them. The other one differs
    by shingle, so that near copies which don't link with the first do with another.
    """
    order = F.hash("id", F.pmod("shingle", F.lit(LEADERS)))
    leaders = materialize(shared.join(members.select("id", "cost"), "id").groupBy("shingle").agg(
        F.max(F.struct("cost", "id", "n")).alias("central"), F.min(F.struct(order, "id", "n")).alias("other")).select(
        "shingle", F.explode(F.array_distinct(F.array(*(F.struct(F.col(f"{x}.id").alias("leader"), F.col(f"{x}.n").alias("leader_n"))
                                                        for x in ("central", "other"))))).alias("one")).select("shingle", "one.*"), "leaders")
    return shared.join(leaders, "shingle").where((F.col("id") != F.col("leader")) & _close(F.col("n"), F.col("leader_n"), percent)).select(
        F.col("leader").alias("a"), F.col("id").alias("b")).distinct()


def _mixed(shared: DataFrame, joined: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The rows of those shingles that documents of different classes share; ``main`` is a shingle's largest class.

    Near copies share many shingles: of those with the same list of documents, one is enough.
    """
    placed = shared.select("shingle", "id", "n", "early").join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    hashes = ("hash_0", "hash_1")
    with stored_meanwhile(placed, "placed") as placed:
        mixed = materialize(
            placed.groupBy("shingle", "component").agg(F.count("*").alias("rows"), *(F.bit_xor(F.xxhash64("id", "early", F.lit(h))).alias(h) for h in hashes),
                                                  F.max("early").alias("early"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("classes"), F.max("early").alias("early"),
                                    *(F.bit_xor(h).alias(h) for h in hashes))
            .where("classes > 1 AND early").groupBy(*hashes).agg(F.min(F.struct("shingle", "main")).alias("one")).select("one.*"), "mixed")
        # A row for every shingle: a short sketch rules out most pairs here, the whole one is compared once per pair.
        sketch = _shortened("sketch", _short_sketch_length(percent)).alias("sketch")
        return materialize(placed.join(mixed, "shingle").join(members.select("id", sketch), "id"), "mixed")


def _meet(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different classes that share a shingle, which the smaller one has early."""
    larger = larger.select("shingle", F.col("id").alias("x"), F.col("n").alias("m"), F.col("component").alias("c"), F.col("sketch").alias("its"))
    return smaller.where("early").join(larger, "shingle").where(
        (F.col("component") != F.col("c")) & (F.col("n") <= F.col("m")) & _close(F.col("n"), F.col("m"), percent)
        & _alike("sketch", "its", "n", "m", percent, _short_sketch_length(percent))).select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))


def _between(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs that may link two classes: a shingle's rows outside its largest class meet all the rows."""
    main, other = rows.where("component = main"), rows.where("component <> main")
    return _meet(other, rows, percent).union(_meet(main, other, percent)).distinct()


def group_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents link if 100 * shared >= percent * all of their distinct shingles of
    ``words`` words. component_id is the smallest doc_id reachable by links.

    A text with fewer words is one shingle. A null or empty text, or one of white
    space, has none and links with nothing. Repeated rows are copies of each other.
    Other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    with ExitStack() as steps:
        with ExitStack() as wide:
            with stored_meanwhile(signatures(docs, words, percent, frequent), "signatures") as signed:
                prints = materialize(signed.select("doc_id", "n_shingles", "print"), "prints")
                sets = _keep(wide, signed.where("n_shingles > 0").groupBy("print").agg(
                    F.min_by(F.struct("n_shingles", "sketch", "prefix"), "doc_id").alias("s"), F.min("doc_id").alias("id"), F.count("*").alias("copies"))
                    .select("print", "id", "copies", "s.*"), "signatures")
            distinct = materialize(sets.drop("prefix"), "distinct_sets")
            shared = _keep(steps, _postings(sets, percent), "postings")
        cost = shared.groupBy("id").agg(F.sum(F.col("df") - 1).alias("cost"))
        members = _keep(steps, distinct.join(cost, "id").select("id", "n_shingles", "sketch", "cost", _more(percent).alias("more")), "members")
        similar = functools.partial(_similar, docs=members, texts=texts, words=words, percent=percent, frequent=frequent)

        joined = materialize(connected(similar(_with_leaders(shared, members, percent))), "classes")
        rest = _between(_mixed(shared, joined, members, percent), percent)
        joined = connected(similar(rest).union(joined.select("node", "component")).toDF("a", "b"))
    classes = materialize(distinct.join(joined, F.col("id") == F.col("node"), "left").where("copies > 1 OR node IS NOT NULL").select(
        F.col("print").alias("of"), F.coalesce("component", "id").alias("component")), "classes")
    return prints.join(classes, F.col("print") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def grouped_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return group_documents(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=90)
