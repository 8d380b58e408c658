"""Ranks documents for text items by their shared terms, with the roles of search reversed.

A usual search engine indexes the documents and sends queries to them. Here the items
are few and the documents many, so the items' terms are indexed and every document is
streamed through that index. A document's term counts give its score for each item that
shares a term with it. Each task keeps only the best documents of every item, and the
tasks' lists are merged at the end: no document is stored, shuffled or looked at twice.

Scores follow a probabilistic term weighting: rare terms count more, repeats of a term
less and less, and long documents must repeat a term more often. After each term's
weight, all arithmetic is on whole numbers, so results don't depend on any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.session import materialize

# Terms of items that one index holds; items with more are dealt to several, and documents streamed through each.
INDEXED_TERMS = 250_000
SLICE_BYTES, SCORED_AT_ONCE = 1 << 22, 1 << 21

# Letters, digits and all bytes beyond ASCII belong to terms; A-Z become a-z and the rest ends a term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

COUNTS = "doc_id bigint, n bigint, terms array<int>, tf array<bigint>"
BEST = "item int, doc_id bigint, score bigint, part int"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in order, a few megabytes at a time."""
    at, plain = 0, text.translate(_TERM_BYTES)
    while at < len(plain):
        end = plain.find(b" ", at + SLICE_BYTES) if len(plain) - at > SLICE_BYTES else -1
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def item_terms(items: DataFrame) -> DataFrame:
    """Return (item_id, term) once for every term of an item; rows that share an item_id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                found = sorted({term for terms in terms_of(text.as_py() or b"") for term in terms})
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), pa.int64()), pa.array(found, pa.binary())], ["item_id", "term"])

    return items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(split, "item_id bigint, term binary").distinct()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document the number of all its terms, and how often it has each term of ``vocabulary`` (by position)."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(sent.value)}
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch.column(1):
                n, held = 0, []
                for terms in terms_of(text.as_py() or b""):
                    n += len(terms)
                    at = np.fromiter(map(place.get, terms, repeat(-1)), np.int32, len(terms))
                    held.append(at[at >= 0])
                known, tf = np.unique(np.concatenate(held) if held else np.zeros(0, np.int32), return_counts=True)
                sizes.append(n)
                found.append(known)
                times.append(tf)
                ends.append(ends[-1] + len(known))
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x).astype(t)))
                       for x, t in ((found, np.int32), (times, np.int64))] if sizes else [pa.array([], pa.list_(t)) for t in (pa.int32(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n", "terms", "tf"])

    return materialize(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(count, COUNTS), "term_counts")


class Heaps:
    """The ``k`` best documents of each item so far: highest scores first, then lowest ids."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(items, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        better = score >= self.least[item]
        if not better.any():
            return
        item, doc, score = (np.concatenate([old, new[better]]) for old, new in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        first = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
        rank = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
        keep = order[rank < self.k]
        self.item, self.doc, self.score = item[rank < self.k], doc[keep], score[keep]
        full = rank == self.k - 1
        self.least[item[full]] = score[order[full]]


def _best_of_index(counts: DataFrame, items: list[np.ndarray], terms: int, k: int) -> DataFrame:
    """The best documents of every task for each item, given as arrays of term positions."""
    total = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, all_terms = total[0], total[1] or 0
    df = np.zeros(terms, np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    # The index: for each term the items that have it, one after the other.
    owner = np.repeat(np.arange(len(items)), [len(i) for i in items])
    having = np.concatenate(items)
    order = np.argsort(having, kind="stable")
    starts = np.searchsorted(having[order], np.arange(terms + 1))
    sent = counts.sparkSession.sparkContext.broadcast((weight, owner[order], starts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        weight, owner, starts = sent.value
        heaps, at_once = Heaps(len(items), k), max(1, SCORED_AT_ONCE // len(items))
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                some = batch.slice(at, at_once)
                damping = np.array([10 + 90 * n * n_docs // all_terms if n else 0 for n in some.column(1).to_pylist()], np.int64)
                term, tf = (some.column(c).flatten().to_numpy() for c in (2, 3))
                row = np.repeat(np.arange(some.num_rows), np.diff(some.column(2).offsets.to_numpy()))
                worth = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[row]))
                postings = starts[term + 1] - starts[term]
                ends = np.cumsum(postings)
                places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[term] - (ends - postings), postings)
                scores = np.zeros(some.num_rows * len(items), np.int64)
                np.add.at(scores, np.repeat(row, postings) * len(items) + owner[places], np.repeat(worth, postings))
                hit = np.flatnonzero(scores)
                heaps.add(hit % len(items), some.column(0).to_numpy(zero_copy_only=False)[hit // len(items)], scores[hit])
        part = np.full(len(heaps.item), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(heaps.item.astype(np.int32)), pa.array(heaps.doc), pa.array(heaps.score), pa.array(part)],
                                         ["item", "doc_id", "score", "part"])

    return counts.where("doc_id IS NOT NULL").mapInArrow(score, BEST)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return item_id, rank, doc_id and score of the ``k`` best documents of each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Only documents with a score
    above 0 are ranked; equal scores rank by doc_id. A null or empty text has no terms: such an
    item gets no rows, and such a document none either. Rows that share an item_id, or have
    none, are one item with the terms of all; documents that share a doc_id are ranked one by
    one, and those without a doc_id only count towards the statistics. Other columns are ignored.
    """
    spark = docs.sparkSession
    terms = materialize(item_terms(items), "item_terms")
    sizes = terms.groupBy("item_id").agg(F.count("*").alias("terms"))
    blocks = max(1, -(-terms.count() // INDEXED_TERMS))
    while blocks > 1 and sizes.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks))).agg(
            F.count("*").alias("items"), F.sum("terms").alias("terms")).where(f"items > 1 AND terms > {2 * INDEXED_TERMS}").count():
        blocks *= 2
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint, part int")
    for block in range(blocks):
        # At most twice INDEXED_TERMS rows, unless a single item has more.
        indexed = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not indexed.num_rows:
            continue
        of, ids = indexed["item_id"].combine_chunks().dictionary_encode(null_encoding="encode"), None
        ids = of.dictionary.to_pylist()
        vocabulary, place = np.unique(np.array(indexed["term"].to_pylist(), object), return_inverse=True)
        owner = of.indices.to_numpy()
        counts = term_counts(docs, vocabulary.tolist())
        best = _best_of_index(counts, [place[owner == i] for i in range(len(ids))], len(vocabulary), k)
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids)), "item int, item_id bigint"))
        found = found.union(best.join(names, "item").select("item_id", "doc_id", "score", "part"))
    for group in (["item_id", F.pmod("part", F.lit(64))], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def documents_of_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
