"""Packs tokenised documents into sequences of fixed capacity with little waste.

Each document is tokenised whole; only one longer than a sequence is cut, into full
pieces after a first one that holds the rest. The pieces are packed by best fit:
from the longest length down, each piece goes into the fullest sequence that still
has room for it, and into a new one if there is none.

This runs in bulk-synchronous steps, one per length. A step matches all pieces of
that length at once: it sweeps over the gaps from the smallest that fits, gives the
k-th piece to the k-th sequence in that order, and puts the sequences back with
their new gaps; pieces left over take part in the next sweep. Pieces of equal
length are interchangeable, so steps work on runs, ``n`` sequences with the same
content lengths, not on single rows: their cost depends on the capacity, not on the
number of documents. Spark counts the lengths, ranks the pieces within each length,
and joins them with the runs that the steps give.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.session import materialize

CAPACITY = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"
RUNS = "run_length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint"

# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What \s stands for there.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
LONG_SPACE = 50_000


def load_tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """The function from text to token ids that a byte-level ``tokenizer.json`` describes.

    The ids are those of the ``tokenizers`` library, special tokens in the text
    included; merging by rank gives them several times as fast.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    # Such a vocabulary writes a byte as the character of that code if it is visible, the others as those from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in stated["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in stated["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    # The pattern gives up on about a million spaces in a row, so long ones are cut out and merged as the one piece that they are.
    unsplit = lru_cache(lambda: tiktoken.Encoding("one piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}))

    def tokenize(text: str) -> np.ndarray:
        parts, at = [], 0
        for found in SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
            if found.end() - found.start() < LONG_SPACE:
                continue
            # The last space belongs to the word that follows, if one does.
            end = found.end() - (found.end() < len(text) and not text.startswith(tuple(special), found.end()))
            parts += [encoding.encode_to_numpy(text[at : found.start()], allowed_special="all"), unsplit().encode_to_numpy(text[found.start() : end])]
            at = end
        rest = encoding.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    return tokenize


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and cut them; ``rank`` numbers the pieces of a length within each part of the table.

    The table is written once, since ranks hold only within the run that gave them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenize, ranks, part = load_tokenizer(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokenize(text.as_py()), END_ID).astype("<u4")
                at, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    length = end - at
                    out.append((doc_id, piece, at, length, zlib.crc32(ids[at:end].tobytes()), part, ranks[length]))
                    ranks[length] += 1
                    at, end = end, end + capacity
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return materialize(texts.mapInArrow(cut, PIECES), "pieces")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` pieces of each length; return runs as in ``RUNS``.

    A run says that the pieces of a length with ranks from first_rank up to end_rank
    go, one each, into the sequences from first_sequence on, at the offset.
    """
    gaps: list[int] = []
    waiting: dict[int, list[tuple[int, int]]] = {}
    runs, sequences = [], 0

    def put_back(gap: int, first: int, n: int) -> None:
        if gap not in waiting:
            insort(gaps, gap)
            waiting[gap] = []
        waiting[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                # Nothing has room: as many new sequences as hold the rest, which later sweeps fill.
                n = -(-left // (capacity // length))
                put_back(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            first, n = waiting[gap].pop()
            if n > left:
                waiting[gap].append((first + left, n - left))
                n = left
            if not waiting[gap]:
                del waiting[gap], gaps[at]
            runs.append((length, rank, rank + n, first, capacity - gap))
            rank, left = rank + n, left - n
            if gap > length:
                put_back(gap - length, first, n)
    return runs


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Return doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece.

    A document's ids end with ``END_ID``, so a null or empty text still has one.
    Rows that share a doc_id are packed one by one. Columns other than doc_id and
    text are ignored. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    cut = pieces(docs, tokenizer_path, capacity)
    # Ranks over the whole table: those within a part, after the pieces of all earlier parts.
    parts = cut.groupBy("length", "part").agg((F.max("rank") + 1).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most one row per length, then a few per length and gap: bounded by the capacity, so safe to broadcast.
    runs = F.broadcast(spark.createDataFrame(best_fit(counts, capacity), RUNS))
    ranked = cut.join(materialize(offsets, "piece_offsets"),
                      (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
    rank = F.col("rank") + F.col("earlier")
    return ranked.join(runs, (F.col("length") == F.col("run_length")) & (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed, with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
