"""The prefix tree of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it. In sorted order the members of a node stand side by side: the node
reaches as far as neighbours have at least its depth in common. Each node finds how far
that is by itself, to the left and to the right, with binary searches for the smallest
common depth in ranges of rows, which a table of minima over ranges of 1, 2, 4, ... rows
answers at once. Everything else about a node is a sum or a minimum over its range.

Texts are replaced by digests first, and equal conversations by one row with their
number. The sorted rows are cut into parts of bounded size, and each part sees one row of
either neighbour, so it knows which of its nodes go on there. Only those few are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.session import materialize

PART_TURNS = 1_000_000
IDS_PER_CHUNK_BITS = 12
DIGEST = 16
NO_ENDS = hashlib.sha256().hexdigest()

SEQUENCES = "path binary, lengths array<int>, n bigint, first_id bigint, ends_sha256 string"
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         "ends_sha256 string, part int, open_key binary, open_parent binary")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinima:
    """Smallest value of any range of ``values``, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.n, self.levels = len(values), [values]
        while 2 << (len(self.levels) - 1) <= self.n:
            half, below = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def smallest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of values[first..last], both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """The number of values from ``start`` on, going up (1) or down (-1), that are all at least ``least``."""
        far = np.zeros(len(start), np.int64)
        for k in reversed(range(len(self.levels))):
            width = 1 << k
            first = start + far if step > 0 else start - far - width + 1
            inside = (first >= 0) & (first + width <= self.n)
            fits = inside.copy()
            fits[inside] = self.levels[k][first[inside]] >= least[inside]
            far[fits] += width
        return far


def _common_depths(paths: list[bytes]) -> np.ndarray:
    """For each path but the first, how many turns it has in common with the one before."""
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    common, left = np.zeros(len(paths) - 1, np.int64), np.arange(len(paths) - 1)
    depth = 0
    while len(left):
        left = left[(lengths[left] > depth) & (lengths[left + 1] > depth)]
        left = left[(turns[starts[left] + depth] == turns[starts[left + 1] + depth]).all(1)]
        common[left] += 1
        depth += 1
    return common


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the first ``depth`` prefixes of a path, and for the root."""
    state, keys = hashlib.blake2b(digest_size=DIGEST), []
    for d in range(depth + 1):
        keys.append(state.copy().digest())
        state.update(path[d * DIGEST : (d + 1) * DIGEST])
    return keys


def nodes_of_part(part: pa.Table) -> pa.Table:
    """All nodes of one part of the sorted sequences, as far as they reach in it.

    Rows at position -1 and at the largest possible one belong to the neighbouring parts.
    """
    part = part.sort_by("pos")
    pos, number = part["pos"].to_numpy(), part["part"][0].as_py()
    paths = part["path"].to_pylist()
    before, after = int(pos[0] < 0), int(pos[-1] == np.iinfo(np.int64).max)
    common = _common_depths(paths)
    # shared[i] is what row i has in common with the row before, shared[i + 1] with the next; -1 where there is none.
    shared = np.concatenate([[] if before else [-1], common, [] if after else [-1]]).astype(np.int64)
    part, paths = part.slice(before, len(paths) - before - after), paths[before : len(paths) - after]
    rows = len(paths)
    length = np.array([len(p) // DIGEST for p in paths])
    within = shared[:-1].copy()
    within[0] = -1
    new = length - within
    start = np.concatenate([[0], np.cumsum(new)])
    row = np.repeat(np.arange(rows), new)
    depth = np.arange(start[-1]) - start[row] + within[row] + 1

    minima = RangeMinima(within)
    last = row + minima.reach(row + 1, depth, 1)
    # A parent is on the same row, or it began on an earlier one.
    parent = np.arange(len(row)) - 1
    elsewhere = np.flatnonzero((depth == within[row] + 1) & (depth > 0))
    up = depth[elsewhere] - 1
    began = row[elsewhere] - minima.reach(row[elsewhere], up, -1)
    parent[elsewhere] = start[began] + up - within[began] - 1

    copies = np.concatenate([[0], np.cumsum(part["n"].to_numpy())])
    n = copies[last + 1] - copies[row]
    lowest = RangeMinima(part["first_id"].to_numpy()).smallest(row, last)
    # Text length of each node's last turn; the root has none.
    turns = part["lengths"].combine_chunks().flatten().to_numpy().astype(np.int64)
    first_turn = np.cumsum(length) - length
    text = np.where(depth > 0, np.append(turns, 0)[np.maximum(first_turn[row] + depth - 1, 0)], 0)
    begins = depth > shared[row]
    saved = np.concatenate([[0], np.cumsum(n * text - text * begins)])
    leaves = np.concatenate([[0], np.cumsum(shared[1:] < length)])
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(row))

    ends = np.full(len(row), None, object)
    ends[start[1:] - 1] = part["ends_sha256"].to_pylist()
    open_key = np.full(len(row), None, object)
    to_left, to_right = (row == 0) & (depth <= shared[0]), (last == rows - 1) & (depth <= shared[-1])
    for side, path in ((to_left, paths[0]), (to_right, paths[-1])):
        at = np.flatnonzero(side)
        if len(at):
            keys = _keys(path, int(depth[at].max()))
            open_key[at] = [keys[d] for d in depth[at]]
    open_parent = np.where(depth > 0, open_key[parent], None)
    known = (depth > 0) & np.array([key is None for key in open_parent])
    columns = [lowest, depth, pa.array(lowest[parent], mask=~known), n, children, leaves[last + 1] - leaves[row],
               saved[start[last + 1]] - saved[:-1], pa.array(ends, pa.string()), np.full(len(row), number, np.int32),
               pa.array(open_key, pa.binary()), pa.array(open_parent, pa.binary())]
    return pa.table([pa.array(c) for c in columns], [c.split()[0] for c in NODES.split(", ")])


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: how many conversations have it, the smallest id, and a digest of all ids.

    The ids of equal conversations may be very many, so they are joined to short lists first,
    and the digest then reads one list after the other.
    """
    turns = F.coalesce("turns", F.expr("cast(array() AS array<struct<role: string, text: string>>)"))
    role, text = (lambda t, f=f: F.coalesce(t[f], F.lit("")) for f in ("role", "text"))
    digest = F.array_join(F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))), "")
    coded = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.unhex(digest).alias("path"), F.transform(turns, lambda t: F.char_length(text(t))).alias("lengths"))
    chunks = coded.groupBy("path", "lengths", F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk")).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = chunks.select("path", "lengths", "chunk", "n", F.col("ids")[0].alias("first_id"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SEQUENCES.split(", ")]
        types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        held, state = None, None
        for batch in batches:
            done = []
            for path, lengths, n, first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] == path:
                    held[2] += n
                    state.update(b"," + ids.encode())
                else:
                    if held:
                        done.append([*held, state.hexdigest()])
                    held, state = [path, lengths, n, first], hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip([*held, state.hexdigest()], types, strict=True)], names)

    return (joined.repartition("path").sortWithinPartitions("path", "chunk")
            .select("path", "lengths", "n", "first_id", "ids").mapInArrow(digest_ids, SEQUENCES))


def prefix_trie(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return one row per node of the prefix tree of ``conversations`` (conv_id, turns).

    ``turns`` is an array of (role, text). A node is named by conv_id, its smallest member, and
    depth, its number of turns. parent_conv_id names its parent, one turn shorter; the root, without
    turns, has none. n_convs counts members, n_children children, and n_leaves the nodes without
    children in the node's subtree, itself included. saved_tokens sums, over the subtree, the
    characters that members beyond the first need not store again. ends_sha256 is the SHA-256
    of the ids, in ascending order and joined by commas, of the members that end at the node.

    Null turns count as none, a null role or text as empty. Rows without conv_id are left out;
    conv_id must otherwise be unique. Other columns are ignored. An empty table has no nodes.
    About ``part_turns`` turns are worked on at once.
    """
    sequences = materialize(distinct_sequences(conversations), "sequences")
    size = sequences.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    placed = materialize(
        sequences.repartitionByRange(max(1, -(-size // part_turns)), "path").sortWithinPartitions("path")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")), "sorted_sequences")
    # One row per part, so a single window is enough.
    order = Window.orderBy("part")
    ends = placed.groupBy("part").agg(F.min_by("path", "pos").alias("first"), F.max_by("path", "pos").alias("last"))
    sides = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    neighbours = sides.select("part", F.inline(F.array(
        F.struct(F.col("before").alias("path"), F.lit(-1).cast("bigint").alias("pos")),
        F.struct(F.col("after").alias("path"), F.lit(2**63 - 1).alias("pos"))))).where("path IS NOT NULL")
    pieces = materialize(placed.unionByName(neighbours, allowMissingColumns=True).groupBy("part").applyInArrow(nodes_of_part, NODES), "trie_nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    reaching = pieces.where("open_key IS NOT NULL")
    merged = materialize(reaching.groupBy("open_key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS),
        F.max("ends_sha256").alias("ends_sha256"), F.max("open_parent").alias("open_parent")), "merged_nodes")
    names = merged.select(F.col("open_key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    # By part, so that the children of a node with very many don't meet in one task.
    by_part = reaching.select(F.col("part").alias("in_part"), F.col("open_key").alias("parent_key")).join(names, "parent_key")
    closed = pieces.where("open_key IS NULL")
    inner = closed.where("open_parent IS NULL").select(columns)
    under = closed.where("open_parent IS NOT NULL").join(
        by_part, (F.col("part") == F.col("in_part")) & (F.col("open_parent") == F.col("parent_key")))
    across = merged.join(names, F.col("open_parent") == F.col("parent_key"), "left")
    found = inner.unionByName(under.withColumn("parent_conv_id", F.col("parent_id")).select(columns)).unionByName(
        across.withColumn("parent_conv_id", F.col("parent_id")).select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
