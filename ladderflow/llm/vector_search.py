"""Exact search for the rows with the highest inner product, by two trees at once.

Queries and rows are dealt into blocks; each pair of a query block and a row block
is one task's work. The task builds a cover tree over either side: every node has
a centre and a covering radius, and its children cover it with smaller ones. It
then descends both trees together. A pair of nodes is skipped if no inner product
between them can reach the worst k-th score of the node's queries, which follows
from the centres and the radii. Each query keeps the best ``k`` of each row block,
and the best of those are its result.

Vectors are scaled and rounded down to integers first, so that scores are exact
and do not depend on the order of additions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK, ROW_BLOCK = 2048, 4096
LEAF, FANOUT = 64, 16
NOTHING = -np.iinfo(np.int64).max
# Stands for every score that is too large for 64 bits, its negative for those too small.
BEYOND = np.iinfo(np.int64).max - 1


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree over ``points``: up to ``FANOUT`` children, chosen farthest first, aim to halve a node's radius."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[np.argmin(((own - own.mean(0)) ** 2).sum(1))]
    nearest = np.sqrt(((own - centre) ** 2).sum(1))
    node = Node(rows, centre, float(nearest.max()))
    if len(rows) <= LEAF or not 0 < node.radius < math.inf:
        return node
    owner = np.zeros(len(rows), int)
    for child in range(1, FANOUT):
        far = int(nearest.argmax())
        if nearest[far] <= node.radius / 2:
            break
        distance = np.sqrt(((own - own[far]) ** 2).sum(1))
        closer = distance < nearest
        owner[closer], nearest[closer] = child, distance[closer]
    node.children = [cover_tree(points, rows[owner == c]) for c in np.unique(owner)]
    return node


class DualSearch:
    """The best ``k`` rows of each query, ties to the smaller id; a query's own row is no candidate."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> None:
        self.query_ids, self.row_ids, self.k = query_ids, row_ids, k
        self.queries, self.rows = queries.astype(float), rows.astype(float)
        self.query_size, self.row_size = np.abs(self.queries).max(1), np.abs(self.rows).max(1)
        self.scores = np.full((len(queries), k), NOTHING, np.int64)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
        self._descend(cover_tree(self.queries), cover_tree(self.rows))

    def _bound(self, q: Node, r: Node) -> float:
        """No inner product between the nodes' points is higher; with room for rounding."""
        norm_q, norm_r = math.sqrt(q.centre @ q.centre), math.sqrt(r.centre @ r.centre)
        most = float(q.centre @ r.centre) + norm_q * r.radius + norm_r * q.radius + q.radius * r.radius
        return most + 1e-9 * (norm_q + q.radius) * (norm_r + r.radius) + 1e-6

    def _descend(self, q: Node, r: Node) -> None:
        if self._bound(q, r) < self.scores[q.rows, -1].min():
            return
        if not q.children and not r.children:
            self._compare(q.rows, r.rows)
        elif r.children and (not q.children or r.radius >= q.radius):
            for child in sorted(r.children, key=lambda c: -float(q.centre @ c.centre)):
                self._descend(q, child)
        else:
            for child in q.children:
                self._descend(child, r)

    def _products(self, q: np.ndarray, r: np.ndarray) -> np.ndarray:
        """Exact inner products, in the fastest type that holds every sum."""
        a, b = self.queries[q], self.rows[r].T
        most = float(self.query_size[q].max()) * float(self.row_size[r].max()) * a.shape[1]
        if most < 2**53:
            return (a @ b).astype(np.int64)
        if most < 2**62:
            return a.astype(np.int64) @ b.astype(np.int64)
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(a) @ whole(b), -BEYOND, BEYOND).astype(np.int64)

    def _compare(self, q: np.ndarray, r: np.ndarray) -> None:
        new = self._products(q, r)
        new[self.query_ids[q][:, None] == self.row_ids[r][None]] = NOTHING
        better = new.max(1) >= self.scores[q, -1]
        q, new = q[better], new[better]
        scores = np.hstack([self.scores[q], new])
        ids = np.hstack([self.ids[q], np.broadcast_to(self.row_ids[r], new.shape)])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[q], self.ids[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def result(self) -> pd.DataFrame:
        at, place = np.nonzero(self.scores > NOTHING)
        return pd.DataFrame({"query_id": self.query_ids[at], "vec_id": self.ids[at, place], "score": self.scores[at, place]})


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Return query_id, rank, vec_id and score of the ``k`` best rows for each row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding. The score is the inner product after each
    component x became floor(scale * x). Equal scores rank by vec_id. Only vectors
    of equal length meet. Vectors that are null or empty, or hold a null or a
    component that isn't finite once scaled, take no part. A result whose score
    doesn't fit 64 bits is an error.
    """
    def whole_part(x: Column) -> Column:
        # From 2**53 on, doubles are whole numbers, and soon too large for floor.
        return F.when(F.abs(x) < 2**53, F.floor(x).cast("double")).otherwise(x)

    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: scale * x.cast("double")).alias("v"),
                            is_query.alias("asks")).where(usable(F.col("v")))
    whole = scaled.select("vec_id", "asks", F.size("v").alias("width"), F.transform("v", whole_part).alias("v"))
    n, asking = whole.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // ROW_BLOCK)), max(1, -(-asking // QUERY_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).drop("asks"))

    keys = ["width", "row_block", "query_block"]
    queries = dealt(whole.where("asks"), "query_block", query_blocks, "row_block", row_blocks)
    rows = dealt(whole, "row_block", row_blocks, "query_block", query_blocks)

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return DualSearch(q.vec_id.to_numpy(), np.stack(q.v), r.vec_id.to_numpy(), np.stack(r.v), k).result()

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    too_wide = F.raise_error(F.format_string("the score of vectors %d and %d doesn't fit 64 bits", "query_id", "vec_id"))
    score = F.when(F.abs("score") < int(BEYOND), F.col("score")).otherwise(too_wide.cast("bigint"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))


def nearest_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best rows for every embedding whose id is divisible by 100."""
    return top_k(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
