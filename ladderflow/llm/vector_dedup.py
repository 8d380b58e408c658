"""Links near-identical vectors of equal label by comparing all of them, cell by cell.

Vectors have many components and few of them are alike, so no grid or bound on a few
components leaves out enough pairs to pay for the copies of the vectors that it needs.
Each label's vectors are dealt into cells of bounded size instead, as few as possible, and
every two cells of a label meet in one task. A task first multiplies in single precision;
a pair that is too close to the threshold for that is decided in double precision.

Tasks return each vector's number of links and the smallest vector of its group there,
never pairs, so a large group of near copies costs no more rows than its vectors. Vectors
that are equal altogether enter the comparison once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow.llm.components import connected
from ladderflow.session import materialize

MIN_COSINE = 0.93
# Vectors of up to CELL_WIDTH components in a cell; of longer ones fewer, so that its size in bytes stays the same.
CELL_ROWS = 65_536
CELL_WIDTH = 64
COSINES_AT_ONCE = 1 << 22
FOUND = "id bigint, links bigint, low bigint"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _links(met: pa.Table, min_cosine: float) -> pa.Table:
    """Links between two cells, or within one: their number per vector, and the smallest vector of each one's group."""
    ids, copies, cell = (met[c].to_numpy() for c in ("id", "copies", "cell"))
    vectors = np.concatenate([c.flatten().to_numpy() for c in met["v"].chunks]).reshape(len(ids), -1)
    left, right = (np.flatnonzero(cell == met[c][0].as_py()) for c in ("first", "second"))
    within = met["first"][0] == met["second"][0]
    units = np.concatenate([_unit(vectors[at : at + 4096]).astype(np.float32) for at in range(0, len(ids), 4096)])
    others = units[right]
    # More than single precision can be wrong by.
    doubt = (vectors.shape[1] + 8) * 2.0**-22
    group, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    step = max(1, COSINES_AT_ONCE // max(1, len(right)))
    for at in range(0, len(left), step):
        rows, start = left[at : at + step], at if within else 0
        cosines = units[rows] @ others[start:].T
        if within:
            cosines[np.tril_indices(len(rows))] = -2
        for row in np.flatnonzero(cosines.max(1, initial=-2) >= min_cosine - doubt):
            a, near = rows[row], np.flatnonzero(cosines[row] >= min_cosine - doubt)
            linked, b = cosines[row, near] >= min_cosine + doubt, right[start + near]
            if not linked.all():
                linked[~linked] = _unit(vectors[b[~linked]]) @ _unit(vectors[a : a + 1])[0] >= min_cosine
            b = b[linked & (ids[b] != ids[a])]
            links[a] += copies[b].sum()
            links[b] += copies[a]
            if (group[b] != group[a]).any():
                joined, renamed = np.unique(group[np.append(b, a)]), np.arange(len(ids))
                renamed[joined] = joined[0]
                group = renamed[group]
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, group, ids)
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "low": low[group][found]})


def meeting_cells(distinct: DataFrame) -> DataFrame:
    """The vectors of every two cells of a label that meet, by ``label, width, first, second``.

    A vector appears once for each cell of its label, so just once while all of them fit in one.
    """
    sized = distinct.where("id IS NOT NULL").withColumn("width", F.size("v"))
    bulk = F.count("*") * F.greatest(F.lit(1.0), F.col("width") / CELL_WIDTH)
    # Only labels that need several cells: a short list, whatever the number of labels.
    split = sized.groupBy("label", "width").agg(F.ceil(bulk / CELL_ROWS).cast("int").alias("cells")).where("cells > 1")
    cells = F.coalesce("cells", F.lit(1))
    return (sized.join(F.broadcast(split), ["label", "width"], "left")
            .withColumn("cell", F.pmod(F.xxhash64("id"), cells).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), cells - 1)))
            .select("label", "width", F.least("cell", "other").alias("first"), F.greatest("cell", "other").alias("second"),
                    "cell", "id", "copies", "v"))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and not null, they have the same
    length, and their cosine is at least ``min_cosine``. One that is null, empty or
    zero, or holds a null or non-finite component, links with nothing. Rows that
    share a vec_id and a vector count as copies of each other. Other columns are ignored.
    """
    # Single-precision components stay as they are: their cosines are computed in double precision all the same.
    kind = "float" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "double"
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind)).alias("v"))
    valid = whole.where(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("print", F.xxhash64("v"))
    distinct = materialize(valid.groupBy("label", "print", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = materialize(meeting_cells(distinct).groupBy("label", "width", "first", "second").applyInArrow(
        lambda met: _links(met, min_cosine), FOUND), "vector_links")
    groups = connected(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = materialize(found.groupBy("id").agg(F.sum("links").alias("links")).join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left"), "vector_links")
    # Copies take over what their representative found, and link with one another.
    copied = materialize(distinct.where("copies > 1").select("label", "print", "v", "id", "copies"), "vector_copies")
    own = valid.select("vec_id", F.col("label").alias("l"), F.col("print").alias("p"), F.col("v").alias("w")).join(
        copied, (F.col("l") == F.col("label")) & (F.col("p") == F.col("print")) & (F.col("w") == F.col("v"))).select(
        "vec_id", F.col("id").alias("first"), "copies")
    rows = whole.select("vec_id").join(materialize(own.distinct(), "vector_copies"), "vec_id", "left").withColumn(
        "id", F.coalesce("first", "vec_id")).join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return rows.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                       component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
