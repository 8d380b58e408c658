import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderflow.llm import vector_search
from ladderflow.llm.vector_search import DualSearch, top_k


def brute(ids, vectors, queries, k):
    out = []
    for q in queries:
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:k]
        out += [(int(ids[q]), place + 1, int(ids[i]), int(scores[i])) for place, i in enumerate(order)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_copies():
    rng = np.random.default_rng(0)
    for width, spread in ((2, 5), (8, 100), (64, 300), (3, 2**27)):
        x = rng.integers(-spread, spread, (1500, width))
        x[rng.integers(0, 1500, 400)] = x[7]
        ids = rng.permutation(1500)
        got = DualSearch(ids[::20], x[::20], ids, x, 10).result().sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        assert got.to_numpy().tolist() == [[q, i, s] for q, _, i, s in brute(ids, x, range(0, 1500, 20), 10)]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], "a"), (1, [0.5, -0.25], "a"), (2, None, "a"), (3, [], "a"), (4, [nan, 1.0], "a"), (5, [inf, 1.0], "a"),
            (6, [None, 1.0], "a"), (8, [1.0, 2.0], "a"), (9, [1.0, 1.0, 1.0], "a")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string")
    got = [tuple(r) for r in top_k(df, F.lit(True), scale=4).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 8, 80), (0, 2, 1, 0), (1, 1, 0, 0), (1, 2, 8, 0), (8, 1, 0, 80), (8, 2, 1, 0)]
    assert top_k(df.limit(0), F.lit(True)).count() == 0


def test_large_components_take_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0**60, -1.0]), (2, [0.0, 3.0]), (3, [-1e200, 0.0]), (4, [0.0, -2.0**40])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = {i: [int(c) for c in v] for i, v in rows}
    for query, k in ((0, 3), (2, 4), (4, 4)):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), i) for i, v in exact.items() if i != query)[:k]
        got = top_k(df, F.col("vec_id") == query, k, scale=1).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in got] == scores
    with pytest.raises(Exception, match="doesn't fit 64 bits"):
        top_k(df, F.col("vec_id") == 0, 4, scale=1).collect()


def test_several_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 90)
    x = np.random.default_rng(4).integers(-40, 40, (400, 6))
    x[::7], x[5] = x[3], 2**30
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.astype(float).tolist())], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 5 == 0, 10, scale=1).collect())
    assert got == brute(np.arange(400), x, range(0, 400, 5), 10)
