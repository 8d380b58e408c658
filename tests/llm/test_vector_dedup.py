import numpy as np
import pytest

import ladderflow.llm.vector_dedup as vector_dedup
from ladderflow.llm.components import connected


def brute(rows, least):
    """Links and groups by comparing every two vectors."""
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    good = [(i, np.array(v), label) for i, v, label in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for k, (i, v, label) in enumerate(good):
        for j, w, other in good[:k]:
            if label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {i: (links[i], group[i], i == group[i]) for i in links}


@pytest.mark.parametrize("cell_rows", [6000, 20])
def test_matches_brute_force(spark, monkeypatch, cell_rows):
    # With small cells, the vectors of a label are spread over several.
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + rng.normal(size=12) * (0.05, 0.2, 0.3, 2)[i % 4]).tolist(), i % 3) for i in range(240)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(9)] + [(320, [x * 7 for x in rows[5][1]], rows[5][2])]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 12, 1), (403, [float("nan")] * 12, 1), (404, [None] * 12, 1), (405, rows[5][1], None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(df, 0.93).collect()}
    assert got == brute(rows, 0.93)


def test_short_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=1 + i % 3).tolist(), i % 2) for i in range(240)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    for least in (0.93, 0.99):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(df, least).collect()}
        assert got == brute(rows, least)


def test_a_vector_is_copied_once_for_each_cell_of_its_label(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 100)
    rng = np.random.default_rng(3)
    rows = [(i, 1, rng.normal(size=8).tolist(), int(i >= 350)) for i in range(400)]
    met = vector_dedup.meeting_cells(spark.createDataFrame(rows, "id long, copies long, v array<double>, label int"))
    assert {r.label: r["count"] for r in met.groupBy("label").count().collect()} == {0: 350 * 4, 1: 50}


def test_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 700)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    assert {(r.n_links, r.component_id) for r in vector_dedup.link_vectors(df).collect()} == {(1999, 0)}


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.link_vectors(df).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(50)] + [(201, 200), (200, 201), (7, 7)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 150), 100) | {200: 200, 201: 200}
