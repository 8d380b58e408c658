import math

import pytest

from ladderflow.llm.mixing import mix, mixed_texts


def level_targets(sizes, weights, most):
    """Shares by weight, with the excess over the cap dealt out again until none is left."""
    total, capped = sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in capped]
        level = (total - sum(capped.values())) / sum(weights[i] for i in rest) if rest else 0
        over = [i for i in rest if weights[i] * level > most * sizes[i]]
        if not over:
            return [capped.get(i, weights[i] * level) for i in range(len(sizes))]
        capped |= {i: most * sizes[i] for i in over}


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up sources: one with most documents, a tiny one, one without words, and a null one.
    rows = []
    for i in range(3000):
        source = "big" if i % 3 else ("a", "b", None, "tiny" if i < 30 else "c", "void")[i // 3 % 5]
        rows.append((i, source, None if i % 50 == 49 else "" if source == "void" else "w x " * (1 + i % 90)))
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)


def test_targets_and_taken_words(docs):
    got = mix(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    by_source = {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    names = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    sizes = [sum(r.size for r in by_source[s]) for s in names]
    assert names == ["a", "b", "big", "c", "tiny", "void", None]
    targets = level_targets(sizes, [(5, 2, 1)[i % 3] for i in range(7)], 3)
    for name, size, target in zip(names, sizes, targets, strict=True):
        rows = by_source[name]
        assert rows[0].source_size == size and math.isclose(rows[0].target, target, abs_tol=1e-6)
        assert abs(sum(r.taken for r in rows) - target) <= max(180, 0.02 * target)


def test_copies_keep_their_expected_number(spark):
    rows = [(i, "ab"[i % 2], "x " * 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in (1, 2):
        got = {r.doc_id: r.copies for r in mix(docs, seed=seed).collect()}
        a = [got[i] for i in range(0, 400, 2)]
        assert set(a) == {1, 2} and abs(sum(a) - 200 * 10 / 7) <= 1
    assert got == {r.doc_id: r.copies for r in mix(docs.repartition(5), seed=2).collect()}


def test_texts_are_repeated_and_columns_kept(spark):
    docs = spark.createDataFrame([(i, "s", "a b", i, "y") for i in range(20)],
                                 "doc_id long, source string, text string, size int, copies string")
    out = mixed_texts(docs)
    assert out.columns == docs.columns and out.count() == 20
    assert mixed_texts(docs.limit(0)).count() == 0
    assert mix(docs.limit(0)).count() == 0
