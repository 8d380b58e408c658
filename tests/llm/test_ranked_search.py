"""Ranked documents against a plain count of every document for every item. All texts here are made up for the test."""

import math
import random
import re
from collections import Counter

from ladderflow.llm import ranked_search
from ladderflow.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def _expected(docs, items, k=10):
    counted = [(i, _terms(text)) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, total = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for doc, c, n in counted:
            m = 10 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def _found(spark, docs, items, **options):
    frames = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), spark.createDataFrame(items, "item_id bigint, text string")
    return sorted((tuple(r) for r in best_documents(*frames, **options).collect()), key=str)


def _table(seed=3, rows=400):
    draw = random.Random(seed)
    words = ["the", "The", "Ñandú", "x1", "é", "İ", "a-b", "c_d", "rare", *(f"w{i}" for i in range(60))]
    docs = [(i, draw.choice((" ", ".", "\n")).join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 40)))) for i in range(rows)]
    docs += [(rows + i, docs[3][1]) for i in range(50)] + [(7, docs[7][1]), (None, "rare words"), (9000, None), (9001, ""), (9002, "the " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=6))) for i in range(30)]
    return docs, items + [items[4], (5, "rare"), (77, None), (78, "?!"), (79, "unseen"), (None, "w1 w2")]


def test_equals_a_plain_count(spark):
    docs, items = _table()
    assert _found(spark, docs, items) == _expected(docs, items)


def test_items_dealt_to_several_indexes_and_texts_read_in_slices(spark, monkeypatch):
    docs, items = _table(4, 150)
    monkeypatch.setattr(ranked_search, "INDEXED_TERMS", 20)
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", 100)
    assert _found(spark, docs, items, k=3) == _expected(docs, items, 3)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 5)
    assert [t for part in ranked_search.terms_of(b"ab cdefghi  j.k lmnop") for t in part] == [b"ab", b"cdefghi", b"j", b"k", b"lmnop"]


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a")]) == _found(spark, [(1, "a")], []) == _found(spark, [(1, "")], [(1, "a")]) == []
