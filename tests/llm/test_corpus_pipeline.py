from collections import Counter

import corpus_pipeline
from ladderflow.session import materialize


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd), name)
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "near_duplicates":
            assert max(Counter(r.doc_id for r in docs.select("doc_id").collect()).values()) == 1
    assert counts[0] > counts[1] > counts[2] > 0.5 * counts[0]
    filled = docs.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in filled) <= 2048


def test_documents_without_an_id_or_with_a_shared_one(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(5, one), (5, one), (5, two), (3, one), (None, three), (None, one), (7, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    wanted = Counter([(5, two), (3, one), (None, three), (None, one), (7, None)])
    assert left.columns == docs.columns and Counter((r.doc_id, r.text) for r in left.collect()) == wanted
    mixed = corpus_pipeline.mix_sources(spark, left, "")
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == wanted
