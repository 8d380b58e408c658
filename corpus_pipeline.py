"""Prepares a collection of documents for training: from raw texts to packed token sequences.

Each stage takes the documents that the one before it left, as stored by :func:`run`:

1. toxicity: documents judged toxic are dropped.
2. near duplicates: of documents that share most of their word runs, one stays.
3. mixing: documents are repeated or left out so that each source meets its share.
4. packing: what is left becomes token sequences of fixed length.

All but the last return the columns of the documents table, unchanged.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm import mixing, ngram_join, packing, toxicity
from ladderflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents less likely toxic than not, by a model fitted on the labels table."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def row_key(docs: DataFrame) -> Column:
    """A number for each distinct pair of doc_id and text, so that rows can be told apart without storing the texts again.

    It is a hash; one under which two pairs would share a number is passed over.
    """
    for seed in itertools.count():
        key, other = (F.xxhash64(F.lit(n), "doc_id", "text") for n in (2 * seed, 2 * seed + 1))
        found = docs.select(key.alias("key"), other.alias("other")).groupBy("key").agg(F.min("other").alias("low"), F.max("other").alias("high"))
        if found.where("low <> high").isEmpty():
            return key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group with 80% of five-word shingles in common.

    A row that repeats an id and its text is dropped; different texts that share an id
    are judged one by one. Rows without an id are all kept.
    """
    known = docs.where("doc_id IS NOT NULL")
    rows = known.withColumn("_row", row_key(known))
    groups = ngram_join.group_documents(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    first = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id").distinct(), "_row")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    kept = rows.join(materialize(first, "first_documents"), "_row", "left_semi").dropDuplicates(["_row"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents with their sequences, tokenised with the vocabulary in TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"pipeline_{name}")
    return docs
