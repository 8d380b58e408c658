"""Scores texts for toxicity by how well two trained dictionaries compress them.

One zstandard dictionary is trained on toxic text, one on ordinary text. Each
window of a text is compressed with both; a window that the toxic dictionary
shortens by some bytes more is a hit. A text's score comes from how many of its
windows are hits at several thresholds, against what labelled texts show.

A window is one word: toxic words are few and lie between ordinary ones, which
would drown them in a longer window. So short a text is compressed only if there
is something to gain, which a fixed run of line ends after each word ensures.

Toxic texts consist mostly of ordinary words too. Their dictionary is trained on
what sets them apart: word beginnings that are much rarer in ordinary texts, in more
toxic ones than chance would explain. A few texts are enough, so that the toxic words
of a language with few toxic labels count too. A beginning also catches inflected forms.

The dictionaries and the weights are fitted on the Spark driver, from a labelled
sample of bounded size. Scoring runs over whole texts in the tasks.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TOXIC, MAX_ORDINARY, MAX_CHARS = 1500, 4500, 20_000
SAMPLE_CHARS = 3000
MIN_BEGINNING, MAX_BEGINNING = 4, 12
MIN_TEXTS, MIN_LIFT, MAX_CHANCE = 3, 5.0, 2e-4
TOXIC_BYTES, ORDINARY_BYTES = 2048, 16384
GAINS = (2, 3, 4)
MAX_WINDOW = 48
CACHE_WINDOWS = 400_000
PADDING = b"\n" * 24


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compressor with fixed search settings, so that only the dictionaries differ."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=5, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_checksum=0, write_dict_id=0, write_content_size=0)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


class _Gains(dict):
    """Bytes by which the toxic dictionary compresses a window better; computed once per window."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, window: str) -> int:
        data = b" " + window.encode("utf-8", "surrogatepass") + PADDING
        gain = len(self.ordinary.compress(data)) - len(self.toxic.compress(data))
        if len(self) >= CACHE_WINDOWS:
            self.clear()
        self[window] = gain
        return gain


def windows(text: str | None) -> list[str]:
    """The words of a text in lower case, longer ones in pieces."""
    words = (text or "").lower().split()
    if words and max(map(len, words)) > MAX_WINDOW:
        words = [w[i : i + MAX_WINDOW] for w in words for i in range(0, len(w), MAX_WINDOW)]
    return words


def _features(texts: list[str | None], gains: _Gains) -> np.ndarray:
    """Per text and threshold, the log of its hits over what one hit in a hundred windows would give."""
    out = np.zeros((len(texts), len(GAINS)))
    for i, text in enumerate(texts):
        found = windows(text)
        got = np.fromiter(map(gains.__getitem__, found), np.int64, len(found))
        out[i] = [np.log((np.count_nonzero(got >= g) + 0.1) / (0.01 * len(found) + 1)) for g in GAINS]
    return out


def _independent(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones: those of which half a sample of three-word runs was seen before."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = windows(text)
        runs = {zlib.crc32(" ".join(words[i : i + 3]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - 2))}
        sample = heapq.nsmallest(16, runs)
        if 2 * sum(run in seen for run in sample) < len(sample):
            kept.append(text)
        seen.update(sample)
    return kept


def _over_represented(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Each toxic text reduced to its over-represented word beginnings, the longest that is still common."""
    def counts(texts: list[str]) -> Counter:
        found: Counter = Counter()
        for text in texts:
            found.update({w[:k] for w in set(windows(text)) for k in range(MIN_BEGINNING, min(len(w), MAX_BEGINNING) + 1)})
        return found

    # Copies of one text are no further evidence for its words.
    some, others = _independent(toxic), _independent(ordinary)
    seen, elsewhere = counts(some), counts(others)
    scale = MIN_LIFT * (len(some) + 1) / (len(others) + 1)
    share = (len(some) + 1) / (len(some) + len(others) + 2)

    def by_chance(n: int, m: int) -> float:
        """At most so likely are n or more of n + m texts toxic if the beginning has nothing to do with it (Chernoff's bound)."""
        part = n / (n + m)
        return math.exp(-n * math.log(part / share) - (m * math.log((1 - part) / (1 - share)) if m else 0)) if part > share else 1.0

    kept = {b for b, n in seen.items() if n >= MIN_TEXTS and n + 0.5 >= scale * (elsewhere[b] + 0.5) and by_chance(n, elsewhere[b]) <= MAX_CHANCE}

    def beginning(word: str) -> str | None:
        best = None
        for k in range(MIN_BEGINNING, min(len(word), MAX_BEGINNING) + 1):
            if word[:k] in kept and (best is None or seen[word[:k]] >= 0.75 * seen[best]):
                best = word[:k]
        return best

    reduced = ([b for b in map(beginning, windows(text)) if b] for text in toxic)
    return [(" " + " ".join(r)).encode("utf-8", "surrogatepass") for r in reduced if r]


def _train(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary's content; the end of the samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b" "


def _toxic_dictionary(samples: list[bytes]) -> bytes:
    """Trained on the samples; beginnings that training left out, as few texts have them, come first."""
    content = _train(TOXIC_BYTES, samples)
    missing = {b for sample in samples for b in sample.split() if b" " + b not in content}
    return b"".join(b" " + b for b in sorted(missing)) + content


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None], gains: _Gains | None = None) -> np.ndarray:
        """Probability that each text is toxic."""
        x = _features(texts, gains or _Gains(self.toxic, self.ordinary))
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -30, 30)))


def _pieces(text: str, chars: int) -> str:
    """About ``chars`` characters of a text: all of a shorter one, else ten pieces evenly spread from its start to its end."""
    if len(text) <= chars:
        return text
    size = max(1, chars // 10)
    return " ".join(text[at : at + size] for at in np.linspace(0, len(text) - size, 10).astype(int))


def fit(toxic: list[str], ordinary: list[str], sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train both dictionaries and calibrate the thresholds' weights by logistic regression.

    The ordinary dictionary is trained on about ``sample_chars`` characters of each
    ordinary text, taken from all over it; everything else uses the whole texts.
    Without toxic texts every score is near 0, without ordinary ones near 1.
    """
    order = np.random.default_rng(0).permutation(len(ordinary))
    both = (_toxic_dictionary(_over_represented(toxic, ordinary)),
            _train(ORDINARY_BYTES, [_pieces(ordinary[i], sample_chars).lower().encode("utf-8", "surrogatepass") for i in order]))
    if not toxic or not ordinary:
        return ToxicityModel(*both, (30.0 if toxic else -30.0, *[0.0] * len(GAINS)))
    x = _features([*toxic, *ordinary], _Gains(*both))
    x = np.column_stack([np.ones(len(x)), x])
    y = np.arange(len(x)) < len(toxic)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[0.1] * len(GAINS)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return ToxicityModel(*both, tuple(map(float, w)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_ordinary: int = MAX_ORDINARY,
                  max_chars: int = MAX_CHARS) -> ToxicityModel:
    """Fit on at most ``max_toxic`` and ``max_ordinary`` labelled texts, of each its first ``max_chars`` characters.

    ``labels`` has doc_id and toxic (1 or 0; null is no label). Held-out documents are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    texts = []
    for value, most in ((1, max_toxic), (0, max_ordinary)):
        chosen = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.left("text", F.lit(max_chars)).alias("text")).collect()
        texts.append([r.text or "" for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))])
    return fit(*texts)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity, the probability that the whole text is toxic.

    A null text counts as an empty one. Rows that repeat get equal scores. An
    existing column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = _Gains(sent.value.toxic, sent.value.ordinary)
        for texts in parts:
            yield pd.Series(sent.value.scores(texts.where(texts.notna(), None).tolist(), gains))

    return docs.withColumn("toxicity", scored(F.col("text")))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document, by a model that learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
