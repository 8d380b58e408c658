"""Encodes texts with a byte-pair vocabulary, and decodes the ids again.

Merging pairs in order of rank leaves exactly one token at the end of every prefix of
a word. That token is found from left to right: an automaton over the vocabulary gives
all tokens that end at a position, and the right one is the one that merging would
leave beside the last token of the prefix before it. Following these last tokens back
from the end of the word gives its ids, in time that grows with the word's length only.

Texts are cut at white space, which no token spans, and the ids of every piece are
remembered, so that a word is worked out once per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64

# Byte-level vocabularies write a byte as the character of that code if it is visible, the others as those from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class Merges:
    """The merge rules of a vocabulary, and which tokens they leave side by side."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str] | str], word_end: str) -> None:
        import ahocorasick

        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, (a, b) in enumerate(pairs):
            token = vocab[a + b]
            self.rank[vocab[a], vocab[b]] = self.made[token] = rank
            self.parts[token] = vocab[a], vocab[b]
        # A token that no rule makes is a single symbol; each gets a character of its own.
        self.inside, self.at_end, spelled = {}, {}, {}
        for name, token in vocab.items():
            if token not in self.parts:
                spelled[token] = chr(len(spelled) + 1)
                if word_end and len(name) > len(word_end) and name.endswith(word_end):
                    self.at_end[name[: -len(word_end)]] = spelled[token]
                else:
                    self.inside[ord(name)] = spelled[token]
        if not word_end:
            self.at_end = {chr(c): s for c, s in self.inside.items()}
        for token in sorted(self.parts, key=self.made.__getitem__):
            spelled[token] = "".join(spelled[part] for part in self.parts[token])
        self.length = {token: len(symbols) for token, symbols in spelled.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, symbols in spelled.items():
            self.automaton.add_word(symbols, token)
        self.automaton.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.beside: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side of ``token`` while it grows, each with the rank of the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found, at, ended = [], token, inf
            while True:
                found.append((at, ended))
                if at not in self.parts:
                    break
                ended, at = self.made[at], self.parts[at][side]
            found.reverse()
            self.edges[token, side] = found
        return found

    def stay_apart(self, left: int, right: int, before: float = inf) -> bool:
        """Whether no merge with a rank below ``before`` joins parts of the two tokens across their border.

        Both grow by merges in order of rank. As long as two parts meet at the border, a rule
        for them must not come before the merges that end them; of equal rules, the left one goes first.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.rank.get((a, b), inf)
            if across < before and across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def stands_alone(self, token: int) -> bool:
        """Whether merging the symbols of ``token`` gives the token itself."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.stay_apart(left, right, self.made[token]) and self.stands_alone(left) and self.stands_alone(right)

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` comes last in a text whose earlier part ends with ``before``, or that is only the token (-1)."""
        found = self.stands_alone(token) and (before < 0 or self.stay_apart(before, token))
        remember(self.beside, (before, token), found)
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        symbols = word[:-1].translate(self.inside) + self.at_end[word[-1]]
        # The last token of each prefix; -1 stands for none, in front of the word.
        last: list[int | None] = [None] * len(symbols) + [-1]
        length, beside = self.length, self.beside
        for end, token in self.automaton.iter(symbols):
            if last[end] is None:
                before = last[end - length[token]]
                if before is not None:
                    fits = beside.get((before, token))
                    if self.follows(before, token) if fits is None else fits:
                        last[end] = token
        ids, at = [], len(symbols) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]


class Pieces(dict):
    """Ids of text pieces without white space, as the bytes of 32-bit integers; works out what it does not hold."""

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model, steps = stated["model"], stated["normalizer"]["normalizers"]
        split, *rest = stated["pre_tokenizer"]["pretokenizers"]
        if (model["type"] != "BPE" or model["unk_token"] or model["continuing_subword_prefix"] or stated["decoder"]
                or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in rest] != ["ByteLevel"]):
            raise ValueError(f"{path} is not a lower-case byte-pair vocabulary without a decoder")
        self.rules = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        # The library splits the words that need it; its own merging is not used, so that it can do without the vocabulary.
        tokenizer = Tokenizer.from_str(json.dumps(stated | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}))
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        # Texts of these characters alone are normal once in lower case, and cheaper to split here.
        self.latin, self.words_in = re.compile("[!-~\xa1-\u024f]*"), regex.compile(split["pattern"]["Regex"]).findall
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """The words of a text, their UTF-8 bytes written as the vocabulary writes bytes."""
        if self.latin.fullmatch(text):
            return [w if w.isascii() else w.encode().decode("latin-1").translate(BYTES) for w in self.words_in(text.lower())]
        return [word for word, _ in self.split(self.normalize(text))]

    def __missing__(self, piece: bytes) -> bytes:
        ids = []
        text = piece.decode("utf-8", "replace")
        for part in self.cut.split(text) if "|" in text else [text]:
            if part in self.special:
                ids.append(pack("<i", self.special[part]))
            elif part:
                for word in self._words(part):
                    found = self.known.get(word)
                    if found is None:
                        tokens = self.rules.encode(word)
                        found = pack(f"<{len(tokens)}i", *tokens)
                        if len(word) <= LONGEST_REMEMBERED:
                            remember(self.known, word, found)
                    ids.append(found)
        joined = b"".join(ids)
        if len(piece) <= LONGEST_REMEMBERED:
            remember(self, piece, joined)
        return joined


def remember(known: dict, key: object, value: object) -> None:
    """Add an entry, after dropping all if there are too many."""
    if len(known) >= REMEMBERED:
        known.clear()
    known[key] = value


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """The vocabulary at ``path``, kept for the tasks that this Python process runs later."""
    return Pieces(path)


def token_names(path: str) -> pa.Array:
    """The string of every token of the vocabulary at ``path``, by id."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    names = {i: name for name, i in stated["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stated["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids) from those of (doc_id, text in UTF-8)."""
    pieces = load(vocabulary)
    for batch in batches:
        found = [b"".join(map(pieces.__getitem__, (text.as_py() or b"").split())) for text in batch.column(1)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids, text) from those of (doc_id, ids)."""
    names = token_names(vocabulary)
    for batch in batches:
        ids = batch.column(1)
        if ids.null_count:
            ids = pc.fill_null(ids, pa.scalar([], ids.type))
        ends = np.cumsum(np.append(0, pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
        words = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(ids.flatten()))
        texts = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])


def _utf8(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return doc_id and ids, the token ids of ``text``, for every row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizer.json``, readable on every machine. The ids are
    those that the ``tokenizers`` library gives with add_special_tokens=False. A special token's
    string in a text is that token. A null or empty text, or one of white space, has no ids.
    Repeated rows are encoded one by one; other columns are ignored.
    """
    return _utf8(docs).mapInArrow(lambda batches: _encoded(batches, vocabulary), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to a table of doc_id and ids: the tokens' strings with a space between them, special ones included.

    That is what the ``tokenizers`` library decodes where a vocabulary states no decoder. No ids, or null, give an empty text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, vocabulary), "doc_id bigint, ids array<int>, text string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """What :func:`decode` gives for the result of :func:`encode`, in one step, with one Python process per task."""
    return _utf8(docs).mapInArrow(lambda batches: _decoded(_encoded(batches, vocabulary), vocabulary), "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
