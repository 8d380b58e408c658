"""Word shingles of whole texts as sorted sets of 64-bit hashes, a batch at a time.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. A text's set holds one
hash per distinct run of ``n`` consecutive words. A text with fewer words has
its whole word sequence as its only shingle; one without words has none.

Everything is computed on the UTF-8 bytes of many texts at once: a word's hash
is a polynomial over a random value per byte, a shingle's hash a random linear
combination of its words' hashes, both modulo 2**64 and then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_WORD = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {"n": 0, "up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to n - 1."""
    if _powers["n"] < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's first word number (plus the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    up, down = _powers_to(len(data))
    sums = np.add.reduceat(_BYTE[data] * up[: len(data)], starts)
    return scramble(sums * down[starts]), np.searchsorted(starts, begins)


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes (uint64) of its ``n``-word shingles."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _chunk_sets(chunk, n)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_sets(chunk, n)


def _chunk_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    words, first = _word_hashes(texts)
    count = max(0, len(words) - n + 1)
    runs = np.zeros(count, np.uint64)
    for j in range(n):
        runs += words[j : j + count] * _WORD[j]
    runs = scramble(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        elif b > a:
            yield scramble((words[a:b] * _WORD[: b - a]).sum(dtype=np.uint64, keepdims=True) + _WORD[-1])
        else:
            yield np.zeros(0, np.uint64)
