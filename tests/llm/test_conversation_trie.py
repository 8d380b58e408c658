"""The prefix tree against one built turn by turn. All turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ladderflow.llm.conversation_trie import RangeMinima, prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, depth int"


def _expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, _ in conversations:
        if conv is not None:
            path = tuple((role or "", text or "") for role, text in turns or [])
            ends[path].append(conv)
            for d in range(len(path) + 1):
                members[path[:d]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def _conversations(n, seed=2):
    draw = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "Ñ" * 9), (None, "x"), ("user", None), ("user", "")]
    rows = [(i * 37 - 500, [draw.choice(turns[: 1 + min(d, 5)]) for d in range(draw.randint(0, 7))], i) for i in range(n)]
    rows += [(10**6 + i, [("user", "copied"), ("assistant", "again")], 0) for i in range(n // 2)]
    return [*rows, (5 * 10**6, None, 0), (None, [("user", "no id")], 0), (6 * 10**6, [("user", "long")] * 400, 0)]


@pytest.mark.parametrize("part_turns", [1_000_000, 60, 1])
def test_equals_a_tree_built_turn_by_turn(spark, part_turns):
    rows = _conversations(40 if part_turns == 1 else 600)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), part_turns).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in got) == _expected(rows)


def test_tables_with_one_node_or_none(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    (root,) = prefix_trie(spark.createDataFrame([(4, [], 0), (3, None, 0)], SCHEMA)).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())


def test_range_minima():
    values = np.random.default_rng(1).integers(0, 9, 37)
    minima = RangeMinima(values)
    for at in range(37):
        for least in range(10):
            for step in (1, -1):
                run = list(values[at:] if step > 0 else values[: at + 1][::-1])
                far = next((i for i, v in enumerate(run) if v < least), len(run))
                assert minima.reach(np.array([at]), np.array([least]), step)[0] == far
        for last in range(at, 37):
            assert minima.smallest(np.array([at]), np.array([last]))[0] == values[at : last + 1].min()
