"""The trie of conversations and its totals, against brute force over made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from patchledger.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node int"


def brute_force(talks):
    members, kids = defaultdict(list), Counter()
    for name, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for path in members:
        kids[path[:-1]] += bool(path)
    out = []
    for path, names in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(name for name in names if len(talks[name]) == len(path))
        out.append((min(names), len(path), min(members[path[:-1]]) if path else None, len(names),
                    kids[path], sum(not kids[p] for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_totals(spark, monkeypatch, block):
    # Random short turns, a very long conversation, one that leaves it late, and many alike.
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", block)
    rng = random.Random(1)
    talks = {i: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randrange(7))]
             for i in range(60)}
    talks[70] = [("user", f"turn {i % 7}") for i in range(150)]
    talks[71] = talks[70][:120] + [("user", "other")] * 20
    talks |= {i: [("user", "hello"), ("assistant", "hello")] for i in range(95, 112)}
    rows = [(name, i or None, role or None, text or None, "x", 1)
            for name, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(name,) for name in talks], "conv_id bigint")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(talks)


def test_equal_turn_numbers_and_repeated_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "z"), (1, 0, "user", "a")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str)
    assert got == brute_force({1: [("user", t) for t in "zaab"]})


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    ids = spark.createDataFrame([(4,), (2,), (4,)], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie.prefix_trie(empty, ids).collect()]
    assert got == brute_force({2: [], 4: []})
