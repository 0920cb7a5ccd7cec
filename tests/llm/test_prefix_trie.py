"""The trie of conversation beginnings against one built turn by turn in plain Python."""

import hashlib
import random

import pytest
from headway.llm import prefix_trie

# All conversations are made up for the tests.


def by_hand(talks):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = {}
    for at in sorted(members, key=len, reverse=True):
        below = [rows[n] for n in members if len(n) == len(at) + 1 and n[:-1] == at]
        own = (len(members[at]) - 1) * len(at[-1][1].encode()) if at else 0
        ends = ",".join(str(c) for c in sorted(members[at]) if len(talks[c]) == len(at))
        rows[at] = (min(members[at]), len(at), min(members[at[:-1]]) if at else None, len(members[at]), len(below),
                    sum(r[5] for r in below) or 1, own + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=lambda r: r[:2])


def rows_of(frame):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((tuple(r) for r in frame.select(*names).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("shard", [3, 20_000])
def test_against_a_trie_by_hand(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "isqrt", lambda n: 0)
    rng = random.Random(5)
    talks = {c: [("user", "same start é")] * (c % 5 > 0) + [(rng.choice("ua"), rng.choice(["x", "yy", ""])) for _ in range(rng.randrange(6))]
             for c in range(-3, 60)}
    talks |= {100 + c: [("user", "a common talk"), ("a", "yes " * 500)] * 6 for c in range(9)}
    talks |= {200: [("u", "long"), ("a", "talk")] * 60, 201: [], 202: []}
    turns = [(c, t, role, text, "x", 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string, size int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert rows_of(prefix_trie.prefix_trie(table, ids)) == by_hand(talks)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "first"), (1, 0, "a", None), (1, 0, "a", None), (2, 5, "", "first"), (2, 7, "a", ""), (None, 1, "a", "lost")]
    got = rows_of(prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)))
    assert got == by_hand({1: [("", "first"), ("a", ""), ("a", "")], 2: [("", "first"), ("a", "")]})
    assert rows_of(prefix_trie.prefix_trie(spark.createDataFrame([], schema))) == []
