"""Prefix trie against a plain dictionary of prefixes."""

import random
from hashlib import sha256

import pytest

from dualsite.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, kept string"


def plain_nodes(conversations):
    """conversations: id -> list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(other) == len(node) + 1 for other in below),
                     sum(not any(o[:len(other)] == other and len(o) > len(other) for o in below) for other in below),
                     sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard", [3, 4096])
def test_nodes_equal_plain_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = random.Random(6)
    # Chat turns made up for the test.
    said = [("user", "hi"), ("user", "é?"), ("assistant", "hi"), ("", "userhi"), ("user", "")]
    conversations = {i * 3 - 9: rng.choices(said[:rng.choice([1, 2, 5])], k=rng.choice([0, 1, 2, 3, 6])) for i in range(60)}
    conversations |= {1000 + i: [said[0]] * 19 for i in range(8)} | {2000: [said[0]] * 37}
    rows = [(i, t, role or None, text or None, "own") for i, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS), ids.union(ids)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_nodes(conversations)


def test_missing_numbers_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, "user", "next", ""), (2, 7, "user", "first", ""),
            (2, 7, "user", "first", ""), (None, 0, "user", "of no conversation", "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = prefix_trie.prefix_nodes(turns, turns.select("conv_id")).collect()
    first, following = ("user", "first"), ("user", "next")
    assert sorted(map(tuple, got), key=repr) == plain_nodes({1: [first, following], 2: [first, first]})
    assert prefix_trie.prefix_nodes(turns.limit(0), turns.select("conv_id").limit(0)).collect() == []
