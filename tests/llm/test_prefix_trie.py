"""Tries of made-up conversations against a plain tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from storefunnel.llm import prefix_trie as trie

TURNS = "array<struct<role: string, text: string>>"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members.setdefault(tuple(conversations[c][:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


def found_trie(conversations) -> list[tuple]:
    return sorted(tuple(r) for r in trie.prefix_trie(conversations).collect())


def talk(rng: random.Random) -> list[tuple[str, str]]:
    return [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no", "a b"])) for _ in range(rng.randrange(5))]


@pytest.mark.parametrize("counters", [1 << 15, None])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, counters):
    rng = random.Random(3)
    conversations = {rng.randrange(-50, 10**12): talk(rng) for _ in range(150)}
    conversations |= {k: [("user", "same"), ("assistant", "answer")] * 6 for k in range(90)}
    conversations |= {k: [("user", "same"), ("user", f"only {k}"), ("user", "x")] for k in range(100, 130)}
    conversations |= {200: [], 201: [("a", "bc")], 202: [("ab", "c")]}
    if counters:  # a table so full that it proves nothing must not change the result
        monkeypatch.setattr(trie, "shared_counters", lambda found, width: trie.np.full(width // 4, 255, dtype="uint8"))
    rows = [(c, turns, "clash") for c, turns in conversations.items()]
    df = spark.createDataFrame(rows, f"conv_id bigint, turns {TURNS}, depth string")
    assert found_trie(df) == plain_trie(conversations)


def test_tails_stay_out_of_the_exact_groups(spark):
    rows = [(k, [("user", "hello"), ("assistant", f"answer {k}"), ("user", "thanks")]) for k in range(500)]
    found = trie.screened(trie.beginnings(spark.createDataFrame(rows, f"conv_id bigint, turns {TURNS}")))
    shared = [r.n_shared for r in found.collect()]
    assert min(shared) == 2 and sum(n > 2 for n in shared) < 25


def test_odd_conversations(spark):
    rows = [(5, 1, "user", "b"), (5, None, "user", "a"), (5, 1, None, None), (5, 1, "user", "b"), (None, 0, "user", "a"), (3, 0, "user", "a")]
    turns = trie.conversations_of(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    expected = {5: [("user", "a"), ("", ""), ("user", "b"), ("user", "b")], 3: [("user", "a")]}
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == expected
    assert found_trie(turns) == plain_trie(expected)
    missing = spark.createDataFrame([(1, None), (1, None), (None, [("a", "b")]), (2, [(None, None)])], f"conv_id bigint, turns {TURNS}")
    assert found_trie(missing) == plain_trie({1: [], 2: [("", "")]})
    assert found_trie(missing.where(F.lit(False))) == []
