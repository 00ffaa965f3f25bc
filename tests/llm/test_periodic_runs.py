"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from storefunnel.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng: random.Random) -> list[str]:
    """Made-up words with loops of all kinds: within loops, next to each other, edited, cut."""
    words: list[str] = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("ab") if rng.random() < 0.7 else str(rng.randrange(40)) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.3:
            part = part[:3] * rng.randrange(1, 8) + part
        part *= rng.randrange(1, 8)
        words += part[: rng.randrange(1, len(part) + 1)]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    texts = [looped(rng) for _ in range(600)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 3000, ["a", "b"] * 4]
    # A period that has each short sequence several times.
    texts.append((["a"] * 10 + ["b"] + ["a"] * 12 + ["b"]) * 5)
    first = np.cumsum([0, *map(len, texts)])
    names = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}))}
    start, end, period = find_runs(np.array([names[w] * 7919 + 1 for t in texts for w in t], dtype=np.uint64), first)
    text = np.searchsorted(first, start, side="right") - 1
    found = [[] for _ in texts]
    for t, a, b, q in zip(text, start - first[text], end - start, period):
        found[t].append((int(a), int(b), int(q)))
    for words, runs in zip(texts, found):
        assert runs == plain_runs(words), words


def test_texts_keep_one_period_of_each_run(documents):
    rng = random.Random(8)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(looped(rng))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "Ça va? " * 9 + "　x"), (103, "Ça va? " * 9 + "　x"), (None, "no no no no no no")]
    docs = documents(rows).withColumn("runs", F.lit("clash")).withColumn("collapsed", F.lit(0))
    found = collapse_runs(docs).collect()
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        expected.append((i, runs, plain_collapsed(words, runs)))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, [tuple(x) for x in r.runs], r.collapsed)) for r in found)
    assert collapse_runs(documents([])).count() == 0
