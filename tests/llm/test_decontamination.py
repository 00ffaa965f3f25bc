"""Planted copies of benchmark items are found, and nothing else."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefunnel.llm import decontamination
from storefunnel.llm.decontamination import align, find_benchmark_copies, without_benchmark_copies


def plain_align(item, text) -> int:
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = rng.integers(0, 6, rng.integers(1, 12)), rng.integers(0, 6, rng.integers(0, 30))
        assert align(item, text)[0] == plain_align(item, text)


@pytest.mark.parametrize("block_words", [1_000_000, 50])
def test_planted_items(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(1)
    vocabulary = ["the", "of", "and", "to", "in"] * 100 + [f"w{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [text(25) for _ in range(8)] + ["w1 w2 w3", "the", "", None]
    rows, planted = [], set()
    for i in range(400):
        body = text(200)
        if i % 2 == 0:  # half of all documents hold the same item
            body, _ = f"{body} {items[0].upper()}! {text(10)}", planted.add((i, 0))
        if i % 10 == 1:
            k = i % 7 + 1
            words = items[k].split()
            words[5], words[12] = "edited", "words, added"
            body, _ = f"{text(5)}\n{' '.join(words)} {body}", planted.add((i, k))
        rows.append((i, body))
    rows += [(900, None), (901, ""), (902, "the of " * 5000), (903, "see w1, w2; W3")]
    planted.add((903, 8))
    docs = documents(rows).withColumn("item_id", F.lit("clash")).withColumn("score", F.lit(0))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = find_benchmark_copies(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    assert all(r.end_word - r.first_word == 25 and r.score == 1 for r in found if r.item_id == 0)
    kept = without_benchmark_copies(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in planted}
    assert find_benchmark_copies(documents([]), benchmark).count() == 0
    assert without_benchmark_copies(docs, benchmark.limit(0)).count() == len(rows)


def test_short_items_are_found_however_common_their_words(spark, documents):
    filler = "what is the name of it and who said so in the end"  # made-up text of common words
    rows = [(i, f"{filler} {filler}") for i in range(20)]
    rows += [(20, f"{filler}. What is, the name who said? {filler}"), (21, "is the name of the")]
    items = [(0, "what is the name who said"), (1, "is the name of the"), (2, "Is the name of THE"), (3, "name is the of it")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.end_word - r.first_word, r.score) for r in find_benchmark_copies(documents(rows), benchmark).collect()}
    assert found == {(20, 0, 6, 1.0), (21, 1, 5, 1.0), (21, 2, 5, 1.0)}
    assert without_benchmark_copies(documents(rows), benchmark).count() == 20
