"""Mixes against a plain seat-by-seat apportionment and a plain sharing of what sources cannot give."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storefunnel.llm.mixing import apportion, mix_sources, repeating_weights, source_targets


def plain_seats(votes: dict, seats: int) -> dict:
    won = dict.fromkeys(votes, 0)
    for _ in range(seats if any(votes.values()) else 0):
        won[min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))] += 1
    return won


def plain_targets(sizes: dict, weights: dict) -> dict:
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if 3 * sizes[s] <= level * weights[s]}
        targets |= {s: 3.0 * sizes[s] if s in full else level * weights[s] for s in full or free}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    return targets


def test_quotas_equal_seat_after_seat(spark):
    rng = random.Random(2)
    groups = {g: ({p: rng.choice([0, 1, rng.randrange(50), rng.randrange(10**6)]) for p in range(rng.randrange(1, 40))}, rng.randrange(300)) for g in range(25)}
    groups[25] = ({0: 0, 1: 0}, 0)
    rows = [(g, p, votes, seats) for g, (parties, seats) in groups.items() if any(parties.values()) or not seats for p, votes in parties.items()]
    found = apportion(spark.createDataFrame(rows, "g int, p int, votes bigint, seats bigint"), ["g"], ["p"]).collect()
    assert len(found) == len(rows)
    expected = {g: plain_seats(*value) for g, value in groups.items()}
    assert all(r.quota == expected[r.g][r.p] for r in found)


def test_targets_share_what_small_sources_cannot_give(spark):
    rng = random.Random(4)
    for _ in range(4):
        sizes = {f"s{k}": rng.choice([0, 3, rng.randrange(100), rng.randrange(10**6)]) for k in range(rng.randrange(1, 9))}
        weights = {s: rng.choice([5, 2, 1]) for s in sizes}
        rows = [(s, sizes[s], weights[s]) for s in sizes]
        found = source_targets(spark.createDataFrame(rows, "source string, source_size bigint, weight int")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes, weights))


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = {"a": 400, "b": 30, "c": 60, None: 5, "no text": 2}
    rows = [(n, "x " * (0 if s == "no text" else rng.choice([1, 40, 300])), s, "clash") for s, k in sources.items() for n in range(k)]
    rows += [(None, None, "a", "clash"), (None, "one two three　four\n\tfive", "a", "clash"), (7, "x", "a", "clash"), (7, "x", "a", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mix = mix_sources(docs, repeating_weights(docs))
    found = mix.collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7), repeating_weights(docs)).collect()))
    sizes, taken, targets = {}, {}, {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    assert {r.source: r.source_size for r in found} == sizes
    assert targets == pytest.approx(plain_targets(sizes, {"a": 5, "b": 2, "c": 1, "no text": 5, None: 2}))
    assert all(abs(taken[s] - targets[s]) <= 16 + targets[s] / 100 for s in sizes)
    assert [r.size for r in found if r.doc_id is None and r.source == "a"] in ([0, 3], [3, 0])


def test_unweighted_sources_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c", "y")], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert {r.doc_id: (r.target, r.taken) for r in mix_sources(docs, weights, block_words=1).collect()} == {1: (3.0, 3), 2: (0.0, 0)}
    assert mix_sources(docs.where(F.lit(False)), weights).count() == 0
    assert mix_sources(docs.withColumn("text", F.lit(None).cast("string")), weights).agg(F.sum("taken")).first()[0] == 0
