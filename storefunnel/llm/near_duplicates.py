"""Near-duplicate documents by SimHash fingerprints, found with a generalised pigeonhole search.

Two fingerprints that differ in at most ``max_bits`` of their 64 bits must be
close in at least one of any few groups of bits. The search

1. puts bits that tend to be set together into the same group, so that the
   groups are as independent of each other as they can be;
2. counts how often each value of each group occurs, and from that how many
   pairs of fingerprints lie within 0, 1, 2, ... bits of each other there;
3. divides the allowed difference unevenly among the groups, by dynamic
   programming over those counts, so that groups with frequent values get the
   strictest share or none, and joins groups into wider ones where that is
   cheaper, as it is with very many fingerprints;
4. joins every fingerprint with those whose group value lies within the group's
   share, and keeps the pairs whose whole fingerprints are close enough.

No link is missed. Copies with the same fingerprint take part once, and a
frequent group value is a skewed join key, which Spark splits over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.simhash import fingerprints
from storefunnel.llm.tables import connected_components, saved
from storefunnel.llm.words import chunks

# Cost of sending one probe to the join, in pairs compared.
PROBE_COST = 20


def document_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (bigint) of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = fingerprints(batch.column("text"), shingle_words).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value; column ``k`` is bit ``k``, counted from the lowest."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """The absolute correlation of every two fingerprint bits, over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((64, 64)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
        cells = np.append(together.ravel(), n)
        yield pa.record_batch({"cell": pa.array(np.arange(len(cells))), "n": pa.array(cells)})

    sums = prints.select("fingerprint").mapInArrow(run, "cell bigint, n double").groupBy("cell").agg(F.sum("n"))
    cells = dict(tuple(r) for r in sums.collect())
    n = max(cells.get(4096, 0.0), 1.0)
    joint = np.array([cells.get(k, 0.0) for k in range(4096)]).reshape(64, 64) / n
    share = np.diag(joint)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return np.abs((joint - np.outer(share, share)) / np.outer(spread, spread))


def group_bits(correlations: np.ndarray, groups: int) -> list[list[int]]:
    """Divide the bits into equal groups, each grown from its most correlated bits."""
    correlations = correlations.copy()
    np.fill_diagonal(correlations, 0)
    free, result = set(range(64)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        group = [max(sorted(free), key=lambda b: correlations[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: correlations[b, group].sum()))
            free.remove(group[-1])
        result.append(sorted(group))
    return result


def pairs_apart(prints: DataFrame, groups: list[list[int]], max_bits: int) -> np.ndarray:
    """For each group of bits and each distance 0..max_bits, how many ordered pairs are exactly that far apart there.

    Exact: the counts of all group values (at most 2**16 for each of four
    groups) are compared with themselves by a Walsh-Hadamard transform.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.int64)
            for g, group in enumerate(groups):
                value, n = np.unique(bits[:, group] @ (1 << np.arange(len(group))), return_counts=True)
                yield pa.record_batch({"g": pa.array(np.full(len(value), g)), "value": pa.array(value), "n": pa.array(n)})

    counts = prints.select("fingerprint").mapInArrow(run, "g bigint, value bigint, n bigint")
    counts = counts.groupBy("g", "value").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros((len(groups), max_bits + 1))
    for g, group in enumerate(groups):
        spectrum = np.zeros(1 << len(group))
        own = counts[counts.g == g]
        spectrum[own.value.to_numpy(dtype=np.int64)] = own.n

        def transform(x: np.ndarray) -> np.ndarray:
            for k in range(len(group)):
                x = x.reshape(-1, 2, 1 << k)
                x = np.stack([x[:, 0] + x[:, 1], x[:, 0] - x[:, 1]], axis=1)
            return x.ravel()

        pairs = transform(transform(spectrum) ** 2) / len(spectrum)
        distance = np.bitwise_count(np.arange(len(spectrum)))
        result[g] = np.bincount(distance, weights=pairs, minlength=max_bits + 1)[: max_bits + 1]
    return result


def allocate(costs: np.ndarray, max_bits: int) -> list[int]:
    """The cheapest threshold for each group; -1 leaves a group out.

    ``costs[g][t]`` is the cost of searching group ``g`` within ``t`` bits. The
    thresholds plus one add up to ``max_bits + 1``: a pair within ``max_bits``
    cannot exceed every group's threshold.
    """
    best = {0: (0.0, [])}
    for row in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1 - spent):
                option = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t + 1 not in new or option < new[spent + t + 1]:
                    new[spent + t + 1] = option
        best = new
    return best[max_bits + 1][1]


def joined_groups(n: int) -> Iterator[list[list[int]]]:
    """All ways to leave each of ``n`` groups alone or join it with one other."""
    if n == 0:
        yield []
        return
    for rest in joined_groups(n - 1):
        yield [*rest, [n - 1]]
        for k, other in enumerate(rest):
            if len(other) == 1:
                yield [*rest[:k], [*other, n - 1], *rest[k + 1 :]]


def plan_search(layout: list[list[int]], apart: np.ndarray, n: int, groups: int | None = None) -> list[tuple[list[int], int]]:
    """The groups of bits to search and the threshold of each, at the least cost for ``n`` fingerprints.

    ``layout`` and ``apart`` are narrow groups and their :func:`pairs_apart`.
    Joined groups are taken as independent of each other. ``groups`` fixes their number.
    """
    max_bits, best = apart.shape[1] - 1, (np.inf, [])
    for joined in joined_groups(len(layout)):
        if groups not in (None, len(joined)):
            continue
        costs = []
        for parts in joined:
            share = apart[parts[0]] / n**2
            for g in parts[1:]:
                share = np.convolve(share, apart[g] / n**2)[: max_bits + 1]
            width = sum(len(layout[g]) for g in parts)
            costs.append(np.cumsum(share) * n**2 + PROBE_COST * n * np.cumsum([comb(width, d) for d in range(max_bits + 1)]))
        thresholds = allocate(np.array(costs), max_bits)
        cost = sum(row[t] for row, t in zip(costs, thresholds) if t >= 0)
        if cost < best[0]:
            best = cost, [(sorted(b for g in parts for b in layout[g]), t) for parts, t in zip(joined, thresholds) if t >= 0]
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, max_bits: int = 4, groups: int | None = None) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once. With more fingerprints, fewer
    groups make each join key longer and the compared pairs fewer; their number
    follows from the costs unless ``groups`` gives it.
    """
    layout = group_bits(bit_correlations(prints), max(4, groups or 4))
    n = max(prints.count(), 1)
    searched = []
    for g, (group, threshold) in enumerate(plan_search(layout, pairs_apart(prints, layout, max_bits), n, groups)):
        flips = [_signed(sum(1 << b for b in bits)) for d in range(threshold + 1) for bits in combinations(group, d)]
        mask = F.lit(_signed(sum(1 << b for b in group))).cast("bigint")
        searched.append(F.struct(F.lit(g).alias("g"), mask.alias("mask"), F.lit(flips).cast("array<bigint>").alias("flips")))
    every = prints.select("fingerprint", F.inline(F.array(*searched))).withColumn("own", F.col("fingerprint").bitwiseAND(F.col("mask")))
    probes = every.select(F.col("fingerprint").alias("a"), "g", "own", F.explode("flips").alias("flip"))
    left = probes.select("a", "g", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    right = every.select(F.col("fingerprint").alias("b"), "g", F.col("own").alias("value"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right, (left.g == right.g) & (left.value == right.value) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``max_bits`` differing bits,
    itself included. Documents without words share fingerprint 0 and are
    linked like any others. Other columns are left out, so any names may
    occur. A missing ``doc_id`` never names a group.
    """
    prints = saved(document_fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = distinct.join(linked.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint", "left")
    groups = saved(groups.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay as they are. Equal rows count once; rows without a
    ``doc_id`` cannot be told apart and stay.
    """
    others = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns).distinct()
