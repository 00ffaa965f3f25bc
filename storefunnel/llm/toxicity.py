"""Toxicity scores by logistic regression, trained with FTRL-proximal updates.

Features are hashed: single words, the first letters of words (so that
inflected forms share a weight), pairs of neighbouring words, and pairs with
one word between them. A feature counts once however often a text has it, so a
long text is judged like a short one. Each weight has its own learning rate, and the L1 penalty
leaves most weights at exactly zero: only the others travel to the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storefunnel.llm.labelled import is_held_out, labelled_texts
from storefunnel.llm.words import NOT_ALPHANUMERIC, chunks, lower_ascii, mix, texts_of, words_of

BITS = 20
STEM_BYTES = 4


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all texts, and the index of the text that each belongs to."""
    texts = lower_ascii(texts_of(column))
    words = words_of(texts, NOT_ALPHANUMERIC)
    whole = texts.span_hashes(words.starts, words.ends)
    stem = texts.span_hashes(words.starts, np.minimum(words.ends, words.starts + STEM_BYTES))
    text = words.text_index()
    found, owners = [whole, mix(stem + np.uint64(1))], [text, text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(whole[:-gap] * np.uint64(3) + whole[gap:] + np.uint64(gap))[same])
        owners.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """The bias and the weights that are not zero."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def scores(self, column: pa.Array, table: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; ``table`` is :meth:`dense`."""
        found, text = features(column)
        weighty = np.flatnonzero(table[found])
        once = np.unique((text[weighty].astype(np.int64) << BITS) | found[weighty])
        margin = np.bincount(once >> BITS, weights=table[once & ((1 << BITS) - 1)], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(margin + self.bias, -50, 50)))

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[self.index] = self.weight
        return table


def train(
    examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0, passes: int = 2
) -> ToxicityModel:
    """FTRL-proximal over ``examples``, each the distinct features of one text, in the order given."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    bias = np.log(share / (1 - share))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in zip(examples, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -50, 50))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - rate * w
            n[at] += error * error
    learned = weights(np.arange(1 << BITS))
    index = np.flatnonzero(learned)
    return ToxicityModel(float(bias), index.astype(np.int32), learned[index].astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` documents that ``labels.toxic`` marks, outside the held-out fold.

    The executors turn the texts into features; only those of the sample reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, text = features(batch.column("text"))
            once = np.unique((text.astype(np.int64) << BITS) | found)
            ends = np.searchsorted(once >> BITS, np.arange(batch.num_rows + 1))
            packed = (once & ((1 << BITS) - 1)).astype("<i4")
            sets = [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({"features": pa.array(sets, pa.binary()), "label": batch.column("label")})

    rows = labelled_texts(docs, labels, "toxic", max_rows).mapInArrow(run, "features binary, label int").collect()
    rows.sort(key=lambda r: (zlib.crc32(r.features), r.features, r.label))  # the same order on every run
    return train([np.frombuffer(r.features, "<i4") for r in rows], np.array([r.label for r in rows], dtype=float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row's ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A missing or empty text gets the score of a text with no telling feature.
    Columns other than ``doc_id`` and ``text`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in chunks(batches):
            score = pa.array(model.scores(batch.column("text"), table))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (scored.score >= 0.5).cast("int").alias("predicted"))
