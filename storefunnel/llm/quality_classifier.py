"""Text quality scores from a factorisation machine.

Features are a text's hashed words, its structure (shares of symbols, capitals,
repeated lines and so on) and its size. Besides a weight, every feature has a
short vector, and two features that occur together add the product of their
vectors to the score. With x the feature values and v the vectors, all those
products sum to half of (sum of v x) squared less the sum of (v x) squared, so a text
is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storefunnel.llm.labelled import is_held_out, labelled_texts
from storefunnel.llm.quality_rules import statistics
from storefunnel.llm.words import chunks, sums_by_text, texts_of, words_of

BITS = 14
FACTORS = 8
# Structure statistics and, last, the sizes of a text.
STRUCTURE = (
    "symbols_per_word",
    "capital_share",
    "exclamations_per_word",
    "doubled_word_share",
    "repeated_window_share",
    "short_word_share",
    "mean_word_length",
    "repeated_line_share",
    "n_words",
    "word_chars",
)


@dataclass(frozen=True)
class Features:
    """Feature ``index[i]`` has value ``value[i]``; text ``d`` has the range ``first[d]`` to ``first[d + 1]``."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def structure(column: pa.Array) -> np.ndarray:
    """One row of structure and size values per text, on a logarithmic scale."""
    found = statistics(column)
    return np.log1p(np.stack([found[name] for name in STRUCTURE], axis=1).astype(float))


def word_features(column: pa.Array) -> Features:
    """Each distinct hashed word of each text with the root of its share of the text's words."""
    texts = texts_of(column)
    words = words_of(texts)
    bucket = (texts.span_hashes(words.starts, words.ends) >> np.uint64(64 - BITS)).astype(np.int64)
    keys, times = np.unique((words.text_index() << BITS) | bucket, return_counts=True)
    text = keys >> BITS
    return Features(keys & ((1 << BITS) - 1), np.sqrt(times / words.counts()[text]), np.searchsorted(text, np.arange(len(column) + 1)))


def joined(words: Features, dense: np.ndarray) -> Features:
    """The words' features followed by one feature for each column of ``dense``."""
    n, width = dense.shape
    counts = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(counts + width)])
    index = np.empty(first[-1], dtype=np.int64)
    value = np.empty(first[-1])
    at = np.arange(len(words.index)) + np.repeat(np.arange(n) * width, counts)
    index[at], value[at] = words.index, words.value
    at = (first[1:, None] - width + np.arange(width)).ravel()
    index[at], value[at] = np.tile((1 << BITS) + np.arange(width), n), dense.ravel()
    return Features(index, value, first)


@dataclass
class FactorisationMachine:
    """``table`` has each feature's weight in column 0 and its vector in the others."""

    bias: float
    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scaled(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.centre) / self.scale, -3, 3) / 3

    def margins(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log odds of each text, its summed vectors, and every feature's own part of them."""
        parts = self.table[features.index] * features.value[:, None]
        sums = sums_by_text(parts, features.first)
        squares = sums_by_text((parts[:, 1:] ** 2).sum(axis=1), features.first)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums, parts

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        margins, _, _ = self.margins(joined(word_features(column), self.scaled(structure(column))))
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def train(words: list[tuple[np.ndarray, np.ndarray]], dense: np.ndarray, labels: np.ndarray, passes: int = 6, rate: float = 0.1, batch: int = 100, seed: int = 0) -> FactorisationMachine:
    """Adaptive gradient steps on the logistic loss, ``batch`` texts at a time."""
    rng = np.random.default_rng(seed)
    size = (1 << BITS) + len(STRUCTURE)
    table = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, FACTORS))], axis=1)
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    centre, scale = (dense.mean(axis=0), dense.std(axis=0) + 1e-6) if len(dense) else (np.zeros(len(STRUCTURE)), np.ones(len(STRUCTURE)))
    model = FactorisationMachine(float(np.log(share / (1 - share))), table, centre, scale)
    dense = model.scaled(dense)
    seen = np.full_like(table, 1e-6)
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            if not len(rows):
                continue
            first = np.concatenate([[0], np.cumsum([len(words[r][0]) for r in rows])])
            chosen = Features(np.concatenate([words[r][0] for r in rows]), np.concatenate([words[r][1] for r in rows]), first)
            features = joined(chosen, dense[rows])
            margins, sums, parts = model.margins(features)
            error = (1 / (1 + np.exp(-np.clip(margins, -50, 50))) - labels[rows]) / len(rows)
            text = np.repeat(np.arange(len(rows)), np.diff(features.first))
            slope = sums[text] - parts
            slope[:, 0] = 1
            slope *= (error[text] * features.value)[:, None]
            step = np.stack([np.bincount(features.index, weights=column, minlength=size) for column in slope.T], axis=1)
            seen += step * step
            table -= rate * step / np.sqrt(seen)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> FactorisationMachine:
    """Learn from at most ``max_rows`` documents that ``labels.quality`` marks, outside the held-out fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = word_features(batch.column("text"))
            ranges = list(zip(words.first[:-1], words.first[1:]))
            index, value = words.index.astype("<i4"), words.value.astype("<f4")
            yield pa.record_batch(
                {
                    "buckets": pa.array([index[a:b].tobytes() for a, b in ranges], pa.binary()),
                    "shares": pa.array([value[a:b].tobytes() for a, b in ranges], pa.binary()),
                    "dense": pa.array([row.tobytes() for row in structure(batch.column("text"))], pa.binary()),
                    "label": batch.column("label"),
                }
            )

    rows = labelled_texts(docs, labels, "quality", max_rows).mapInArrow(run, "buckets binary, shares binary, dense binary, label int").collect()
    rows.sort(key=tuple)  # the same order on every run
    words = [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    dense = np.frombuffer(b"".join(r.dense for r in rows)).reshape(-1, len(STRUCTURE))
    return train(words, dense, np.array([r.label for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """Every row's ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A missing or empty text is scored by its structure alone. Columns other
    than ``doc_id`` and ``text`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.scores(batch.column("text")))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (scored.score >= threshold).cast("int").alias("predicted"))
