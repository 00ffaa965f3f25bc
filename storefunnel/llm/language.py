"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0, and the
language whose codeword fits the classifiers' margins best is chosen. Each bit
is a different split of the languages, so a few wrong bits do not change the
answer. A text that two codewords fit almost equally well is flagged.

The classifiers compare how often each trigram occurs on either side, so
training is one count over all learning documents: the counts per language and
trigram bucket are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.labelled import is_held_out
from storefunnel.llm.words import Texts, chunks, lower_ascii, texts_of

BUCKETS = 1 << 14
UNKNOWN = "und"


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram (A-Z as a-z), and each text's range in them."""
    data = lower_ascii(texts).data.astype(np.uint32)
    lengths = np.maximum(np.diff(texts.offsets) - 2, 0)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)
    across = np.zeros(len(bucket), dtype=bool)
    for back in (1, 2):
        across[(at := texts.offsets[1:-1] - back)[(at >= 0) & (at < len(bucket))]] = True
    return bucket[~across], np.concatenate([[0], np.cumsum(lengths)])


def codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per language; every column splits the languages differently.

    Up to five languages get every possible split. More get random splits,
    the best of many draws by the distance between the two closest codewords.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= 5:
        splits = range(1, 1 << (n_languages - 1))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(n_languages)])
    rng, best = np.random.default_rng(seed), (-1, None)
    width = 4 * int(np.ceil(np.log2(n_languages))) + 3
    for _ in range(500):
        code = rng.choice([-1, 1], (n_languages, width))
        distance = (width - (code @ code.T)[~np.eye(n_languages, dtype=bool)].max()) // 2
        if distance > best[0] and (np.abs(code.sum(axis=0)) < n_languages).all():
            best = (distance, code)
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """``weights[b]`` scores trigram buckets for bit ``b``; ``trust[b]`` is how well that bit separates its languages."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its probability, from each text's mean margins.

        The loss of a codeword is the logistic loss of every bit, weighted by
        ``trust``; short texts have less ``evidence``.
        """
        agreement = margins[:, None, :] * self.code[None] * np.minimum(evidence, 50)[:, None, None]
        losses = (np.logaddexp(0, -agreement) * self.trust).sum(axis=2) / self.trust.sum()
        chance = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best = losses.argmin(axis=1)
        return best, chance[np.arange(len(best)), best] / chance.sum(axis=1)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the text and ``lang`` of every document outside the held-out fold that has both."""
    learning = docs.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            bucket, ranges = trigrams(texts_of(batch.column("text")))
            languages, which = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            of_gram = np.repeat(which, np.diff(ranges))
            found = np.bincount(of_gram * BUCKETS + bucket, minlength=len(languages) * BUCKETS).reshape(-1, BUCKETS)
            for language, row in zip(languages, found):
                counts[language] = counts.get(language, 0) + row
        for language, row in counts.items():
            some = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([language] * len(some), pa.string()), "bucket": pa.array(some), "n": pa.array(row[some])})

    counts = learning.mapInArrow(run, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.zeros((len(languages), BUCKETS))
    table[[languages.index(x) for x in counts.lang], counts.bucket.to_numpy(dtype=np.int64)] = counts.n
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], BUCKETS), dtype=np.float32)
    if len(languages) > 1:
        for b, column in enumerate(code.T):
            weights[b] = np.log(shares[column > 0].mean(axis=0)) - np.log(shares[column < 0].mean(axis=0))
    expected = shares @ weights.T * code
    trust = np.maximum(expected.min(axis=0), 1e-3) if len(languages) else np.ones(1)
    return LanguageModel(languages, code, weights, trust)


def _has_letter(column: pa.Array, texts: Texts) -> np.ndarray:
    latin = (texts.data | 32) - 97 < 26
    found = np.diff(np.searchsorted(np.flatnonzero(latin), texts.offsets)) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found


def identify_language(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """Every row's ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A missing text or one without a letter is ``und`` with score 0, and so is
    every text if there was no language to learn. Columns other than
    ``doc_id`` and ``text`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in chunks(batches):
            texts = texts_of(batch.column("text"))
            known = _has_letter(batch.column("text"), texts) & bool(model.languages)
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if known.any():
                bucket, ranges = trigrams(texts)
                n = np.diff(ranges)
                some = np.flatnonzero(n)
                margins = np.zeros((len(texts), len(model.weights)))
                for b, weights in enumerate(model.weights):
                    if len(some):
                        margins[some, b] = np.add.reduceat(weights[bucket], ranges[some]) / n[some]
                found, chance = model.decode(margins, n)
                best[known], score[known] = found[known], chance[known]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(score),
                    "ambiguous": pa.array(known & (score < ambiguous_below)),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
