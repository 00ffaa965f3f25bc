"""Quality filtering by rules that vote, weighted by how reliable they prove to be.

Each rule looks at one statistic of a text and votes that the text is good,
votes that it is bad, or abstains. No rule decides alone. How often each rule
casts each vote on good and on bad texts is estimated by expectation
maximisation over the votes on the whole corpus, without labels, and the votes
on a text are combined into the probability that it is good.

Only the number of documents with each combination of votes is gathered, which
the number of rules bounds, so fitting takes the same memory for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.words import chunks, lines_of, mix, texts_of, window_hashes, words_of

GOOD, ABSTAIN, BAD = 0, 1, 2

# Statistic, then the range in which a rule finds a text bad, and that in which it finds it good.
# Each range is (from, up to); between them the rule abstains.
RULES: dict[str, tuple[tuple[float, float], tuple[float, float]]] = {
    "symbols_per_word": ((0.1, np.inf), (0.0, 0.0)),
    "capital_share": ((0.5, np.inf), (0.005, 0.2)),
    "exclamations_per_word": ((0.2, np.inf), (0.0, 0.0)),
    "doubled_word_share": ((0.2, np.inf), (0.0, 0.02)),
    "repeated_window_share": ((0.4, np.inf), (0.0, 0.05)),
    "short_word_share": ((0.0, 0.08), (0.15, 0.8)),
    "mean_word_length": ((15.0, np.inf), (3.0, 10.0)),
    "repeated_line_share": ((0.5, np.inf), (0.0, 0.1)),
}


def _within(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked positions lie in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def _distinct(keys: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """How many different keys each text has."""
    _, first = np.unique(mix(keys + text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=n_texts)


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text; a missing text has none of anything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in runs of three that occur twice
    or more; and the shares that the rules use.
    """
    texts = texts_of(column)
    data, offsets, n = texts.data, texts.offsets, len(texts)
    words = words_of(texts)
    n_words = words.counts()
    hashes = texts.span_hashes(words.starts, words.ends)
    of_word = words.text_index()

    continuation = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])
    chars = words.ends - words.starts - continuation[words.ends] + continuation[words.starts]
    symbol = np.zeros(256, dtype=bool)
    symbol[list(b"#*$%&|<>")] = True

    windows, ranges = window_hashes(hashes, words.first, 3)
    of_window = np.repeat(np.arange(n), np.diff(ranges))
    _, which, times = np.unique(mix(windows + of_window.astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(hashes), dtype=bool)
    begins = (np.arange(len(windows)) + np.repeat(words.first[:-1] - ranges[:-1], np.diff(ranges)))[times[which] > 1]
    for k in range(3):
        repeated[begins + k] = True

    lines = lines_of(texts)
    inked = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    begin, end, of_line = lines.starts[inked], lines.ends[inked], lines.text_index()[inked]
    n_lines = np.bincount(of_line, minlength=n)
    n_dup_lines = n_lines - _distinct(texts.span_hashes(begin, end), of_line, n)

    doubled = np.zeros(len(hashes), dtype=bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    capitals = _within((data >= 65) & (data <= 90), offsets)
    small = _within((data >= 97) & (data <= 122), offsets)
    word_chars = np.bincount(of_word, weights=chars, minlength=n).astype(np.int64)
    n_symbols = _within(symbol[data], offsets)
    n_repeat_words = np.bincount(of_word[repeated], minlength=n)
    some = np.maximum(n_words, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbols_per_word": n_symbols / some,
        "capital_share": capitals / np.maximum(capitals + small, 1),
        "exclamations_per_word": _within(data == 33, offsets) / some,
        "doubled_word_share": np.bincount(of_word[doubled], minlength=n) / some,
        "repeated_window_share": n_repeat_words / some,
        "short_word_share": np.bincount(of_word[chars <= 3], minlength=n) / some,
        "mean_word_length": word_chars / some,
        "repeated_line_share": n_dup_lines / np.maximum(n_lines, 1),
    }


def votes(found: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text and one column per rule; every rule abstains on a text without words."""
    result = np.full((len(found["n_words"]), len(RULES)), ABSTAIN)
    for k, (name, (bad, good)) in enumerate(RULES.items()):
        value = found[name]
        result[(value >= good[0]) & (value <= good[1]), k] = GOOD
        result[(value >= bad[0]) & (value <= bad[1]), k] = BAD
    result[found["n_words"] == 0] = ABSTAIN
    return result


@dataclass(frozen=True)
class RuleModel:
    """``share_good`` of the corpus; ``chances[c, k, v]``: how often rule ``k`` votes ``v`` on good (0) or bad (1) texts."""

    share_good: float
    chances: np.ndarray

    def probability_good(self, cast: np.ndarray) -> np.ndarray:
        """The probability that each text is good, given its votes."""
        rules = np.arange(cast.shape[1])
        good, bad = (np.log(self.chances[c][rules, cast]).sum(axis=1) for c in (0, 1))
        return 1 / (1 + np.exp(np.clip(bad - good + np.log((1 - self.share_good) / self.share_good), -500, 500)))

    def accuracies(self) -> dict[str, float]:
        """How often each rule is right when it votes."""
        share = np.array([self.share_good, 1 - self.share_good])
        right = share[0] * self.chances[0, :, GOOD] + share[1] * self.chances[1, :, BAD]
        wrong = share[0] * self.chances[0, :, BAD] + share[1] * self.chances[1, :, GOOD]
        return dict(zip(RULES, (right / (right + wrong)).tolist()))


def fit(cast: np.ndarray, times: np.ndarray, false_alarms: float = 0.002, rounds: int = 100) -> RuleModel:
    """Expectation maximisation over vote combinations ``cast``, each seen ``times`` times.

    It starts from the belief that a text with any vote against it is rather
    bad than good. A pseudo-count for each vote keeps every chance above zero.
    The rules' bad ranges are extreme on purpose, so a rule is taken to vote
    against at most a share ``false_alarms`` of good texts; without that bound a
    common kind of junk that a single rule sees would pass as a kind of good text.
    """
    total = max(times.sum(), 1)
    good = np.where((cast == BAD).any(axis=1), 0.2, 0.95)
    model = RuleModel(0.8, np.full((2, cast.shape[1], 3), 1 / 3))
    for _ in range(rounds):
        weight = np.stack([good * times, (1 - good) * times])
        chances = np.stack(
            [[np.bincount(column, weights=w, minlength=3) + 1 for column in cast.T] for w in weight]
        )
        chances = chances / chances.sum(axis=2, keepdims=True)
        chances[0, :, BAD] = np.minimum(chances[0, :, BAD], false_alarms)
        model = RuleModel(float(np.clip(weight[0].sum() / total, 0.5, 0.99)), chances)
        good = model.probability_good(cast)
    return model


def fit_rules(docs: DataFrame) -> RuleModel:
    """Estimate the rules' reliability from their votes on every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            code = votes(statistics(batch.column("text"))) @ (3 ** np.arange(len(RULES)))
            code, times = np.unique(code, return_counts=True)
            yield pa.record_batch({"code": pa.array(code), "times": pa.array(times)})

    seen = docs.select("text").mapInArrow(run, "code bigint, times bigint").groupBy("code").agg(F.sum("times").alias("times"))
    seen = seen.orderBy("code").toPandas()
    code = seen.code.to_numpy(dtype=np.int64)
    return fit(code[:, None] // 3 ** np.arange(len(RULES)) % 3, seen.times.to_numpy(dtype=np.int64))


def _judged(batch: pa.RecordBatch, model: RuleModel) -> dict[str, np.ndarray]:
    found = statistics(batch.column("text"))
    found["base_failed"] = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    found["quality"] = model.probability_good(votes(found))
    found["kept"] = ~found["base_failed"] & (found["quality"] >= 0.5)
    return found


def judge_quality(docs: DataFrame, model: RuleModel | None = None) -> DataFrame:
    """Every row's ``doc_id``, statistics, ``base_failed``, ``kept`` and ``quality``.

    A text fails the base rule with fewer than 50 words, or with more than
    half of its words in repeated runs of three; so missing, empty and blank
    texts fail. Others are kept if they are more likely good than bad. Columns
    other than ``doc_id`` and ``text`` are left out.
    """
    model = model or fit_rules(docs)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = _judged(batch, model)
            names = (*counts, "base_failed", "kept", "quality")
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {k: pa.array(found[k]) for k in names})

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = "".join(f", {k} bigint" for k in counts)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}{numbers}, base_failed boolean, kept boolean, quality double")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    model = fit_rules(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(_judged(batch, model)["kept"]))

    return docs.mapInArrow(run, docs.schema)
