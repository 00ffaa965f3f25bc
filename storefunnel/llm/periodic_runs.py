"""Stretches of text that say the same words over and over, as stuck crawlers and language models leave them.

A run of period ``q`` has every word again ``q`` words later. Laid over itself
``q`` words further on, the text then agrees along a diagonal for at least three
periods. The search seeds such diagonals and extends them:

1. For periods from 2**j up to twice that, index all word sequences of the
   length that every such run is sure to repeat.
2. Two occurrences of a sequence in one document, with none between them, are a
   seed; their distance is the period. The sequence is at least as long as the
   period, so a run has no seed of a shorter distance that belongs to it.
3. For each distance, keep how far its diagonal is covered. A seed within that
   only moves the end on; any other starts a new run.

A sequence that does not occur twice has no longer one that does, so ordinary
text is left after the first lengths, and the work follows the repeated part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storefunnel.llm.words import Texts, Words, chunks, mix, single_spaced, texts_of, words_of

# A run says its period at least this many times, in at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6


def surely_repeated(low: int) -> int:
    """The fewest words that a run with a period from ``low`` to below ``2 * low`` has again one period later."""
    return min(max(LEAST_WORDS, LEAST_REPEATS * q) - q for q in (low, 2 * low - 1))


def seeds(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Places of seeds, their distances, and the length of the repeated sequence, period range by period range."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    # sequences[i] stands for the ``length`` words from word i on, and for their text.
    sequences, length = mix(text), 0
    at, low = np.arange(len(hashes)), 1
    while len(at):
        wanted = surely_repeated(low)
        if length and wanted == 2 * length:
            joined = mix(sequences)
            joined[:-length] += sequences[length:]
            sequences = mix(joined)
        else:
            for k in range(length, wanted):
                sequences[: len(hashes) - k] = mix(sequences[: len(hashes) - k] + hashes[k:])
        length = wanted
        at = at[at + length <= end[at]]
        order = np.argsort(sequences[at], kind="stable")
        ranked = sequences[at][order]
        again = np.flatnonzero(ranked[1:] == ranked[:-1])
        place, distance = at[order[again]], at[order[again + 1]] - at[order[again]]
        fits = (distance >= low) & (distance < 2 * low)
        yield place[fits], distance[fits], length
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[again]] = repeated[order[again + 1]] = True
        at, low = at[repeated], 2 * low


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end (exclusive) and period of all runs, by first word and then period.

    ``hashes`` are those of all words; text ``d`` has words ``first[d]`` to ``first[d + 1]``.
    """
    starts, ends, periods = [], [], []
    for place, distance, length in seeds(hashes, first):
        order = np.lexsort((place, distance))
        place, distance = place[order], distance[order]
        covered = np.concatenate([[-1], place[:-1] + length])
        new = place > covered
        new[1:] |= distance[1:] != distance[:-1]
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(place))[: len(begin)] - 1
        starts.append(place[begin])
        ends.append(place[last] + length + distance[last])
        periods.append(distance[begin])
    if not starts:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, end, period = (np.concatenate(x) for x in (starts, ends, periods))
    long = np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
    long = long[np.lexsort((period[long], start[long]))]
    return start[long], end[long], period[long]


def without_repeats(words: Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Words:
    """The words left when every run keeps its first period only."""
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return Words(words.starts[kept], words.ends[kept], np.searchsorted(kept, words.first))


def joined_texts(texts: Texts, words: Words) -> pa.Array:
    """Each text's words, with one space between them."""
    buffer, starts, ends = single_spaced(texts, words)
    some = words.counts() > 0
    begin, end = np.zeros(len(some), dtype=np.int64), np.zeros(len(some), dtype=np.int64)
    begin[some], end[some] = starts[words.first[:-1][some]], ends[words.first[1:][some] - 1]
    return pa.array([buffer[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs of every document, and its text without their repeats.

    A run is a stretch of at least six words that says its smallest period at
    least four times, the last time perhaps in part, and that no word before or
    after it continues. Returns one row per row of ``docs``: ``doc_id``,
    ``runs`` (an array of ``start``, counted in words from 0, ``length`` and
    ``period``, by start and then period) and ``collapsed``, the text's words
    joined by single spaces, less those that a run holds after its first period.

    Words are divided by white space and compared exactly. A missing or empty
    text has no runs and an empty ``collapsed``. Other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            start, end, period = find_runs(texts.span_hashes(words.starts, words.ends), words.first)
            text = np.searchsorted(words.first, start, side="right") - 1
            fields = [pa.array(x) for x in (start - words.first[text], end - start, period)]
            offsets = pa.array(np.searchsorted(start, words.first), pa.int32())
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(run_type)))
            collapsed = joined_texts(texts, without_repeats(words, start, end, period))
            yield pa.record_batch([batch.column("doc_id"), runs, collapsed], ["doc_id", "runs", "collapsed"])

    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {runs}, collapsed string")
