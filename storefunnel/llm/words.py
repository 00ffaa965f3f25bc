"""Words of many texts at once, as numpy arrays over one Arrow column.

Operators that read every word of a corpus run inside ``mapInArrow``: Spark
hands each task batches of documents, and this module finds and hashes all
words of a batch with whole-array operations instead of a Python loop. Words
are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Text handled at once, in bytes; a longer text is still handled whole, on its own.
CHUNK_BYTES = 2_000_000

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII but letters and digits: between these stand words without their punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a run of texts; text ``d`` is ``data[offsets[d]:offsets[d + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes wherever they stand."""
        sums, inverses = self._sums
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def hashes_without(self, starts: np.ndarray, ends: np.ndarray, gap: int) -> np.ndarray:
        """The hash of each range without its value at ``gap``, as :meth:`span_hashes` gives it where the others stand in a row."""
        sums, inverses = self._sums
        return mix((sums[starts + gap] - sums[starts]) * inverses[starts] + (sums[ends] - sums[starts + gap + 1]) * inverses[starts + 1])

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        return sums, inverses


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column, without copying them; a missing text is empty."""
    column = column.cast(pa.large_string())
    if not len(column):
        return Texts(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def lower_ascii(texts: Texts) -> Texts:
    """The texts with A-Z in lower case and every other character as it is."""
    data = texts.data
    return Texts(np.where((data >= 65) & (data <= 90), data + np.uint8(32), data), texts.offsets)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(texts: Texts, breaks: np.ndarray = _SPACES) -> Words:
    """All words of all texts; a word never runs on into the next text.

    ``breaks`` says for each byte value whether it separates words.
    """
    ink = ~breaks[texts.data]
    n = len(ink)
    before = np.zeros(n, dtype=bool)
    before[1:] = ink[:-1]
    before[texts.offsets[texts.offsets < n]] = False
    after = np.zeros(n, dtype=bool)
    after[:-1] = ink[1:]
    after[texts.offsets[texts.offsets > 0] - 1] = False
    starts = np.flatnonzero(ink & ~before)
    ends = np.flatnonzero(ink & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def lines_of(texts: Texts) -> Words:
    """All lines of all texts, without their line feeds, as ``split`` gives them: an empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    first = np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(breaks, texts.offsets)) + 1)])
    opens = np.zeros(first[-1], dtype=bool)
    opens[first[:-1]] = True
    closes = np.zeros(first[-1], dtype=bool)
    closes[first[1:] - 1] = True
    starts, ends = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    starts[opens], starts[~opens] = texts.offsets[:-1], breaks + 1
    ends[closes], ends[~closes] = texts.offsets[1:], breaks
    return Words(starts, ends, first)


def single_spaced(texts: Texts, words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words in one buffer, one space after each, and where each word starts and ends there."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    inside = np.ones(int(ends[-1]) + 1 if len(ends) else 0, dtype=bool)
    inside[ends] = False
    buffer = np.full(len(inside), 32, dtype=np.uint8)
    edges = np.zeros(len(texts.data) + 1, dtype=np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    buffer[inside] = texts.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    return buffer.tobytes(), starts, ends


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values, where text ``d`` has ``values[first[d]:first[d + 1]]``."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows, and each text's range in them (as ``first``).

    A text with fewer words has no window.
    """
    n_windows = np.maximum(np.diff(first) - size + 1, 0)
    ranges = np.concatenate([[0], np.cumsum(n_windows)])
    at = np.arange(ranges[-1]) + np.repeat(first[:-1] - ranges[:-1], n_windows)
    combined = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        combined = mix(combined + hashes[at + k])
    return combined, ranges


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about :data:`CHUNK_BYTES` of text, to bound a task's memory."""
    for batch in batches:
        offsets = texts_of(batch.column(column)).offsets
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
