"""Training documents that hold benchmark items, exactly or edited.

Runs of three words that are unlikely to meet by chance seed the search: where
a document has such a run of an item, the item is aligned with the words around
it (Smith-Waterman). The score is the share of the item that the document has,
less its edits, so changed, added or missing words lower it without hiding the copy.
Of a short item every word must be there, so it is looked up as a whole.

How likely a run is follows from how often its words occur in all documents,
not from how often the run does: a leaked item stays rare in this sense even if
a third of the documents hold it. The benchmark is taken in blocks of bounded
size, and each block is compared with all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.words import NOT_ALPHANUMERIC, chunks, lower_ascii, texts_of, window_hashes, words_of

SEED_WORDS = 3
# A run of words seeds the search if it starts at a given word with at most this chance.
MAX_CHANCE = 1e-9
# At least this many words must match; shorter items must match as a whole.
SURE_WORDS = 8
# The rarest runs of an item seed the search, however common they are.
RAREST = 4
# Words of benchmark items sent to the executors at once.
BLOCK_WORDS = 1_000_000
FILTER_BITS = 20


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without punctuation and with A-Z as a-z, and each text's range in them."""
    texts = lower_ascii(texts_of(column))
    words = words_of(texts, NOT_ALPHANUMERIC)
    return texts.span_hashes(words.starts, words.ends), words.first


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and where it ends in ``text`` (exclusive).

    A word that matches adds 1; one that is changed, missing or added takes 1 off.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words added to the text
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best, end


@dataclass(frozen=True)
class Block:
    """Some benchmark items: their words, the runs that seed the search, and short items by their length."""

    item_ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    def filter_table(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        table[self.seeds >> np.uint64(64 - FILTER_BITS)] = True
        return table

    def found_in(self, column: pa.Array, table: np.ndarray, min_share: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text index, item index, first and last word (exclusive), and score of every copy."""
        hashes, first = word_hashes(column)
        for size, (wholes, items) in self.short.items():
            windows, ranges = window_hashes(hashes, first, size)
            begin, end = (np.searchsorted(wholes, windows, side=side) for side in ("left", "right"))
            for window in np.flatnonzero(end > begin).tolist():
                text = int(np.searchsorted(ranges, window, side="right")) - 1
                at = window - int(ranges[text])
                yield from ((text, int(item), at, at + size, 1.0) for item in items[begin[window] : end[window]])
        windows, ranges = window_hashes(hashes, first, SEED_WORDS)
        likely = np.flatnonzero(table[windows >> np.uint64(64 - FILTER_BITS)])
        begin = np.searchsorted(self.seeds, windows[likely])
        times = np.searchsorted(self.seeds, windows[likely], side="right") - begin
        seed = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
        window = np.repeat(likely, times)
        text = np.searchsorted(ranges, window, side="right") - 1
        item = self.seed_items[seed]
        origin = window - ranges[text] - self.seed_places[seed]  # where the item would start
        order = np.lexsort((origin, item, text))
        text, item, origin = text[order], item[order], origin[order]
        size = np.diff(self.first)[item]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (origin[1:] - origin[:-1] > size[1:])
        at = np.flatnonzero(new)
        for a, b in zip(at, np.append(at[1:], len(text))):
            own, m = self.words[self.first[item[a]] : self.first[item[a] + 1]], int(size[a])
            whole = hashes[first[text[a]] : first[text[a] + 1]]
            low = max(0, int(origin[a]) - m // 2)
            near = whole[low : int(origin[b - 1]) + m + m // 2 + 1]
            score, end = align(own, near)
            if score >= max(min_share * m, SURE_WORDS):
                _, back = align(own[::-1], near[:end][::-1])
                yield int(text[a]), int(item[a]), low + end - back, low + end, score / m


def word_chances(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The share of all words of all documents that each word of ``vocabulary`` (sorted hashes) has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        table[vocabulary >> np.uint64(64 - FILTER_BITS)] = True
        counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in chunks(batches):
            hashes, _ = word_hashes(batch.column("text"))
            counts[-1] += len(hashes)
            hashes = hashes[table[hashes >> np.uint64(64 - FILTER_BITS)]]
            at = np.searchsorted(vocabulary[:-1], hashes)
            counts[:-1] += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.record_batch({"word": pa.array(np.arange(len(counts))), "n": pa.array(counts)})

    counted = docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[counted.word.to_numpy(dtype=np.int64)] = counted.n
    return (counts[:-1] + 1) / (counts[-1] + len(vocabulary))


def blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark in blocks of about :data:`BLOCK_WORDS` words, with seeds chosen by the documents' word counts."""
    ids: list = []
    texts: list[str] = []
    size = 0

    def block() -> Block:
        words, first = word_hashes(pa.array(texts, pa.string()))
        vocabulary, which = np.unique(words, return_inverse=True)
        chance = np.log(word_chances(docs, vocabulary))[which] if len(vocabulary) else np.zeros(0)
        windows, ranges = window_hashes(words, first, SEED_WORDS)
        items = np.repeat(np.arange(len(ids)), np.diff(ranges))
        places = np.arange(len(windows)) - ranges[items]
        at = first[items] + places
        rarity = sum((chance[at + k] for k in range(SEED_WORDS)), np.zeros(len(at)))
        order = np.lexsort((rarity, items))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - ranges[items[order]]
        sizes = np.diff(first)
        chosen = ((rarity <= np.log(MAX_CHANCE)) | (rank < RAREST)) & (sizes[items] >= SURE_WORDS)
        short = {}
        for size in range(SEED_WORDS, SURE_WORDS):
            if len(own := np.flatnonzero(sizes == size)):
                wholes, _ = window_hashes(words[first[own][:, None] + np.arange(size)].ravel(), np.arange(len(own) + 1) * size, size)
                by_hash = np.argsort(wholes, kind="stable")
                short[size] = wholes[by_hash], own[by_hash]
        order = np.flatnonzero(chosen)[np.argsort(windows[chosen], kind="stable")]
        return Block(list(ids), words, first, windows[order], items[order], places[order], short)

    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += row.text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield block()
            ids, texts, size = [], [], 0
    if ids:
        yield block()


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """One row for each place where a document holds a benchmark item.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (counted
    from 0, the end exclusive, punctuation not counted) and ``score``, from
    ``min_share`` to 1. At least eight words must match, or every word of a
    shorter item; items of fewer than three words are never found. Missing
    texts hold nothing, and other columns are left out.
    """
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, first_word bigint, end_word bigint, score double"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            table = block.filter_table()
            for batch in chunks(batches):
                if rows := list(block.found_in(batch.column("text"), table, min_share)):
                    text, item, begin, end, score = zip(*rows)
                    items = pa.array([block.item_ids[i] for i in item])
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(text)), items, begin, end, score], ["doc_id", "item_id", "first_word", "end_word", "score"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for block in blocks(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            table = block.filter_table()
            for batch in chunks(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row[0] for row in block.found_in(batch.column("text"), table, min_share)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
