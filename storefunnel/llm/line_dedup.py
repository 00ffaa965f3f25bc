"""Lines that a document repeats from earlier documents are deleted, block by block.

A common block is a run of lines that two documents share, with at least one
line of some length. It goes from the later document, the one with the larger
``doc_id``, wherever it stands there and however often; the first copy of every
line stays somewhere.

1. A line is in a common block exactly when the lines from it to the nearest
   long one, on either side, are. So each line stands for at most two such runs,
   and their hashes find the documents that overlap.
2. A later document is paired with the first holder of each of its runs. These
   few documents together hold all that it repeats, so the work grows with the
   lines, however many documents share them.
3. Each pair is aligned by patience diff, again and again until no shared line
   is left over, as blocks may have moved or stand there twice.
4. The aligned blocks are deleted by position.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.tables import saved
from storefunnel.llm.words import Texts, chunks, lines_of, texts_of, words_of

# Lines with fewer words make no common block on their own.
MIN_WORDS = 5


def alignments(shared: Sequence[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Patience diff of two documents, repeated until no shared line is left over.

    ``shared`` has a line of the later document, ascending, and where the
    earlier one has it. The lines are dealt into piles as in patience sorting,
    each on the pile with the nearest place before its own. A pile ascends in
    both documents, so it is one alignment; there are no more piles than needed.
    """
    piles: list[list[tuple[int, int]]] = []
    tops: list[int] = []  # the last place of each pile, negated so that new piles go to the end
    for line, place in shared:
        k = bisect_left(tops, 1 - place)
        if k == len(tops):
            piles.append([])
            tops.append(0)
        piles[k].append((line, place))
        tops[k] = -place
    return piles


def blocks_of(pile: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """First line, its place in the earlier document, and number of lines of each aligned block."""
    start, place, n = pile[0][0], pile[0][1], 0
    for line, other in pile:
        if (line, other) != (start + n, place + n):
            yield start, place, n
            start, place, n = line, other, 0
        n += 1
    yield start, place, n


def line_runs(docs: DataFrame) -> DataFrame:
    """``run``, a hash of the lines from line ``at`` (from 0) to the nearest long one, before or after it, and ``doc_id``.

    White space around a line does not count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = texts_of(batch.column("text"))
            words, lines = words_of(texts), lines_of(texts)
            begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
            some = end > begin
            hashes = np.zeros(len(begin), dtype=np.uint64)
            hashes[some] = texts.span_hashes(words.starts[begin[some]], words.ends[end[some] - 1])
            text, line = lines.text_index(), np.arange(len(begin))
            long = np.flatnonzero(end - begin >= MIN_WORDS)
            bounds = np.concatenate([[-1], long, [len(line)]])
            after = bounds[np.searchsorted(long, line) + 1]
            before = bounds[np.searchsorted(long, line, side="right")]
            down = np.flatnonzero(after < lines.first[text + 1])
            up = np.flatnonzero((before >= lines.first[text]) & (before < line))
            at = np.concatenate([down, up])
            # The hashes of a text's lines are hashed in turn, as its letters are.
            runs = Texts(hashes, lines.first).span_hashes(np.concatenate([down, before[up]]), np.concatenate([after[down], up]) + 1)
            places = pa.array(at - lines.first[text[at]], pa.int32())
            yield pa.record_batch([pa.array(runs.view(np.int64)), batch.column("doc_id").take(pa.array(text[at])), places], ["run", "doc_id", "at"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return found.mapInArrow(run, f"run bigint, doc_id {kind}, at int")


def common_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``blocks`` of lines that it has in common with earlier documents, for documents with any.

    A block has ``first_line`` and ``n_lines`` in the document, and
    ``source_id`` and ``source_line``, where the earlier one has it. Lines
    count from 0. Blocks of different sources can overlap.
    """
    runs = saved(line_runs(docs), "line_runs")
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("source_id"), F.min_by("at", "doc_id").alias("place"), F.max("doc_id").alias("latest"))
    repeated = saved(holders.where("source_id < latest").select("run", "source_id", "place"), "repeated_runs")
    found = runs.join(repeated, "run").where("doc_id > source_id")
    overlaps = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("source_id", "at", "place"))).alias("shared"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shared")
            sources, at, places = lists.flatten().flatten()
            at, places = at.to_pylist(), places.to_pylist()
            codes = sources.dictionary_encode().indices.to_pylist()
            rows, first, size = [], 0, [0]
            for n in lists.value_lengths().to_pylist():
                for _, pair in groupby(range(first, first + n), codes.__getitem__):
                    pair = list(pair)
                    for pile in alignments([(at[k], places[k]) for k in pair]):
                        rows += [(pair[0], *block) for block in blocks_of(pile)]
                first += n
                size.append(len(rows))
            source, line, place, n_lines = zip(*rows)
            fields = [sources.take(pa.array(source)), *(pa.array(x, pa.int32()) for x in (place, line, n_lines))]
            blocks = pa.StructArray.from_arrays(fields, ["source_id", "source_line", "first_line", "n_lines"])
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(size, pa.int32()), blocks)], ["doc_id", "blocks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    block = f"struct<source_id: {kind}, source_line: int, first_line: int, n_lines: int>"
    return overlaps.mapInArrow(align, f"doc_id {kind}, blocks array<{block}>")


def lines_to_delete(blocks: DataFrame) -> DataFrame:
    """``doc_id`` and ``gone``, which says for each line up to the last common one whether a block holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("blocks")
            _, _, line, n_lines = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            ends = np.zeros(len(lists), dtype=np.int64)
            np.maximum.at(ends, row, line + n_lines)
            first = np.concatenate([[0], np.cumsum(ends + 1)])
            held = np.zeros(first[-1], dtype=np.int64)
            np.add.at(held, first[row] + line, 1)
            np.add.at(held, first[row] + line + n_lines, -1)
            gone = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.cumsum(held) > 0))
            yield pa.record_batch([batch.column("doc_id"), gone], ["doc_id", "gone"])

    kind = blocks.schema["doc_id"].dataType.simpleString()
    return blocks.mapInArrow(run, f"doc_id {kind}, gone array<boolean>")


def delete_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` without the lines that documents repeat from earlier ones, all other columns as they are.

    ``count`` names a column to add with the number of deleted lines. A
    document that only repeats others keeps its row, with an empty text. Rows
    with a missing ``doc_id`` or text stay as they are; equal rows count as
    one document, and lines repeated within a document stay.
    """
    deletions = saved(lines_to_delete(saved(common_blocks(docs), "common_blocks")), "deleted_lines")
    # As many documents may lose lines as there are documents, so this side is never broadcast.
    deletions = deletions.withColumnRenamed("doc_id", "id").hint("merge")
    # The document's columns travel together, so that no name of theirs meets one of ours.
    joined = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("doc")).join(deletions, "id", "left")
    lines = F.split("doc.text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept).alias("text")
    n_gone = F.coalesce(F.size(F.filter("gone", lambda g: g)), F.lit(0)).cast("bigint")
    columns = [text if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != count]
    return joined.select(*columns, *([n_gone.alias(count)] if count else []))
