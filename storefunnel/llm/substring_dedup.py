"""Passages that documents share, word for word or nearly, wherever they stand.

A passage is a run of at least ``min_words`` words; it is compared by its
five-word shingles. For a hash function, all passages of a text with the same
smallest shingle hash form a compact window: from the shingle with that hash
they reach left and right as far as no smaller hash stands. These windows are
the larger subtrees of the Cartesian tree over the hashes, about two for every
``min_words`` words, so they stand for all passages of a text at little cost.

Two documents that share a passage share window hashes. Where enough hash
functions agree on overlapping windows, the words there are compared, and the
passages that are similar enough are returned. A hash that few documents have pairs all of them; a
frequent one pairs each document with the first that has it, so the work grows
with the documents and not with their square. That first document may hold just
a part of the passage, or another version of it. So where hashes are frequent,
whole runs of ``min_words`` words are hashed too, as they are and without each of
their words in turn, and pair each document with the first that has the same run
or one that differs in a single word. Runs that differ in more words are found
there only where the first document with the hash has them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.llm.tables import saved
from storefunnel.llm.words import Texts, chunks, lower_ascii, mix, texts_of, window_hashes, words_of

SHINGLE_WORDS = 5
FUNCTIONS = 4
ENOUGH_FUNCTIONS = 2
# A window hash in at most this many windows pairs all of their documents.
RARE = 4
# Filters that leave most unshared windows and documents out of the shuffles have
# about this many bits for each value, and at most so many in all (32 MB).
FILTER_BITS_EACH = 8
MOST_FILTER_BITS = 1 << 28
BITMAP_BITS = 1 << 15


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z), and each text's range in them."""
    texts = lower_ascii(texts_of(column))
    words = words_of(texts)
    return texts.span_hashes(words.starts, words.ends), words.first


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles (A-Z as a-z), and each text's range in them."""
    return window_hashes(*word_hashes(column), SHINGLE_WORDS)


def compact_windows(hashes: np.ndarray, ranges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, place of the smallest hash, and first and last place of each window of at least ``length`` shingles.

    Places count from the text's first shingle. Of equal hashes with no
    smaller one between them only the first makes a window.
    """
    n_texts = len(ranges) - 1
    text = np.repeat(np.arange(n_texts), np.diff(ranges))
    row = np.zeros(len(hashes) + n_texts + 1, dtype=np.uint64)  # a zero stands before and after every text
    place = np.arange(len(hashes)) + text + 1
    row[place] = np.maximum(hashes, np.uint64(1))
    longest = int(np.diff(ranges).max(initial=0))
    if longest < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    smallest = [row]  # smallest[k][i]: the minimum of the 2**k values from i on
    for k in range(longest.bit_length() - 1):
        last = smallest[-1]
        smallest.append(np.minimum(last[: -(1 << k)], last[1 << k :]))
    k = length.bit_length() - 1
    low = np.minimum(smallest[k][: len(row) - length + 1], smallest[k][length - (1 << k) :][: len(row) - length + 1])
    # A value is the minimum of some run of ``length`` if the largest minimum of the runs over it is the value itself.
    high = np.concatenate([np.zeros(length - 1, dtype=np.uint64), low, np.zeros(length - 1, dtype=np.uint64)])
    for step in range(k):
        high = np.maximum(high[: -(1 << step)], high[1 << step :])
    high = np.maximum(high[: len(row)], high[length - (1 << k) :][: len(row)])
    at = np.flatnonzero((high == row) & (row > 0))
    value, left, right = row[at], at.copy(), at.copy()
    for k in range(len(smallest) - 1, -1, -1):
        reach = left - (1 << k)
        left = np.where((reach >= 0) & (smallest[k][np.maximum(reach, 0)] > value), reach, left)
        reach = np.minimum(right + 1, len(smallest[k]) - 1)
        right = np.where((right + 1 < len(smallest[k])) & (smallest[k][reach] >= value), right + (1 << k), right)
    whole = (right - left + 1 >= length) & (row[left - 1] != value)
    at, left, right = at[whole], left[whole], right[whole]
    text = np.searchsorted(ranges[1:] + np.arange(1, n_texts + 1), at, side="left")
    origin = ranges[text] + text + 1
    return text, at - origin, left - origin, right - origin


def document_windows(docs: DataFrame, min_words: int, shared: HashFilter | None = None) -> DataFrame:
    """``key`` (hash function and smallest hash), ``doc_id``, ``at``, ``low`` and ``high`` of all windows.

    With ``shared``, windows whose key it does not have are left out.
    """
    length = min_words - SHINGLE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, ranges = shingle_hashes(batch.column("text"))
            for function in range(FUNCTIONS):
                own = mix(hashes + np.uint64(function + 1))
                text, at, low, high = compact_windows(own, ranges, length)
                key = own[ranges[text] + at]
                kept = slice(None) if shared is None else shared.may_have(key)
                ids = batch.column("doc_id").take(pa.array(text[kept]))
                places = [pa.array(x[kept], pa.int32()) for x in (at, low, high)]
                yield pa.record_batch([pa.array(key[kept].view(np.int64)), ids, *places], ["key", "doc_id", "at", "low", "high"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"key bigint, doc_id {kind}, at int, low int, high int")


@dataclass(frozen=True)
class HashFilter:
    """One bit for each prefix of 64-bit hashes that some value has."""

    bits: np.ndarray

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that no value has."""
        prefix = hashes >> np.uint64(64 - (8 * len(self.bits)).bit_length() + 1)
        return (self.bits[prefix >> np.uint64(3)] >> (prefix & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def hash_filter(values: DataFrame, column: str) -> HashFilter:
    """A filter for the hashes in a bigint column; only its bits reach the driver."""
    wanted = (FILTER_BITS_EACH * values.count()).bit_length()
    width = min(max(wanted, BITMAP_BITS.bit_length() - 1), MOST_FILTER_BITS.bit_length() - 1)
    place = F.shiftrightunsigned(column, 64 - width) + 1
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(((1 << width) // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return HashFilter(table.ravel())


def documents_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids``, and of few others."""
    wanted = hash_filter(ids.select(F.xxhash64("doc_id").alias("hashed")), "hashed")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = batch.column("hashed").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(wanted.may_have(hashed))).select(["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("hashed", F.xxhash64("doc_id")).mapInArrow(keep, f"doc_id {kind}, text string")


def frequent_places(shared: DataFrame, length: int) -> DataFrame:
    """``doc_id``, and ``begin`` and ``end`` (exclusive) of the places where runs of ``length`` shingles start whose smallest hash is frequent."""
    begin, end = F.greatest("low", F.col("at") - length + 1), F.least("at", F.col("high") - length + 1) + 1
    # One number for each window, as there are many.
    window = begin.cast("bigint") * (1 << 32) + end
    windows = shared.where(F.col("n") > RARE).groupBy("doc_id").agg(F.collect_list(window).alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("windows")
            packed = lists.flatten().to_numpy()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32
            places = np.concatenate([text + (packed >> 32), text + (packed & 0xFFFFFFFF)])
            order = np.argsort(places, kind="stable")
            places, windows = places[order], np.cumsum(np.repeat([1, -1], len(text))[order])
            at = np.flatnonzero((windows[:-1] > 0) & (places[1:] > places[:-1]))
            ids = batch.column("doc_id").take(pa.array(places[at] >> 32))
            yield pa.record_batch([ids, *(pa.array(places[x] & 0xFFFFFFFF, pa.int32()) for x in (at, at + 1))], ["doc_id", "begin", "end"])

    kind = shared.schema["doc_id"].dataType.simpleString()
    return windows.mapInArrow(run, f"doc_id {kind}, begin int, end int")


@dataclass(frozen=True)
class Known:
    """Which shingles of some texts other documents have too."""

    before: np.ndarray
    after: np.ndarray

    @staticmethod
    def of(known: np.ndarray) -> Known:
        place = np.arange(len(known))
        before = np.maximum.accumulate(np.where(known, -1, place))
        after = np.minimum.accumulate(np.where(known, len(known), place)[::-1])[::-1]
        return Known(before, after)

    def unknown(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last unknown shingle of each run, from its start; without any, the first is ``length`` or more and the last negative."""
        return self.after[starts] - starts, self.before[starts + length - 1] - starts


def run_starts(batch: pa.RecordBatch, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and place among all shingles of each run start that the column ``places`` lists."""
    lists = batch.column("places")
    begin, end = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    sizes = end - begin
    return np.repeat(text, sizes), np.arange(sizes.sum()) + np.repeat(ranges[text] + begin - np.cumsum(sizes) + sizes, sizes)


def first_holders(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``column`` and ``earlier``, the first document with that value, where others have it too."""
    first = rows.groupBy(column).agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
    return saved(first.where("earlier < last").select(column, "earlier"), name)


def frequent_run_pairs(docs: DataFrame, shared: DataFrame, min_words: int) -> DataFrame:
    """Pairs ``earlier``, ``later`` of documents with a frequent run of ``min_words`` words that is equal but for one word at most.

    Each run is paired with its first document. The first documents of different
    runs are paired in the same way by what is left of the runs without one
    word, so equal runs never make more pairs than there are documents.
    """
    length = min_words - SHINGLE_WORDS + 1
    places = saved(frequent_places(shared, length), "frequent_places")
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("places"))
    texts = saved(documents_among(docs, places).join(by_document, "doc_id").select("doc_id", "text", "places"), "frequent_texts")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, ranges = shingle_hashes(batch.column("text"))
            _, at = run_starts(batch, ranges)
            edges = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + length, minlength=len(hashes) + 1)
            inside = np.flatnonzero(np.cumsum(edges)[: len(hashes)])
            text = np.searchsorted(ranges, inside, side="right") - 1
            yield pa.record_batch([pa.array(hashes[inside].view(np.int64)), batch.column("doc_id").take(pa.array(text))], ["shingle", "doc_id"])

    known = hash_filter(first_holders(texts.mapInArrow(shingles, f"shingle bigint, doc_id {kind}"), "shingle", "known_shingles"), "shingle")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, ranges = shingle_hashes(batch.column("text"))
            text, at = run_starts(batch, ranges)
            first, last = Known.of(known.may_have(hashes)).unknown(at, length)
            # One other word makes five other shingles at most; a passage begins and ends with common ones.
            kept = (first > 0) & (last < length - 1) & (last - first < SHINGLE_WORDS)
            text, at = text[kept], at[kept]
            # The shingles of a text are hashed in turn, as its letters are.
            runs = Texts(hashes, ranges).span_hashes(at, at + length)
            ids = batch.column("doc_id").take(pa.array(text))
            yield pa.record_batch([pa.array(runs.view(np.int64)), ids, pa.array(at - ranges[text], pa.int32())], ["run", "doc_id", "at"])

    runs = saved(texts.mapInArrow(runs_of, f"run bigint, doc_id {kind}, at int"), "frequent_runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first")).select("first.*")
    first = first.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("at").alias("begin"), (F.col("at") + 1).alias("end"))).alias("places"))
    different = saved(texts.select("doc_id", "text").join(first, "doc_id"), "different_runs")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, ranges = word_hashes(batch.column("text"))
            _, start = run_starts(batch, ranges)
            values = Texts(words, ranges)
            halves = values.span_hashes(start, start + half), mix(values.span_hashes(start + half, start + min_words))
            for part, begins in (*((x, False) for x in halves), (values.span_hashes(start, start + min_words - 1), True)):
                yield pa.record_batch([pa.array(part.view(np.int64)), pa.array(np.full(len(part), begins))], ["part", "begins"])

    # Runs that differ in one word have the same first or second half, or one lacks a word and is how the other begins.
    half = min_words // 2
    run_parts = saved(different.mapInArrow(parts, "part bigint, begins boolean"), "run_parts")
    halves = hash_filter(saved(run_parts.where("not begins").groupBy("part").count().where("count > 1"), "shared_halves"), "part")
    beginnings = hash_filter(run_parts.where("begins"), "part")

    def rests(shared_rests: HashFilter | None = None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                words, word_ranges = word_hashes(batch.column("text"))
                hashes, ranges = window_hashes(words, word_ranges, SHINGLE_WORDS)
                text, at = run_starts(batch, ranges)
                first, last = Known.of(known.may_have(hashes)).unknown(at, length)
                start = at - ranges[text] + word_ranges[text]
                values = Texts(words, word_ranges)
                second = halves.may_have(mix(values.span_hashes(start + half, start + min_words)))
                same_half = halves.may_have(values.span_hashes(start, start + half)), second
                for gap in range(min_words):
                    # The word left out is in every unknown shingle.
                    kept = np.flatnonzero((last <= gap) & (gap < first + SHINGLE_WORDS) | (gap == min_words - 1))
                    rest = values.hashes_without(start[kept], start[kept] + min_words, gap)
                    held = same_half[gap < half][kept] | beginnings.may_have(rest) if shared_rests is None else shared_rests.may_have(rest)
                    rest, kept = rest[held], kept[held]
                    yield pa.record_batch([pa.array(rest.view(np.int64)), batch.column("doc_id").take(pa.array(text[kept]))], ["rest", "doc_id"])

        return different.mapInArrow(run, f"rest bigint, doc_id {kind}")

    to_first = runs.join(first_holders(runs, "run", "shared_runs"), "run")
    shared_rests = first_holders(rests(), "rest", "shared_rests")
    near = rests(hash_filter(shared_rests, "rest")).join(shared_rests, "rest")
    return to_first.select("earlier", "doc_id").union(near.select("earlier", "doc_id")).where("earlier < doc_id").withColumnRenamed("doc_id", "later")


def candidate_pairs(docs: DataFrame, min_words: int) -> DataFrame:
    """Pairs ``earlier``, ``later`` of documents whose windows agree in enough hash functions, or that share a frequent run."""
    windows = document_windows(docs, min_words)
    holders = windows.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "low", "high")).alias("first"))
    holders = saved(holders.where("n > 1"), "shared_windows")
    own = document_windows(docs, min_words, hash_filter(holders, "key"))
    shared = saved(own.join(holders, "key"), "window_holders")
    place = F.struct("doc_id", "at", "low", "high")
    to_first = shared.select("key", F.col("first").alias("a"), place.alias("b"))
    rare = shared.where(F.col("n") <= RARE)
    between = rare.select("key", place.alias("a")).join(rare.select("key", place.alias("b")), "key")
    # How far two windows reach in step from their common shingle; near copies may lose a few words.
    common = F.least(F.expr("a.at - a.low"), F.expr("b.at - b.low")) + F.least(F.expr("a.high - a.at"), F.expr("b.high - b.at")) + 1
    met = to_first.union(between.select("key", "a", "b")).where((F.col("a.doc_id") < F.col("b.doc_id")) & (common >= 0.8 * (min_words - SHINGLE_WORDS + 1)))
    pairs = met.groupBy(F.col("a.doc_id").alias("earlier"), F.col("b.doc_id").alias("later")).agg(F.count_distinct("key").alias("n"))
    pairs = pairs.where(F.col("n") >= ENOUGH_FUNCTIONS).select("earlier", "later")
    return pairs.union(frequent_run_pairs(docs, shared, min_words)).distinct()


def continued(order: list[int], lo: list[int], hi: list[int], at_b: list[int]) -> list[int]:
    """For each place of ``at_b``, the one of ``order[lo:hi]`` (ascending) that best continues the place before it."""
    result, shift = [], None
    for first, end, j in zip(lo, hi, at_b):
        k = first
        if end - first > 1 and shift is not None:
            k = bisect_left(order, j + shift, first, end)
            if k == end or (k > first and j + shift - order[k - 1] < order[k] - j - shift):
                k -= 1
        result.append(order[k])
        shift = order[k] - j
    return result


def exact_passages(a: np.ndarray, b: np.ndarray, length: int) -> list[tuple[int, int, int, int, float]]:
    """All runs of at least ``length`` shingles of ``b`` that stand in ``a``, as :func:`shared_passages` returns them."""
    if min(len(a), len(b)) < length:
        return []
    # The shingles of a text are hashed in turn, as its letters are.
    runs_a, runs_b = (Texts(x, np.array([0, len(x)])).span_hashes(np.arange(len(x) - length + 1), np.arange(length, len(x) + 1)) for x in (a, b))
    values, first = np.unique(runs_a, return_index=True)
    place = np.minimum(np.searchsorted(values, runs_b), len(values) - 1)
    result, source = [], -1
    for j in np.flatnonzero(values[place] == runs_b).tolist():
        if result and result[-1][3] == j + length + SHINGLE_WORDS - 2 and source + 1 < len(runs_a) and runs_a[source + 1] == runs_b[j]:
            source += 1
            a0, a1, b0, b1, _ = result[-1]
            result[-1] = (a0, a1 + 1, b0, b1 + 1, 1.0)
        else:
            source = int(first[place[j]])
            result.append((source, source + length + SHINGLE_WORDS - 1, j, j + length + SHINGLE_WORDS - 1, 1.0))
    return result


def previous_equal(order: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """For each place, the last one before it with the same value, or -1; ``order`` sorts the values to ``ranked``."""
    previous = np.full(len(order), -1)
    same = ranked[1:] == ranked[:-1]
    previous[order[1:][same]] = order[:-1][same]
    return previous


@dataclass(frozen=True)
class Shingles:
    """A text's shingles as numbers, and for each the last place before it with the same one."""

    numbers: np.ndarray
    previous: np.ndarray

    def different(self, begin: int, end: int) -> np.ndarray:
        """The different numbers from ``begin`` to ``end``, each once."""
        return self.numbers[begin:end][self.previous[begin:end] < begin]


def similar_passages(a: Shingles, b: Shingles, at_a: np.ndarray, at_b: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Similar passages, given the places of equal shingles.

    All of them are taken as one passage if that is similar enough, and else divided at the widest gap.
    """
    result, todo = [], [(0, len(at_b))]
    gaps = np.abs(np.diff(at_b) - 1) + np.abs(np.diff(at_a) - 1)
    known = np.zeros(len(a.numbers) + 1, dtype=bool)
    while todo:
        i, j = todo.pop()
        if i == j:
            continue
        b0, b1 = int(at_b[i]), int(at_b[j - 1]) + SHINGLE_WORDS
        if b1 - b0 < min_words:
            continue
        a0, a1 = int(at_a[i:j].min()), int(at_a[i:j].max()) + SHINGLE_WORDS
        in_a, in_b = a.different(a0, a1 - SHINGLE_WORDS + 1), b.different(b0, b1 - SHINGLE_WORDS + 1)
        # No more than j - i shingles are common.
        if j - i >= similarity * (len(in_a) + len(in_b) - (j - i)):
            known[in_a] = True
            both = int(np.count_nonzero(known[in_b]))
            known[in_a] = False
            score = both / (len(in_a) + len(in_b) - both)
            if score >= similarity and a1 - a0 >= similarity * min_words:
                result.append((a0, a1, b0, b1, score))
                continue
        if j - i > 1:
            k = i + int(gaps[i : j - 1].argmax())
            if gaps[k] > 0:
                todo += [(i, k + 1), (k + 1, j)]
    return result


def shared_passages(a: np.ndarray, b: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Similar passages of two texts, given their shingle hashes.

    Returns first and last word (exclusive) in ``a`` and in ``b``, and the
    Jaccard similarity of the shingles. A shingle that ``a`` has several times
    is matched where it continues the shingles before it, and also where it
    continues those after it. Equal passages are found whatever else repeats
    them in part. Passages within others are left out.
    """
    order = np.argsort(a, kind="stable")
    ranked = a[order]
    lo, hi = np.searchsorted(ranked, b), np.searchsorted(ranked, b, side="right")
    at_b = np.flatnonzero(hi > lo)
    # A shingle's number is its first place in ``ranked``; those that ``a`` does not have share the number after the last.
    numbers = np.empty(len(a), dtype=np.int64)
    numbers[order] = np.searchsorted(ranked, ranked)
    order_b = np.argsort(b, kind="stable")
    in_a = Shingles(numbers, previous_equal(order, ranked))
    in_b = Shingles(np.where(hi > lo, lo, len(a)), previous_equal(order_b, b[order_b]))
    lo, hi = lo[at_b], hi[at_b]
    if (hi - lo == 1).all():
        found = similar_passages(in_a, in_b, order[lo], at_b, min_words, similarity)
    else:
        lists = order.tolist(), lo.tolist(), hi.tolist(), at_b.tolist()
        onward = np.array(continued(*lists))
        backward = np.array(continued(lists[0], *(x[::-1] for x in lists[1:])))[::-1]
        found = exact_passages(a, b, min_words - SHINGLE_WORDS + 1)
        for at_a in (onward, backward):
            found += similar_passages(in_a, in_b, at_a, at_b, min_words, similarity)
    result, end = [], 0
    for passage in sorted(found, key=lambda r: (r[2], -r[3], -r[4])):
        if passage[3] > end:
            result.append(passage)
            end = passage[3]
    return result


def first_sources(found: DataFrame) -> DataFrame:
    """The passages of ``found`` that add something to those of the same document from earlier sources.

    How many documents hold a passage decides with how many it was compared,
    but must not decide how often it is reported.
    """
    names = ["source_id", "first_word", "end_word", "source_first_word", "source_end_word", "similarity"]
    by_document = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(*names))).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            rows = lists.flatten()
            columns = dict(zip(names, rows.flatten()))
            begin, end = (columns[name].to_pylist() for name in ("first_word", "end_word"))
            kept, first = [], 0
            for document, n in enumerate(lists.value_lengths().to_pylist()):
                covered: list[tuple[int, int]] = []  # ascending and apart
                for k in range(first, first + n):
                    lo, hi = (bisect_left(covered, begin[k], key=itemgetter(1)), bisect_right(covered, end[k], key=itemgetter(0)))
                    known = sum(min(b, end[k]) - max(a, begin[k]) for a, b in covered[lo:hi])
                    if end[k] - begin[k] - known >= SHINGLE_WORDS:
                        kept.append((document, k))
                        ends = [(begin[k], end[k]), *covered[lo:hi]]
                        covered[lo:hi] = [(min(a for a, _ in ends), max(b for _, b in ends))]
                first += n
            documents, places = (pa.array([row[k] for row in kept], pa.int64()) for k in range(2))
            yield pa.record_batch([batch.column("doc_id").take(documents), *(c.take(places) for c in columns.values())], ["doc_id", *names])

    kinds = {f.name: f.dataType.simpleString() for f in found.schema}
    return by_document.mapInArrow(run, ", ".join(f"{name} {kinds[name]}" for name in ["doc_id", *names])).select(*found.columns)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    Returns ``doc_id`` (the later document), ``first_word`` and ``end_word``
    there (from 0, the end exclusive), ``source_id``, ``source_first_word``,
    ``source_end_word`` and ``similarity``, the share of common five-word
    shingles. However many documents hold a passage, each later one reports it
    against the first that it was found in, and against others only where these
    have five words or more of it besides.

    Words are divided by white space, and A-Z count as a-z. Rows without
    ``doc_id`` or text are left out, equal rows count as one document, and
    repeats within one document are not reported. Other columns are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    pairs = saved(candidate_pairs(docs, min_words), "passage_pairs")
    # Both joins read the documents again, which takes no disk as a copy of their texts would.
    texts = documents_among(docs, pairs.select(F.explode(F.array("earlier", "later")).alias("doc_id")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    later = saved(pairs.join(texts.select(F.col("doc_id").alias("later"), F.col("text").alias("own")), "later"), "later_texts")
    both = later.join(texts.select(F.col("doc_id").alias("earlier"), F.col("text").alias("other")), "earlier").select("earlier", "later", "own", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "own"):
            (a, in_a), (b, in_b) = shingle_hashes(batch.column("other")), shingle_hashes(batch.column("own"))
            rows = [
                (k, *passage)
                for k in range(batch.num_rows)
                for passage in shared_passages(a[in_a[k] : in_a[k + 1]], b[in_b[k] : in_b[k + 1]], min_words, similarity)
            ]
            if rows:
                k, a0, a1, b0, b1, score = zip(*rows)
                ids = [batch.column(name).take(pa.array(k)) for name in ("later", "earlier")]
                yield pa.record_batch([ids[0], b0, b1, ids[1], a0, a1, score], names)

    names = ["doc_id", "first_word", "end_word", "source_id", "source_first_word", "source_end_word", "similarity"]
    schema = f"doc_id {kind}, first_word bigint, end_word bigint, source_id {kind}, source_first_word bigint, source_end_word bigint, similarity double"
    return first_sources(both.mapInArrow(run, schema))
