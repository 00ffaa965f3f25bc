"""Encoding and decoding with the pieces of a SentencePiece model.

All pieces are put into one Aho-Corasick automaton. Reading a text byte by
byte, its state says which pieces end at the present position, longest first,
and each of them may improve the best score with which the text up to there can
be covered (Viterbi). The best cover's pieces are the text's ids. One pass
suffices, and many texts are read side by side with whole-array operations.

Scores are the model's own for a unigram model. A merge-based model stores
merge ranks instead, which do not add up; its pieces score minus the logarithm of their
rank, as word frequencies fall with rank. Its covers then need not be the ones
that merging gives, but decode to the same text.

Characters that no piece covers are encoded as bytes, so decoding always
returns the text exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storefunnel.llm.part_tokens import PartTokens
from storefunnel.llm.words import Texts, Words, chunks, texts_of

# How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """A model's pieces as bytes (a leading space where the model shows its mark), by id."""

    content: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray


def read_pieces(model: bytes) -> Pieces:
    """The pieces of a serialized model; an error if it cannot encode every byte."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    n = processor.get_piece_size()
    content = [processor.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
    scores = np.array([processor.get_score(i) for i in range(n)])
    byte_ids = np.full(256, -1)
    usable = np.ones(n, dtype=bool)
    for i in range(n):
        if processor.is_byte(i):
            byte_ids[int(processor.id_to_piece(i)[3:5], 16)] = i
            content[i] = bytes([int(processor.id_to_piece(i)[3:5], 16)])
        usable[i] = not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        if processor.is_control(i) or processor.is_unknown(i):
            content[i] = b""
    if (byte_ids < 0).any():
        raise ValueError("the model has no pieces for single bytes, so it cannot encode every text")
    if (scores[usable] == np.round(scores[usable])).all():
        scores = -np.log(2.0 - np.minimum(scores, 0))
    return Pieces(content, scores, usable, byte_ids)


class Automaton:
    """States are the prefixes of pieces; state 0 is the empty one.

    ``goto[256 * s + b]`` is the state after byte ``b`` in state ``s``.
    ``output[s]`` is the longest piece that ends in state ``s``, and
    ``shorter[p]`` the next shorter piece that ends where piece ``p`` does.
    """

    def __init__(self, pieces: Pieces):
        children: list[dict[int, int]] = [{}]
        own = [-1]
        for i in np.flatnonzero(pieces.usable).tolist():
            state = 0
            for byte in pieces.content[i]:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    own.append(-1)
                state = children[state][byte]
            if state and own[state] < 0:
                own[state] = i
        goto = np.zeros((len(children), 256), dtype=np.int32)
        self.output = np.array(own)
        self.shorter = np.full(len(pieces.content), -1)
        fail = [0] * len(children)
        queue = [0]
        for state in queue:
            back = fail[state]
            if state:
                goto[state] = goto[back]
            for byte, child in children[state].items():
                fail[child] = int(goto[state, byte]) if state else 0
                goto[state, byte] = child
                queue.append(child)
            if own[state] >= 0:
                self.shorter[own[state]] = self.output[back]
            else:
                self.output[state] = self.output[back]
        self.goto = goto.ravel()
        self.output[0] = -1
        self.lengths = np.array([len(c) for c in pieces.content])
        self.scores = pieces.scores
        self.byte_ids = pieces.byte_ids
        self.unknown = pieces.scores[pieces.usable].min() - UNKNOWN_PENALTY if pieces.usable.any() else 0.0
        together = np.zeros((256, 256), dtype=bool)
        for i in np.flatnonzero(pieces.usable).tolist():
            c = np.frombuffer(pieces.content[i], dtype=np.uint8)
            together[c[:-1], c[1:]] = True
        self.together = together.ravel()

    def parts(self, texts: Texts) -> Words:
        """Cut texts wherever no piece has the two bytes side by side: the best cover never spans a cut."""
        if not len(texts.data):
            return Words(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64))
        cut = np.ones(len(texts.data), dtype=bool)
        cut[1:] = ~self.together[(texts.data[:-1].astype(np.int32) << 8) | texts.data[1:]]
        cut[texts.offsets[texts.offsets < len(cut)]] = True
        starts = np.flatnonzero(cut)
        return Words(starts, np.append(starts[1:], len(cut)), np.searchsorted(starts, texts.offsets))

    def encode(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best cover of every byte range: all ids, and how many each range has."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those still being read are a prefix
        start, length = starts[order], (ends - starts)[order]
        base = np.cumsum(length + 1) - length - 1
        best = np.full(int((length + 1).sum()), -np.inf)
        piece = np.full(len(best), -1)
        best[base] = 0.0
        state = np.zeros(len(start), dtype=np.int64)
        reading = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        for i, n in enumerate(reading.tolist()):
            byte = texts.data[start[:n] + i].astype(np.int64)
            at = base[:n] + i + 1
            state[:n] = self.goto[(state[:n] << 8) | byte]
            best[at] = best[at - 1] + np.where((byte & 0xC0) == 0x80, 0.0, self.unknown)
            piece[at] = self.byte_ids[byte]
            ending = self.output[state[:n]]
            while len(some := np.flatnonzero(ending >= 0)):
                at, ending = at[some], ending[some]
                score = best[at - self.lengths[ending]] + self.scores[ending]
                better = score > best[at]
                best[at[better]], piece[at[better]] = score[better], ending[better]
                ending = self.shorter[ending]
        used = np.zeros(len(best), dtype=bool)
        at, begin = base + length, base
        while len(some := np.flatnonzero(at > begin)):
            at, begin = at[some], begin[some]
            used[at] = True
            at = at - self.lengths[piece[at]]
        counts = np.add.reduceat(used, base, dtype=np.int64) if len(base) else np.zeros(0, dtype=np.int64)
        sorted_ids, first = piece[used], np.cumsum(counts) - counts
        place = np.argsort(order)
        lengths = counts[place]
        ranges = np.cumsum(lengths) - lengths
        return sorted_ids[np.arange(lengths.sum()) + np.repeat(first[place] - ranges, lengths)], lengths


class Codec:
    """Encodes and decodes columns of texts."""

    def __init__(self, model: bytes):
        pieces = read_pieces(model)
        self.automaton = Automaton(pieces)
        self.tokens = PartTokens(self.automaton.parts, self.automaton.encode)
        self.bytes = np.frombuffer(b"".join(pieces.content), dtype=np.uint8)
        self.lengths = self.automaton.lengths
        self.begin = np.cumsum(self.lengths) - self.lengths

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's range in them. A text is encoded as if a space stood before it."""
        texts = texts_of(column)
        some = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][some], 32)
        return self.tokens(Texts(data, texts.offsets + np.concatenate([[0], np.cumsum(some)])))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> Texts:
        """The texts of ranges of ids, without the space before them."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.begin[ids] - ends[:-1], lengths)]
        offsets = ends[first]
        some = np.diff(offsets) > 0
        return Texts(np.delete(data, offsets[:-1][some]), offsets - np.concatenate([[0], np.cumsum(some)]))


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a serialized model, built once per worker."""
    return Codec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Every row's ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``model`` is the content of a model file. ``lossless`` says that the ids,
    decoded again, gave exactly the text. A missing or empty text has no ids.
    Columns other than ``doc_id`` and ``text`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec(model)
        for batch in chunks(batches):
            ids, first = both.encode(batch.column("text"))
            texts, back = texts_of(batch.column("text")), both.decode(ids, first)
            if np.array_equal(back.offsets, texts.offsets):
                wrong = np.searchsorted(np.flatnonzero(back.data != texts.data), texts.offsets)
                lossless = np.diff(wrong) == 0
            else:
                pairs = zip(*([t.data[a:b].tobytes() for a, b in zip(t.offsets, t.offsets[1:])] for t in (back, texts)))
                lossless = np.array([a == b for a, b in pairs])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "token_ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                    "n_tokens": pa.array(np.diff(first)),
                    "lossless": pa.array(lossless),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, lossless boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``token_ids``; missing ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec(model)
        for batch in batches:
            column = batch.column("token_ids").fill_null([])
            first = np.concatenate([[0], np.cumsum([len(x) for x in column])])
            texts = both.decode(column.flatten().to_numpy().astype(np.int64), first)
            content = [texts.data[a:b].tobytes().decode() for a, b in zip(texts.offsets, texts.offsets[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(content, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")
