"""Token ids of documents in seekable zstandard files.

Every document is one zstandard frame of little-endian unsigned 32-bit ids, so
a reader decompresses only the documents it asks for. The frames are followed
by a skippable frame with the document ids and by a seek table in the public
seekable format: compressed size, size and checksum (low half of XXH64) of
every frame. Any zstandard reader can also decompress a file as a whole.

Documents are written in ascending order of their ids: Spark deals them out by
range, and each task streams its range into one file.
"""

from __future__ import annotations

import functools
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storefunnel.llm.part_tokens import PartTokens
from storefunnel.llm.tables import saved
from storefunnel.llm.words import NOT_ALPHANUMERIC, Texts, Words, chunks, lower_ascii, texts_of, words_of
from storefunnel.session import run_path

IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

# Between one of these and a letter or digit stands a border of words even without white space.
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b"!#$%&*,.:;?|")] = True

# Stands between parts that are encoded together; parts that have it themselves are encoded alone.
BORDER = "|"
PACKED = 64


def word_parts(texts: Texts) -> Words:
    """Words, divided again where a letter or digit meets one of the marks ``!#$%&*,.:;?|``."""
    words = words_of(texts)
    data = texts.data
    plain = ~NOT_ALPHANUMERIC & (np.arange(256) < 128)
    kind = MARKS.astype(np.int8) - plain.astype(np.int8)
    kinds = kind[data]
    cuts = np.flatnonzero(kinds[1:] * kinds[:-1] < 0) + 1
    cuts = np.setdiff1d(cuts, words.starts, assume_unique=True)  # where a text ends, a word does too
    starts = np.sort(np.concatenate([words.starts, cuts]))
    ends = np.sort(np.concatenate([words.ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


@functools.lru_cache(maxsize=1)
def tokenizer_parts(definition: str) -> tuple[Tokenizer, PartTokens]:
    """A tokenizer by its JSON text, and the ids it gives texts without special tokens in or around them.

    It must drop white space, tell letters from marks, turn text into lower
    case and have an id for :data:`BORDER`. Then a text's ids are those of its words and marks one after another.
    A worker keeps what it has encoded for its next tasks.
    """
    tokenizer = Tokenizer.from_str(definition)
    (border,) = tokenizer.encode(BORDER, add_special_tokens=False).ids

    def encode(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data.tobytes()
        parts = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        apart = [i for i, part in enumerate(parts) if BORDER in part]
        own = [tokenizer.encode(parts[i], add_special_tokens=False).ids for i in apart]
        for i in apart:
            parts[i] = ""
        # Many parts to a text cost the tokenizer less than a text for each.
        packs = [f" {BORDER} ".join([*parts[i : i + PACKED], ""]) for i in range(0, len(parts), PACKED)]
        found = tokenizer.encode_batch_fast(packs, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.int64) for e in found])
        borders = np.flatnonzero(ids == border)
        ids, lengths = np.delete(ids, borders), np.diff(borders, prepend=-1) - 1
        if apart:
            own_lengths = np.array([len(x) for x in own])
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[apart], own_lengths), np.concatenate(own).astype(np.int64))
            lengths[apart] = own_lengths
        return ids, lengths

    return tokenizer, PartTokens(word_parts, encode)


def text_ids(column: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Each text's ids; a text that spells out a special token is encoded as a whole, since that token has its own id."""
    tokenizer, parts = tokenizer_parts(definition)
    ids, ends = parts(lower_ascii(texts_of(column)))
    special = np.zeros(len(column), dtype=bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        special |= pc.match_substring(column, token.content).fill_null(False).to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield np.array(tokenizer.encode(column[k].as_py(), add_special_tokens=False).ids) if special[k] else ids[ends[k] : ends[k + 1]]


class TokenFileWriter:
    """Appends documents to a new file; :meth:`close` adds the ids and the seek table."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0])
        self.out = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int | None] = []
        self.table: list[bytes] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype("<u4").tobytes()
        frame = self.compressor.compress(raw)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.table.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = pa.array(self.doc_ids, pa.int64())
        payload = ids.fill_null(0).to_numpy().astype("<i8").tobytes() + ids.is_null().to_numpy(zero_copy_only=False).tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(payload)) + payload)
        self.table.append(struct.pack("<III", len(payload) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(body)) + body)
        self.out.close()


class TokenFile:
    """Reads single documents of a file; opening it reads only the ids and the seek table."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(12 * frames, size - 9 - 12 * frames), dtype="<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self.sizes, self.checksums = table[:-1, 1], table[:-1, 2]
        n = frames - 1
        payload = self.file.read_at(9 * n, int(self.starts[n]) + 8)
        missing = np.frombuffer(payload, dtype=bool, offset=8 * n)
        self.doc_ids = [None if gone else i for i, gone in zip(np.frombuffer(payload, "<i8", n).tolist(), missing)]
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's ``k``-th document; an error if they fail their checksum."""
        frame = self.file.read_at(int(self.starts[k + 1] - self.starts[k]), int(self.starts[k]))
        raw = self.decompressor.decompress(frame, max_output_size=int(self.sizes[k]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"document {self.doc_ids[k]} is damaged")
        return np.frombuffer(raw, dtype="<u4")


@dataclass(frozen=True)
class TokenFiles:
    """The written files in document order: where each lies, and the number of ids before it."""

    uris: list[str]
    starts: list[int]


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str | None = None) -> TokenFiles:
    """Write every document's ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``definition`` is the JSON text of a tokenizer as :func:`tokenizer_parts` needs it. A
    missing text is an empty one; documents without an id come first. Files go
    to ``folder``, by default a new one under the session's shared folder. A
    task that runs twice writes two files, and only the one of the attempt
    that Spark accepts is listed.
    """
    folder = folder or run_path(docs.sparkSession, "llm", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, n_ids = None, 0
        for batch in chunks(batches):
            if writer is None:
                uri = f"{folder}/{uuid.uuid4().hex}.zst"
                writer = TokenFileWriter(uri)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), text_ids(batch.column("text"), definition)):
                writer.add(doc_id, np.append(ids, end_id))
                n_ids += len(ids) + 1
        if writer:
            writer.close()
            yield pa.record_batch({"uri": [uri], "first_id": pa.array(writer.doc_ids[:1], pa.int64()), "n_ids": [n_ids]})

    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(dealt.mapInArrow(run, "uri string, first_id bigint, n_ids bigint"), "token_files")
    uris, starts, before = [], [], 0
    for file in files.orderBy(F.col("first_id").asc_nulls_first()).collect():  # one row per file
        uris.append(file.uri)
        starts.append(before)
        before += file.n_ids
    return TokenFiles(uris, starts)


def describe_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Per document, read back from ``files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    listed = spark.createDataFrame(list(zip(files.uris, files.starts)), "uri string, start bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(uri)
                sums = np.empty(len(file), dtype=np.int64)
                for k in range(len(file)):
                    sums[k] = zlib.crc32(file.document(k).tobytes())
                lengths = file.sizes.astype(np.int64) // 4
                starts = start + np.cumsum(lengths) - lengths
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(file.doc_ids, pa.int64()),
                        "start": pa.array(starts),
                        "n_tokens": pa.array(lengths),
                        "ids_crc32": pa.array(sums),
                    }
                )

    return listed.repartition(max(1, len(files.uris))).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
