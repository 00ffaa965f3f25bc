"""Ids against the public library on a unigram model, and exact round trips on a merge-based one."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storefunnel.llm.sentencepiece import Codec, decode_documents, encode_documents

ODD = [None, "", " ", "  a  ", "\n\n", "x" * 20_000, "▁ is a mark", "日本語 🙂", "\x00", "a\tb\r\n"]


def field(number: int, value) -> bytes:
    """One field of a serialized message: text or bytes, a whole number, or a fraction."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    value = value.encode() if isinstance(value, str) else value
    size = len(value)
    return bytes([number << 3 | 2]) + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value


@pytest.fixture(scope="module")
def unigram() -> bytes:
    """A made-up unigram model with random pieces over four letters."""
    rng = random.Random(7)
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), ("▁", -3.1, 1)]
    texts = {"".join(rng.choices("abcé", k=rng.randint(1, 5))) for _ in range(200)} | set("abcé")
    pieces += [("▁" * (i % 3 == 0) + t, -rng.uniform(2, 9), 1) for i, t in enumerate(sorted(texts))]
    pieces += [(c, -rng.uniform(5, 9), 1) for c in "abcé" if c not in {p[0] for p in pieces}]
    body = b"".join(field(1, field(1, p) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    return body + field(2, field(3, 1) + bytes([35 << 3 & 127 | 128, 35 >> 4, 1])) + field(3, field(1, "identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_ids_equal_the_library_on_a_unigram_model(unigram):
    library, ours, rng = SentencePieceProcessor(model_proto=unigram), Codec(unigram), random.Random(1)
    texts = ["".join(rng.choices("aabbccéé  xü", k=rng.randrange(60))) for _ in range(1000)]
    ids, first = ours.encode(pa.array(texts))
    same = 0
    for k, text in enumerate(texts):
        own, other = ids[first[k] : first[k + 1]].tolist(), library.encode(text)
        assert sorted(own) == sorted(other), text  # "c cc" and "cc c" score the same
        same += own == other
    assert same > 900


def test_round_trip(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rng = random.Random(2)
    parts = ["The ", "running", " straße,", "\n", "  ", "é", "é", "…", "中", "\t", "🙂", "don't ", "2024"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    docs = documents(list(enumerate(texts))).withColumn("token_ids", F.lit("clash"))
    encoded = encode_documents(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.lossless and r.n_tokens == len(r.token_ids) for r in rows.values()) and len(rows) == len(texts)
    assert {r.doc_id: r.text for r in decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    library = SentencePieceProcessor(model_proto=model)
    for i, text in enumerate(texts):
        if text and "▁" not in text and "\x00" not in text:
            assert library.decode(rows[i].token_ids) == text
    assert np.mean([r.n_tokens for r in rows.values()]) < 1.1 * np.mean([len(library.encode(t or "")) for t in texts])
    assert encode_documents(documents([]), model).count() == 0
