"""Token files hold exactly the ids that the tokenizer gives whole texts."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from storefunnel.llm.token_files import TokenFile, TokenFileWriter, describe_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_equal_whole_text_encoding(spark, documents):
    rng = random.Random(1)
    parts = ["The", "don't", "naïve,", "\n", "  ", "\t", "日本語", "3.14", " ", "ΟΔΟΣ", "é", "<|x|>", "🙂🙂", "İ", "a-b", "\x0b", "|", "a|b||"]
    rows = [(i * 7 - 300, " ".join(rng.choices(parts, k=rng.randrange(30)))) for i in rng.sample(range(200), 200)]
    rows += [(5000, None), (5001, ""), (5002, "word " * 50_000), (5003, "x" * 30_000)]
    rows += [(5004, "the end<|endoftext|>of one | text"), (5005, "<|ENDOFTEXT|> is no token")]
    with open(PATH) as f:
        definition = f.read()
    files = write_token_files(documents(rows).repartition(5), definition, end_id=1)
    found = {r.doc_id: r for r in describe_token_files(spark, files).collect()}
    tokenizer, before = Tokenizer.from_str(definition), 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(found.pop(doc_id)) == (doc_id, before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    assert not found


def test_single_documents_and_damage():
    path = f"{tempfile.mkdtemp()}/one/tokens.zst"
    writer = TokenFileWriter(path)
    texts = [np.arange(1000), np.zeros(0, dtype=int), np.array([7, 2**32 - 1])]
    for doc_id, ids in zip([3, None, 9], texts):
        writer.add(doc_id, ids)
    writer.close()
    file = TokenFile(path)
    assert file.doc_ids == [3, None, 9]
    assert [file.document(k).tolist() for k in (2, 0, 1)] == [texts[k].tolist() for k in (2, 0, 1)]
    with open(path, "rb") as f:
        content = f.read()
    whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert whole == np.concatenate(texts).astype("<u4").tobytes()
    file.checksums = file.checksums + np.uint32(1)
    with pytest.raises(ValueError, match="damaged"):
        file.document(0)


def test_empty_table(spark, documents):
    with open(PATH) as f:
        files = write_token_files(documents([]), f.read(), end_id=1)
    assert describe_token_files(spark, files).count() == 0
