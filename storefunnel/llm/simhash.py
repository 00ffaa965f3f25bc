"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from storefunnel.llm.words import lower_ascii, single_spaced, texts_of, words_of

SEED = 42

# The eight bits of every byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints(column: pa.Array, shingle_words: int = 4) -> np.ndarray:
    """The 64-bit SimHash of each text, as unsigned integers.

    A-Z count as a-z. Every run of ``shingle_words`` words, repeats included,
    is joined by single spaces and hashed with XXH64; a bit is 1 if more than
    half of a text's hashes set it. A shorter text is one shingle, and a text
    without words gets fingerprint 0.
    """
    texts = lower_ascii(texts_of(column))
    words = words_of(texts)
    buffer, starts, ends = single_spaced(texts, words)
    counts = words.counts()
    size = np.minimum(shingle_words, counts)
    shingles = np.where(counts > 0, counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last = at + np.repeat(size, shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[s:e], SEED) for s, e in zip(starts[at].tolist(), ends[last].tolist())], dtype=np.uint64
    )
    # Documents by how often each of the 8 bytes of their hashes takes each value, then bits by value.
    text = np.repeat(np.arange(len(counts)) << 8, shingles)
    set_bits = np.empty((len(counts), 64), dtype=np.int64)
    for k, column_bytes in enumerate(hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T):
        seen = np.bincount(text + column_bytes, minlength=len(counts) << 8).reshape(-1, 256)
        set_bits[:, 8 * k : 8 * k + 8] = seen @ _BITS
    return np.packbits(2 * set_bits > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)
