"""Compact windows against every passage, and planted passages in made-up texts."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefunnel.llm.substring_dedup import compact_windows, hash_filter, repeated_passages, shared_passages
from storefunnel.session import shared_dir


def test_windows_stand_for_every_passage():
    rng = np.random.default_rng(0)
    for length in (1, 2, 5, 8):
        sizes = rng.integers(0, 40, 12)
        ranges = np.concatenate([[0], np.cumsum(sizes)])
        hashes = rng.permutation(np.arange(1, ranges[-1] + 1)).astype(np.uint64)
        windows = list(zip(*(x.tolist() for x in compact_windows(hashes, ranges, length))))
        expected = set()
        for text, (a, b) in enumerate(zip(ranges[:-1], ranges[1:])):
            own = hashes[a:b]
            for i in range(len(own)):
                for j in range(i + length - 1, len(own)):
                    expected.add((text, i + int(own[i : j + 1].argmin()), i, j))
        covered = {(t, c, i, j) for t, c, low, high in windows for i in range(low, c + 1) for j in range(c, high + 1) if j - i + 1 >= length}
        assert covered == expected
        assert len(windows) == len(set(windows))


def test_similar_parts_are_told_from_the_rest():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 1 << 60, 300).astype(np.uint64) for _ in range(2))
    b[20:90] = a[100:170]
    b[150:210] = a[10:70]
    b[180:185] = 5  # one changed word
    found = shared_passages(a, b, 50, 0.8)
    assert [r[:4] for r in found] == [(100, 174, 20, 94), (10, 74, 150, 214)]
    assert found[0][4] == 1 and 0.8 <= found[1][4] < 1
    assert shared_passages(a[:0], b, 50, 0.8) == shared_passages(a, b[:0], 50, 0.8) == []


def test_sources_that_repeat_parts_of_a_passage():
    rng = np.random.default_rng(4)
    fresh = lambda n: rng.integers(0, 1 << 60, n).astype(np.uint64)
    passage = fresh(60)
    later = np.concatenate([fresh(30), passage, fresh(30)])
    stray = np.concatenate([fresh(10), passage[30:31], fresh(40), passage, fresh(10)])
    assert shared_passages(stray, later, 50, 0.8) == [(51, 115, 30, 94, 1.0)]
    edited = later.copy()
    edited[50:55] = fresh(5)  # one changed word
    assert [r[:4] for r in shared_passages(stray, edited, 50, 0.8)] == [(51, 115, 30, 94)]
    units = np.tile(fresh(20), 5)
    assert shared_passages(units, units, 50, 0.8) == [(0, 104, 0, 104, 1.0)]
    # The source also has the first half of the passage after the words that precede it in the later text.
    torn = np.concatenate([passage, fresh(9), later[:60], fresh(9)])
    assert any(b0 <= 30 and b1 >= 94 for _, _, b0, b1, _ in shared_passages(torn, later, 50, 0.8))


def test_planted_passages(documents):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(800)}" for _ in range(n))
    common, rows, planted = text(60), [], set()
    for i in range(300):
        body = text(rng.choice([10, 100, 300]))
        if i % 3 == 0:  # a third of all documents share one passage
            body = f"{body} {common.upper()} {text(20)}"
        rows.append([i, body])
    planted |= {(i, 0) for i in range(3, 300, 3)}
    for k in range(20):  # near copies: one word in forty is changed
        words = text(120).split()
        rows.append([1000 + 2 * k, f"{text(30)}\n{' '.join(words)}"])
        words[40], words[80] = "changed", "added words"
        rows.append([1001 + 2 * k, f"{' '.join(words)} {text(50)}"])
        planted.add((1001 + 2 * k, 1000 + 2 * k))
    rows += [[5000, None], [5001, ""], [5002, "same " * 3000], [5003, rows[1][1]], [5003, rows[1][1]], [None, common]]
    docs = documents(rows).withColumn("source_id", F.lit("clash"))
    found = repeated_passages(docs).collect()
    pairs = {(r.doc_id, r.source_id) for r in found}
    assert planted <= pairs and len(found) == len(pairs)
    others = {(a, b) for a, b in pairs - planted if not (a < 300 and a % 3 == b % 3 == 0)}  # any two with the common passage
    assert others <= {(5003, 1)}
    assert all(r.end_word - r.first_word >= 50 and r.similarity >= 0.8 for r in found)
    assert repeated_passages(documents([])).count() == 0


def test_first_document_holds_a_part_of_a_frequent_passage(documents):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, expected = [], set()
    for group in range(0, 3000, 10):
        passage = text(60)
        rows.append((group, " ".join(text(20) + passage[:48] + text(20))))
        rows += [(group + k, " ".join(text(20) + passage + text(20))) for k in range(1, 9)]
        expected |= {group + k for k in range(2, 9)}
    assert expected <= {r.doc_id for r in repeated_passages(documents(rows)).collect()}


def test_first_document_holds_a_part_of_frequent_near_copies(documents):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, expected = [], set()
    for group in range(0, 2000, 10):
        passage = text(60)
        rows.append((group, " ".join(text(20) + passage[:40] + text(20))))
        for k in range(1, 9):  # every copy but the first lacks a word, has one more, or has another one
            middle = [passage[30]] if k == 1 else [] if k == 2 else [passage[30], *text(1)] if k == 3 else text(1)
            rows.append((group + k, " ".join(text(20) + passage[:30] + middle + passage[31:] + text(20))))
        expected |= {group + k for k in range(2, 9)}
    assert expected <= {r.doc_id for r in repeated_passages(documents(rows)).collect()}


def test_reports_do_not_depend_on_how_many_documents_hold_a_passage(documents):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, expected = [], {}
    for start, holders in ((0, 2), (100, 4), (200, 9), (300, 60)):
        passage = text(70)
        rows += [(start + k, " ".join(text(20) + passage + text(20))) for k in range(holders)]
        expected |= {start + k: start for k in range(1, holders)}
    rows.append((1000, " ".join(rows[0][1].split()[20:90] + rows[2][1].split()[20:90])))  # two passages, two sources
    found = sorted((r.doc_id, r.source_id) for r in repeated_passages(documents(rows)).collect())
    assert found == [*expected.items(), (1000, 0), (1000, 100)]


def test_saved_tables_take_at_most_three_times_the_disk_of_the_documents(spark, documents, tmp_path):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(20_000)}" for _ in range(n)]
    passages = [text(60) for _ in range(20)]
    docs = documents([(i, " ".join(text(300) + passages[i % 20] + text(300))) for i in range(2000)])
    docs.write.parquet(f"{tmp_path}/documents")
    shared = Path(urlparse(shared_dir(spark)).path, "storefunnel", "llm")
    size = lambda folder: sum(file.stat().st_size for file in folder.rglob("*.parquet"))
    before = size(shared)
    assert repeated_passages(spark.read.parquet(f"{tmp_path}/documents")).count() == 1980
    assert size(shared) - before <= 3 * size(tmp_path)


@pytest.mark.parametrize("n", [0, 1, 20_000])
def test_filter_has_all_its_hashes_and_few_others(spark, n):
    own, other = np.random.default_rng(n).integers(-(2**63), 2**63, (2, 20_000), dtype=np.int64)
    found = hash_filter(spark.createDataFrame([(int(x),) for x in own[:n]], "h bigint"), "h")
    assert found.may_have(own[:n].view(np.uint64)).all()
    assert found.may_have(other.view(np.uint64)).mean() < 0.15
