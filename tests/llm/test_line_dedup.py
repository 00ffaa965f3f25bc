"""Repeated lines go from later documents and stay in the first."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from storefunnel.llm.line_dedup import alignments, common_blocks, delete_repeated_lines


def test_alignments_ascend_and_leave_no_line_over():
    rng = random.Random(0)
    for _ in range(300):
        shared = [(i, rng.randrange(12)) for i in sorted(rng.sample(range(40), rng.randrange(25)))]
        piles = alignments(shared)
        assert sorted(p for pile in piles for p in pile) == shared
        assert all(i < k and j < m for pile in piles for (i, j), (k, m) in zip(pile, pile[1:]))
        # No alignment can hold two lines that do not ascend, so the longest such chain tells how many are needed.
        longest: list[int] = []
        for k, (_, place) in enumerate(shared):
            longest.append(1 + max((longest[i] for i in range(k) if shared[i][1] >= place), default=0))
        assert len(piles) == max(longest, default=0)
    assert alignments([(0, 3), (1, 4), (2, 0), (3, 5), (4, 1)]) == [[(0, 3), (1, 4), (3, 5)], [(2, 0), (4, 1)]]


def test_blocks_name_their_source(documents):
    rows = [(1, "\n".join([line(1), "", line(2), "end"])), (2, "\n".join([line(9), line(3)])), (5, "\n".join(["x", line(3), line(1), "", line(2), line(1)]))]
    (found,) = common_blocks(documents(rows)).collect()
    blocks = sorted((b.source_id, b.source_line, b.first_line, b.n_lines) for b in found.blocks)
    assert found.doc_id == 5
    assert blocks == [(1, 0, 2, 3), (1, 0, 5, 1), (2, 1, 1, 1)]


def test_time_grows_with_the_lines(documents):
    seconds = []
    for n in (5_000, 60_000):
        text = "\n".join(line(k) for k in range(n))
        moved = "\n".join(line(k) for k in reversed(range(n)))
        docs = documents([(1, text), (2, text), (3, moved)]).cache()
        docs.count()
        start = time.perf_counter()
        assert [r.text for r in delete_repeated_lines(docs).orderBy("doc_id").collect()] == [text, "", ""]
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 24 * seconds[0]  # 12 times the lines; comparing all of them would take 144 times as long


def line(k: int) -> str:
    return f"line {k} has more than five words"


def clean(documents, rows, **more):
    found = delete_repeated_lines(documents(rows), **more).collect()
    assert len(found) == len(rows)
    return {r.doc_id: r.text for r in found}


def test_common_blocks_go_from_the_later_document(documents):
    rows = [
        (1, "\n".join([line(1), "short", line(2), "", line(3)])),
        (2, "\n".join(["own words", line(1), "short", line(2), "", "end"])),
        (3, "\n".join([line(4), "short", line(5)])),  # "short" alone is no common block
        (4, f"  {line(5)}\t\r\n{line(6)}"),
        (5, "\n".join([line(6), line(6), line(7)])),  # repeated within the document: no anchor, but equal heads align
        (6, None),
        (7, ""),
        (8, "\n\n"),
    ]
    found = clean(documents, rows)
    assert found[1] == rows[0][1] and found[3] == rows[2][1]
    assert found[2] == "own words\nend"
    assert found[4] == line(6)
    assert found[6] is None and found[7] == "" and found[8] == "\n\n"


def test_frequent_lines_and_large_groups_of_copies(documents):
    rows = [(i, f"{line(0)}\nonly document {i} says these six words") for i in range(60)]
    rows += [(100 + i, "\n".join(map(line, range(10, 20)))) for i in range(40)]
    found = clean(documents, rows)
    assert found[0] == rows[0][1] and found[100] == rows[60][1]
    assert all(found[i] == f"only document {i} says these six words" for i in range(1, 60))
    assert all(found[100 + i] == "" for i in range(1, 40))


def test_columns_and_odd_tables(documents):
    docs = documents([(1, line(1)), (2, line(1)), (2, line(1)), (None, line(1))])
    docs = docs.withColumns({name: F.lit("clash") for name in ("delete", "id", "doc", "gone", "_repeats", "blocks", "_n")})
    found = delete_repeated_lines(docs, count="_n")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r._n) for r in found.collect()) == [(0, line(1), 0), (1, line(1), 0), (2, "", 1), (2, "", 1)]
    assert delete_repeated_lines(documents([])).count() == 0


def test_every_common_block_goes_wherever_it_stands(documents):
    rng = random.Random(3)  # made-up lines; two of three are long
    lines = ["", "a", "b", *map(line, range(6))]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9)))) for i in range(80)]
    expected, earlier = {}, set()
    for i, text in rows:
        own = text.split("\n")
        blocks = [(j, k) for j in range(len(own)) for k in range(j + 1, len(own) + 1) if any(len(x) > 1 for x in own[j:k])]
        gone = {at for j, k in blocks if tuple(own[j:k]) in earlier for at in range(j, k)}
        expected[i] = "\n".join(x for at, x in enumerate(own) if at not in gone)
        earlier |= {tuple(own[j:k]) for j, k in blocks}
    assert clean(documents, rows) == expected


def test_frequent_lines_go_when_doubled_or_moved(documents):
    rows = [(i, f"{line(1)}\n{line(2)}\nonly document {i} says these six words") for i in range(8)]
    rows += [(10, f"{line(1)}\ndoubled\n{line(1)}"), (11, f"{line(2)}\nmoved\n{line(1)}")]
    found = clean(documents, rows)
    assert found[10] == "doubled" and found[11] == "moved"
