"""Paths of sessions to a purchase, compared with a search that tries every path."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from storefunnel.plans import paths
from storefunnel.plans.paths import frequent_purchase_paths
from storefunnel.session import shared_dir
from storefunnel.sources.events import read_events
from support import data_dir

SCHEMA = "user_session string, event_time timestamp, event_type string, category_code string"


def plain_paths(rows: list[tuple], min_percent: int) -> set[tuple]:
    """Every path with its counts, found by following it view by view through each session."""
    sessions = defaultdict(lambda: (set(), []))
    for session, time, kind, code in rows:
        if session is not None:
            views, purchases = sessions[session]
            if kind == "view" and code is not None:
                views.add((time, code.split(".")[0]))
            elif kind == "purchase":
                purchases.append(time)
    buyers = sum(bool(purchases) for _, purchases in sessions.values())
    categories = {category for views, _ in sessions.values() for _, category in views}
    result, todo = set(), [(category,) for category in categories]
    while todo:
        path = todo.pop()
        follow = buy = 0
        for views, purchases in sessions.values():
            step, last = 0, None
            for time, category in sorted(views):
                if step < len(path) and category == path[step] and (last is None or time > last):
                    step, last = step + 1, time
            follow += step == len(path)
            buy += step == len(path) and any(time >= last for time in purchases)
        if buy and 100 * buy >= min_percent * buyers:
            result.add((path, follow, buy, round(buy / follow, 9)))
            todo += [(*path, category) for category in categories if category != path[-1]]
    return result


def found(df) -> list[tuple]:
    return [(tuple(r.path), r.sessions, r.buying_sessions, round(r.buying_rate, 9)) for r in df.collect()]


@pytest.mark.parametrize("min_percent", [2, 10])
def test_paths_equal_a_plain_search(spark, min_percent):
    # Made-up sessions with equal times, repeated rows, and rows without session or category.
    rng = random.Random(min_percent)
    start = dt.datetime(2030, 10, 1)
    rows = [
        (
            rng.choice([None, *"abcdefghijkl"]),
            start + dt.timedelta(minutes=rng.randrange(9)),
            rng.choice(["view"] * 6 + ["purchase", "cart", None]),
            rng.choice([None, "toys", "toys.car", "tools.saw", "pets"]),
        )
        for _ in range(90)
    ]
    result = found(frequent_purchase_paths(spark.createDataFrame(rows + rows[:9], SCHEMA), min_percent))
    expected = plain_paths(rows, min_percent)
    assert len(result) == len(expected) and set(result) == expected
    assert max(len(path) for path, *_ in expected) >= 3


def test_paths_of_a_whole_store(spark):
    folder = data_dir("sf0.001")
    columns = ["user_session", "event_time", "event_type", "category_code"]
    rows = [tuple(r) for r in read_events(spark, f"{folder}/store_events.parquet").select(*columns).collect()]
    result = found(paths.purchase_paths(spark, folder))
    assert len(result) == len(set(result)) and set(result) == plain_paths(rows, 2)


def test_no_purchases_no_paths(spark):
    rows = [("a", dt.datetime(2030, 10, 1), "view", "toys")]
    assert found(frequent_purchase_paths(spark.createDataFrame(rows, SCHEMA))) == []
    assert found(frequent_purchase_paths(spark.createDataFrame([], SCHEMA))) == []


def test_sessions_are_stored_once_however_many_paths_they_follow(spark):
    def stored() -> dict[str, int]:
        files = glob.glob(f"{shared_dir(spark).removeprefix('file:')}/**/*.parquet", recursive=True)
        return {file: pq.read_metadata(file).num_rows for file in files}

    start, steps = dt.datetime(2030, 10, 1), "abcdef"
    views = [(str(n), start + dt.timedelta(minutes=k), "view", code) for n in range(50) for k, code in enumerate(steps)]
    purchases = [(str(n), start + dt.timedelta(hours=1), "purchase", None) for n in range(50)]
    before = stored()
    result = found(frequent_purchase_paths(spark.createDataFrame(views + purchases, SCHEMA)))
    assert len(result) == 2 ** len(steps) - 1 and all(row[1:] == (50, 50, 1.0) for row in result)
    assert sum(rows for file, rows in stored().items() if file not in before) == 50
