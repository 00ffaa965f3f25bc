"""Hand-worked answers of the jobs that follow users and sessions, over a few made-up events."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from storefunnel.plans import journeys
from storefunnel.schema import RAW_SCHEMA

CODES = {1: "toys.car", 2: "toys.doll"}


def at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2030, 10, day, hour, minute)


EVENTS = [  # time, type, product, price, user, session; the 7th is a Monday
    (at(7, 10), "view", 1, 10.0, 1, "s1"),
    (at(7, 10, 5), "cart", 1, 10.0, 1, "s1"),
    (at(7, 10, 10), "view", 2, 5.0, 1, "s1"),
    (at(7, 10, 20), "purchase", 1, 9.0, 1, "s1"),
    (at(8, 12), "view", 1, 10.0, 1, "s2"),
    (at(8, 12), "cart", 2, 5.0, 1, "s2"),
    (at(7, 9), "cart", 1, 12.0, 2, "s3"),
    (at(7, 9, 10), "view", 1, 10.0, 2, "s3"),
    (at(7, 9, 11), "view", 2, 5.0, 2, "s3"),
    (at(15, 9), "purchase", 1, 8.0, 2, "s3"),
]


def save(spark, folder: str, events) -> None:
    rows = [(time, kind, product, 7, CODES[product], "brand", price, user, session) for time, kind, product, price, user, session in events]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/store_events.parquet")


def test_a_visit_may_last_for_days(spark, scratch):
    # An event every 29 minutes over two midnights, then one 30 minutes later.
    minutes = [29 * k for k in range(110)]
    times = [datetime(2030, 10, 7 + m // 1440, m % 1440 // 60, m % 60) for m in [*minutes, minutes[-1] + 30]]
    save(spark, scratch, [(time, "view", 1, 1.0, 1, None) for time in times])
    found = sorted((r.visit_start, r.visit_end, r.events) for r in journeys.idle_gap_sessions(spark, scratch).collect())
    assert found == [(times[0], times[-2], 110), (times[-1], times[-1], 1)]
