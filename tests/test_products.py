"""Recommendations and purchase scores: their rules on small and odd tables, their use on a larger one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from storefunnel.operators.propensity import purchase_propensity
from support import run_sql

OLD = "event_time <= (SELECT max(event_time) FROM store_events) - INTERVAL 168 HOUR"
FUNNEL = "event_type IN ('view', 'cart', 'purchase')"


def _users(folder: str, where: str) -> dict[int, set[int]]:
    users = defaultdict(set)
    for user, product in run_sql(folder, f"SELECT DISTINCT user_id, product_id FROM store_events WHERE {where}")[1]:
        users[user].add(product)
    return users


def test_purchase_scores_without_examples(spark):
    schema = "user_id long, event_type string, event_time timestamp"
    assert purchase_propensity(spark.createDataFrame([], schema)).collect() == []
    day = dt.datetime(2030, 1, 1)
    events = [(1, "view", day), (1, "purchase", day + dt.timedelta(days=8)), (2, "view", day + dt.timedelta(days=1))]
    rows = purchase_propensity(spark.createDataFrame(events, schema)).collect()
    assert sorted(map(tuple, rows)) == [(1, True, 0.5), (2, False, 0.5)]
