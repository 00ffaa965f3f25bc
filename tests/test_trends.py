"""Forecasts against a plain mean, price summaries against exact ranks, and answers worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from storefunnel.plans import trends
from support import data_dir, run_sql

START = dt.datetime(2030, 10, 7)  # a Monday
CLEAN = "event_time timestamp, event_type string, category_code string, brand string, price double"


def events(spark, rows: list[tuple]):
    """Events a second apart from rows of hours since the start, type, code and number."""
    made = [(START + dt.timedelta(hours=hour, seconds=k), kind, code, "b", float(k)) for hour, kind, code, n in rows for k in range(n)]
    return spark.createDataFrame(made, CLEAN)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_mean(spark, name):
    folder = data_dir(name)
    rows = trends.sales_forecast(spark, folder).collect()
    clean = trends.clean_events(spark, folder)
    days = defaultdict(lambda: defaultdict(int))
    for r in clean.groupBy(trends.utc_date("event_time").alias("day"), trends.top_level_category("category_code").alias("top"), "event_type").count().collect():
        days[r.day][r.top] += r["count"] if r.event_type == "purchase" else 0
    last = max(days)
    known = (last - dt.timedelta(days=7) - min(days)).days + 1
    past = defaultdict(int)
    for day, counts in days.items():
        for top, n in counts.items():
            past[top] += n if day <= last - dt.timedelta(days=7) else 0
    coming = [last - dt.timedelta(days=k) for k in range(7)]
    expected = {(day, top): days[day][top] for day in coming for top, n in past.items() if n}
    assert len(rows) == len(expected) and {(r.event_date, r.top_level_category): r.purchases for r in rows} == expected
    error = sum(abs(r.forecast - r.purchases) for r in rows)
    assert error <= 1.1 * sum(abs(past[r.top_level_category] / known - r.purchases) for r in rows)


def test_forecast_sees_only_earlier_days(spark):
    before = [(24 * day, "purchase", "toys.car", 4) for day in range(14)] + [(0, "view", "pets", 1)]
    quiet = [(24 * 20, "view", "toys", 1)]
    busy = [*quiet, *[(24 * day, "purchase", "toys.car", 50) for day in range(14, 21)], (24 * 15, "purchase", "pets", 9)]
    for later, sold in ((quiet, 0), (busy, 50)):
        rows = trends.forecast_sales(events(spark, before + later)).collect()
        assert sorted(r.event_date for r in rows) == [(START + dt.timedelta(days=day)).date() for day in range(14, 21)]
        assert all(r.purchases == sold and r.top_level_category == "toys" and r.forecast == pytest.approx(4) for r in rows)


def test_forecast_without_history(spark):
    assert trends.forecast_sales(events(spark, [(0, "purchase", "toys", 3), (24 * 6, "view", "toys", 1)])).collect() == []
    assert trends.forecast_sales(events(spark, [])).collect() == []


def test_an_outage_is_unusual_and_little_else(spark):
    # Made-up views of ten days, 20 to 24 an hour, but none in one hour and few in another.
    views = {hour: 20 + (hour * 7 + hour // 24) % 5 for hour in range(240)} | {100: 0, 150: 3}
    rows = trends.unusual_hours(events(spark, [(hour, "view", "toys", n) for hour, n in views.items()])).collect()
    assert len(rows) == 3 * 240
    assert {(r.event_hour - START).total_seconds() / 3600 for r in rows if r.unusual} == {100, 150}
    [missing] = [r for r in rows if r.measure == "cart_per_view" and r.value is None]
    assert missing.event_hour == START + dt.timedelta(hours=100) and missing.deviation is None and not missing.unusual
    assert trends.unusual_hours(events(spark, [])).collect() == []


def prices_are_close(rows, prices: dict[str, list[float]]) -> None:
    assert len(rows) == len(prices)
    for r in rows:
        own = prices[r.category_code]
        assert r.views == len(own) and r.price_p10 <= r.price_p50 <= r.price_p90
        for p, price in ((10, r.price_p10), (50, r.price_p50), (90, r.price_p90)):
            assert price in own
            assert 100 * sum(x <= price for x in own) >= (p - 2) * len(own)
            assert 100 * sum(x >= price for x in own) >= (98 - p) * len(own)


@pytest.mark.parametrize("days", [None, (3, 9), (5, 5)])
def test_prices_of_any_days_from_stored_summaries(spark, scratch, days):
    clean = trends.clean_events(spark, data_dir("sf0.01"))
    trends.write_price_summaries(clean, f"{scratch}/summaries")
    first, last = (dt.date(2030, 10, day) for day in days) if days else (None, None)
    rows = trends.price_quantiles_between(spark.read.parquet(f"{scratch}/summaries"), first, last).collect()
    prices = defaultdict(list)
    for r in clean.where("event_type = 'view'").select("category_code", "price", trends.utc_date("event_time").alias("day")).collect():
        if not days or first <= r.day <= last:
            prices[r.category_code].append(r.price)
    prices_are_close(rows, prices)


def test_subtotals_add_up(spark):
    folder = data_dir("odd")
    rows = trends.revenue_rollup(spark, folder).collect()
    [(n,)] = run_sql(folder, "SELECT count(*) FROM (SELECT DISTINCT * FROM store_events WHERE event_type = 'purchase' AND CAST(price AS VARCHAR) <> 'nan')")[1]
    for level in range(4):
        own = [r for r in rows if r.level == level]
        assert sum(r.purchases for r in own) == n
        assert sum(r.revenue_share_pct for r in own) == pytest.approx(100)
