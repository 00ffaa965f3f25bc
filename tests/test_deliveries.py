"""Deliveries added one after another leave the tables that one cleaning of all rows gives."""

from __future__ import annotations

import os
from importlib import resources

import pytest
from pyspark.sql import functions as F

from storefunnel.operators.cleaning import clean_events
from storefunnel.plans import deliveries
from storefunnel.schema import CLEAN_COLUMNS
from storefunnel.sources.events import read_events, table_path
from support import assert_same_rows, data_dir, run_sql, spark_rows


def files(folder: str) -> dict[str, float]:
    paths = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in paths}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_add_up_to_one_cleaning(spark, scratch, folder):
    raw = read_events(spark, table_path(data_dir(folder), "store_events"))
    part = F.pmod(F.hash("event_time", "product_id"), F.lit(3))  # every delivery has rows of every date
    for k in (0, 1, 0, 2):
        deliveries.add_delivery(raw.where(part == k), scratch)
    stored = deliveries.stored_events(spark, scratch).select(*CLEAN_COLUMNS)
    assert_same_rows(spark_rows(stored), spark_rows(clean_events(raw)))
    sql = resources.files("storefunnel.plans").joinpath("add_day_of_events.sql").read_text()
    names, expected = run_sql(data_dir(folder), sql)
    totals = deliveries.daily_totals(spark, scratch)
    assert totals.columns == names
    assert_same_rows(spark_rows(totals), expected)


def test_dates_without_new_rows_stay_untouched(spark, scratch):
    raw = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    late = F.col("event_time") < "2030-10-03"
    deliveries.add_delivery(raw.where(~late), scratch)
    before = files(scratch)
    deliveries.add_delivery(raw.where(~late).limit(500), scratch)
    deliveries.add_delivery(raw.where(F.lit(False)), scratch)
    assert files(scratch) == before
    deliveries.add_delivery(raw.where(late), scratch)
    after = files(scratch)
    assert before.items() <= after.items()
    assert {path.split("event_date=")[1][:10] for path in after.keys() - before.keys()} == {"2030-10-01", "2030-10-02"}


def test_a_delivery_given_again_completes_a_stopped_run(spark, scratch, monkeypatch):
    raw = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    monkeypatch.setattr(deliveries, "funnel_counts", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliveries.add_delivery(raw, scratch)
    monkeypatch.undo()
    deliveries.add_delivery(raw, scratch)
    assert deliveries.daily_totals(spark, scratch).agg(F.sum("events")).first()[0] == clean_events(raw).count()
