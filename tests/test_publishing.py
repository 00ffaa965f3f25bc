"""Reports published together equal the reports computed one by one."""

from __future__ import annotations

from storefunnel.operators.cleaning import clean_events
from storefunnel.operators.funnel import summed_events
from storefunnel.plans.funnel_reports import store_events
from storefunnel.plans.ingest import PUBLISHED_REPORTS, publish_funnel_reports_to
from storefunnel.sources.events import table_path
from support import assert_same_rows, data_dir, spark_rows


def test_published_reports_equal_single_ones(spark, scratch):
    folder = data_dir("odd")
    manifest = publish_funnel_reports_to(spark, table_path(folder, "store_events"), scratch).collect()
    cleaned = clean_events(store_events(spark, folder)).cache()
    assert {r.report_name for r in manifest} == PUBLISHED_REPORTS.keys()
    for name, rows in manifest:
        expected, found = PUBLISHED_REPORTS[name](cleaned), spark.read.parquet(f"{scratch}/reports/{name}")
        assert found.dtypes == expected.dtypes
        assert_same_rows(spark_rows(found), spark_rows(expected))
        assert found.count() == rows
    cleaned.unpersist()


def test_sums_keep_every_event(spark):
    rows = [("a.b", "x", "view", price) for price in (0.0, 19.99, 499.0, 500.0, 9000.0, -1.0)] * 3 + [(None, "x", None, 5.0)]
    events = spark.createDataFrame(rows, "category_code string, brand string, event_type string, price double")
    for name in ("category_conversion", "price_conversion", "price_conversion_viewed", "category_purchase_share", "top_brands"):
        report = PUBLISHED_REPORTS[name]
        assert_same_rows(spark_rows(report(summed_events(events))), spark_rows(report(events)))
