"""Relations that must hold between the analyses on the same cleaned events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, spark_rows
from storefunnel.operators import analyses
from storefunnel.plans import funnel_reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(spark, request):
    cleaned = funnel_reports.clean_events(spark, data_dir(request.param)).cache()
    yield cleaned
    cleaned.unpersist()


def test_viewed_cells_are_the_filled_cells_with_views(events):
    filled = analyses.price_conversion(events).where("views > 0").drop("margin_of_error")
    assert_same_rows(spark_rows(analyses.price_conversion_viewed(events)), spark_rows(filled))


def test_engagement_by_category_sums_to_brand_totals(events):
    by_category = analyses.brand_category_engagement(events).where(F.col("brand").isNotNull())
    summed = by_category.groupBy("brand").agg(F.sum("total_engagement").cast("bigint").alias("total"))
    totals = analyses.brand_engagement(events).where("total_engagement > 0").select("brand", F.col("total_engagement").alias("total"))
    assert_same_rows(spark_rows(summed), spark_rows(totals))


def test_summary_agrees_with_the_category_reports(events):
    summary = analyses.category_funnel_summary(events)
    conversion = analyses.category_conversion(events).where(F.col("category_code").isNotNull())
    assert_same_rows(
        spark_rows(summary.select("category_code", "purchases", "views", "purchase_per_view")),
        spark_rows(conversion),
    )
    assert_same_rows(
        spark_rows(summary.select("category_code", "purchase_share_pct")),
        spark_rows(analyses.category_purchase_share(events)),
    )
    top = analyses.top_abandoned_categories(events, k=10_000)
    assert_same_rows(
        spark_rows(summary.select("category_code", "views", "carts", "purchases", "cart_abandonment_pct")),
        spark_rows(top),
    )


def test_long_counts_sum_to_wide_counts(events):
    long = analyses.band_category_event_counts(events)
    summed = long.groupBy("price_range", "top_level_category").agg(F.sum("event_count").cast("bigint").alias("n"))
    wide = analyses.price_conversion(events).select("price_range", "top_level_category", (F.col("views") + F.col("carts")).alias("n"))
    assert_same_rows(spark_rows(summed), spark_rows(wide))


def test_grid_has_three_rows_per_category(events):
    from storefunnel.operators.funnel import category_event_grid

    per_category = category_event_grid(events).groupBy("top_level_category").count()
    assert {r["count"] for r in per_category.collect()} == {3}


def test_results_do_not_depend_on_partitioning(events):
    for fn, ordered in (
        (analyses.category_conversion, True),
        (analyses.top_brands, True),
        (analyses.price_conversion, False),
        (analyses.cart_abandonment, False),
    ):
        one, many = fn(events.repartition(1)), fn(events.repartition(17))
        assert_same_rows(spark_rows(one), spark_rows(many), ordered=ordered)
