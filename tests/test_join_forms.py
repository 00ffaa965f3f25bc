"""The join and pivot forms of the funnel counts give the same answers as the one-pass forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, spark_rows
from storefunnel.functions.expressions import price_range, top_level_category
from storefunnel.operators import analyses
from storefunnel.operators.funnel import (
    attach_counts,
    category_event_grid,
    column_or_zero,
    densify,
    drop_inactive,
    event_counts,
    event_share,
    key_grid,
    only_events,
    pivot_counts,
)
from storefunnel.plans import funnel_reports
from storefunnel.sources.events import value_table


@pytest.fixture(scope="module")
def events(spark):
    cleaned = funnel_reports.clean_events(spark, data_dir("odd")).cache()
    yield cleaned
    cleaned.unpersist()


def test_grid_by_join_equals_grid_by_unpivot(spark, events):
    keyed = events.where(F.col("category_code").isNotNull()).withColumn(
        "top_level_category", top_level_category("category_code")
    )
    grid = key_grid(keyed, "top_level_category", ["view", "cart", "purchase"])
    counts = event_counts(only_events(keyed, ["view", "cart", "purchase"]), ["top_level_category", "event_type"])
    joined = densify(grid, counts, ["top_level_category", "event_type"])
    assert_same_rows(spark_rows(joined), spark_rows(category_event_grid(events)))
    labels = value_table(spark, "event_type", ["view", "cart", "purchase"])
    assert sorted(r.event_type for r in labels.collect()) == ["cart", "purchase", "view"]


def test_two_aggregates_joined_equal_one_pass(events):
    keyed = events.where(F.col("category_code").isNotNull()).withColumns(
        {"price_range": price_range("price"), "top_level_category": top_level_category("category_code")}
    )
    keys = ["price_range", "top_level_category"]
    views = event_counts(only_events(keyed, ["view"]), keys, "views")
    carts = event_counts(only_events(keyed, ["cart"]), keys, "carts")
    joined = attach_counts(views, carts, keys, ["carts"]).select(
        *keys, "views", "carts", (F.col("carts") / F.col("views")).alias("conversion_rate")
    )
    assert_same_rows(spark_rows(joined), spark_rows(analyses.price_conversion_viewed(events)))


def test_pivot_forms_equal_count_if(events):
    wide = pivot_counts(events, ["category_code"], ["view", "cart", "purchase"])
    found = pivot_counts(events, ["category_code"])
    assert set(found.columns) - {"category_code"} == {r.event_type for r in events.select("event_type").distinct().collect()}
    summary = analyses.category_funnel_summary(events)
    assert_same_rows(
        spark_rows(wide.select("category_code", "view", "cart", "purchase")),
        spark_rows(summary.select("category_code", "views", "carts", "purchases")),
    )
    assert_same_rows(
        spark_rows(found.select("category_code", column_or_zero(found, "view"), column_or_zero(found, "no_such_label"))),
        spark_rows(summary.select("category_code", "views", F.lit(0).cast("bigint"))),
    )


def test_drop_inactive_keeps_groups_with_any_count(spark):
    df = spark.createDataFrame([("a", 0, 0, 0), ("b", 0, 1, 0), ("c", 2, 0, 0)], "k string, v long, c long, p long")
    assert [r.k for r in drop_inactive(df, ["v", "c", "p"]).orderBy("k").collect()] == ["b", "c"]


def test_event_share_equals_purchase_share(events):
    share = event_share(events.where(F.col("category_code").isNotNull()), ["category_code"], "purchase", "purchase_share_pct")
    assert_same_rows(spark_rows(share), spark_rows(analyses.category_purchase_share(events)))
