"""Physical plan shape, the frequent-items sketch and the bootstrap interval."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from storefunnel.operators import analyses, reports
from storefunnel.operators.sketch import frequent_items, sketch_error
from storefunnel.plans import funnel_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "category_conversion",
        "category_purchase_share",
        "price_conversion",
        "price_conversion_viewed",
        "top_abandoned_categories",
        "cart_abandonment",
        "top_brands",
        "brand_category_engagement",
        "top_brands_per_category",
        "category_event_grid",
        "daily_funnel_counts",
        "approx_top_brands",
    ],
)
def test_analyses_stay_in_the_jvm_and_scan_once(spark, name):
    df = getattr(funnel_reports, name)(spark, data_dir("sf0.001"))
    optimized = optimized_text(df)
    assert not any(node in optimized for node in PYTHON_NODES)
    assert optimized.count("Relation [") == 1


def test_filters_reach_the_scan(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = funnel_reports.price_conversion_viewed(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    start = plan.index("PushedFilters: [")
    pushed = plan[start : plan.index(", ReadSchema", start)]
    for name in ("event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"):
        assert f"IsNotNull({name})" in pushed
    assert "In(event_type, [cart,view])" in pushed


def test_top_k_avoids_a_full_sort(spark):
    df = funnel_reports.top_brands(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in optimized_text(df) or "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = funnel_reports.top_brands_per_category(spark, data_dir("sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("WindowGroupLimit") >= 1


def test_cleaning_shuffles_once_then_counts(spark):
    df = funnel_reports.category_conversion(spark, data_dir("sf0.001"))
    physical = df._jdf.queryExecution().executedPlan().toString()
    # Dedup exchange, count exchange, and the range exchange of the final sort.
    assert physical.count("Exchange") <= 3


def test_counts_and_dedup_combine_inside_each_task(spark):
    """A key holding a third of the rows reaches the shuffle as one partial row per task."""
    df = funnel_reports.category_conversion(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    for i in exchanges:
        below = lines[i + 1]
        assert "HashAggregate" in below, below
    assert "partial_count" in plan


# Sketch ----------------------------------------------------------------------


def test_sketch_matches_brute_force_on_store_brands(spark):
    engaged = funnel_reports.clean_events(spark, data_dir("odd")).where(F.col("event_type").isin("view", "purchase"))
    found = {r.item: (r.estimate, r.rows) for r in frequent_items(engaged, "brand").collect()}
    exact = {r.brand: r.n for r in engaged.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    for brand, count in exact.items():
        if count >= 0.01 * n:
            assert brand in found
        if count < 0.005 * n:
            assert brand not in found
    for brand, (estimate, rows) in found.items():
        assert rows == n
        assert abs(estimate - exact[brand]) <= 0.001 * n


def test_sketch_bound_holds_with_many_distinct_items(spark):
    # Made-up items: three hot ones and a long tail of singletons, far more than the sketch tracks.
    items = spark.range(0, 300_000).select(
        F.when(F.col("id") % 10 == 0, F.lit("hot-a"))
        .when(F.col("id") % 25 == 1, F.lit("hot-b"))
        .when(F.col("id") % 97 == 2, F.lit("warm"))
        .otherwise(F.concat(F.lit("tail-"), F.col("id").cast("string")))
        .alias("item")
    )
    epsilon = sketch_error(1024)
    found = {r.item: r.estimate for r in frequent_items(items, "item", support=0.01, epsilon=epsilon, max_items_tracked=1024).collect()}
    exact = {r.item: r.n for r in items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n >= 100").collect()}
    assert set(found) == {"hot-a", "hot-b", "warm"}
    for item, est in found.items():
        assert abs(est - exact[item]) <= epsilon * 300_000


def test_sketch_rejects_a_bound_it_cannot_keep(spark):
    with pytest.raises(ValueError):
        frequent_items(spark.range(3).select(F.col("id").cast("string").alias("x")), "x", epsilon=0.0001, max_items_tracked=1000)


# Bootstrap -------------------------------------------------------------------


def test_bootstrap_interval_is_deterministic_and_brackets_the_mean(spark):
    cells = analyses.price_conversion_viewed(funnel_reports.clean_events(spark, data_dir("sf0.001")))
    first = reports.price_band_trend_bootstrap(cells, resamples=200).collect()
    second = reports.price_band_trend_bootstrap(cells.repartition(5), resamples=200).collect()
    # Means may differ in the last bit with summation order; the draws may not.
    assert [(r.price_range, r.ci_lower, r.ci_upper, round(r.mean_rate, 12)) for r in first] == [
        (r.price_range, r.ci_lower, r.ci_upper, round(r.mean_rate, 12)) for r in second
    ]
    trend = {r.price_range: r for r in reports.price_band_trend(cells).collect()}
    for row in first:
        assert row.categories == trend[row.price_range].categories
        assert row.ci_lower <= row.mean_rate + 1e-12 and row.mean_rate <= row.ci_upper + 1e-12
        if row.categories == 1:
            assert row.ci_lower == row.ci_upper == row.mean_rate


def test_bootstrap_of_a_single_rate(spark):
    rates = [("0-20", "a", 0.25), ("21-50", "a", 0.1), ("21-50", "b", 0.3)]
    cells = spark.createDataFrame(rates, "price_range string, top_level_category string, conversion_rate double")
    rows = {r.price_range: r for r in reports.price_band_trend_bootstrap(cells, resamples=500).collect()}
    assert rows["0-20"].ci_lower == rows["0-20"].ci_upper == 0.25
    assert 0.1 <= rows["21-50"].ci_lower < rows["21-50"].ci_upper <= 0.3
