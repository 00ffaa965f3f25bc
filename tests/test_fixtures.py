"""Small hand-built inputs whose answers are worked out by hand.

The 30-event funnel fixture has a cell without views, one with more carts than
views, a purchase without a cart, a category without a dot and one with no
funnel events, so the price-band variants give different answers on it.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from storefunnel.operators import analyses, reports
from storefunnel.operators.cleaning import clean_events, deduplicate, drop_identifiers, drop_incomplete
from storefunnel.operators.funnel import category_event_grid
from storefunnel.operators.quality import duplicate_event_report, raw_event_quality_report
from storefunnel.schema import CLEAN_SCHEMA, RAW_SCHEMA
from storefunnel.sources.events import read_events_csv

# Made-up raw events in CSV form, as exported by a store.
RAW_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-01-01 00:00:00 UTC,view,1,9000000000000000001,electronics.phone,acme,20.00,100,s1
2024-01-01 00:00:00 UTC,view,1,9000000000000000001,electronics.phone,acme,20.00,100,s1
2024-01-01 00:00:00 UTC,view,2,9000000000000000001,electronics.phone,acme,20.00,101,s2
2024-01-01 00:00:01 UTC,cart,1,9000000000000000001,electronics.phone,acme,20.00,100,s1
2024-01-01 00:00:02 UTC,view,3,9000000000000000002,,acme,5.00,102,s3
2024-01-01 00:00:03 UTC,view,4,9000000000000000003,apparel.shoes,,50.00,102,s3
2024-01-01 00:00:04 UTC,purchase,1,9000000000000000001,electronics.phone,acme,20.00,100,
2024-01-01 00:00:05 UTC,view,5,9000000000000000004,kids,NA,0.00,103,s4
2024-01-01 00:00:06 UTC,view,6,9000000000000000004,kids,zed,NaN,103,s4
"""


@pytest.fixture()
def raw_csv(scratch):
    path = os.path.join(scratch, "raw events (october).csv")
    with open(path, "w") as f:
        f.write(RAW_CSV)
    return path


def test_cleaning_keeps_three_rows_in_the_stated_order(spark, raw_csv):
    raw = read_events_csv(spark, raw_csv)
    cleaned = clean_events(raw)
    assert cleaned.columns == ["event_time", "event_type", "category_code", "brand", "price"]
    rows = sorted((r.event_time, r.event_type, r.brand) for r in cleaned.collect())
    assert rows == [
        (dt.datetime(2024, 1, 1, 0, 0, 0), "view", "acme"),
        (dt.datetime(2024, 1, 1, 0, 0, 1), "cart", "acme"),
        (dt.datetime(2024, 1, 1, 0, 0, 5), "view", "NA"),
    ]
    assert drop_incomplete(raw).count() == 5
    # Other orders of the same steps give other answers.
    assert deduplicate(drop_identifiers(raw)).dropna().count() == 4
    assert drop_identifiers(deduplicate(drop_incomplete(raw))).count() == 4


def test_inferred_csv_reads_the_same_rows(spark, raw_csv):
    raw = read_events_csv(spark, raw_csv, infer=True)
    assert dict(raw.dtypes)["event_time"] == "timestamp"
    assert clean_events(raw).count() == 3


def test_cleaning_is_idempotent_and_partitioning_free(spark):
    from support import data_dir
    from storefunnel.sources.events import read_events, table_path

    raw = read_events(spark, table_path(data_dir("odd"), "store_events"))
    once = clean_events(raw)
    assert once.exceptAll(clean_events(once)).count() == 0
    assert clean_events(once).count() == once.count()
    assert clean_events(raw.repartition(1)).exceptAll(clean_events(raw.repartition(13))).count() == 0


# category_code, brand, price, views, carts, purchases, other events
FUNNEL = [
    ("electronics.phone", "acme", 20.00, 4, 2, 1, 0),
    ("electronics.phone", "zed", 500.01, 4, 1, 0, 0),
    ("electronics.audio.headphone", "zed", 20.01, 5, 0, 1, 0),
    ("apparel.shoes", "acme", 50.00, 1, 2, 3, 0),
    ("kids", "bolt", 100.00, 0, 1, 1, 0),
    ("auto.tyre", "bolt", 200.00, 2, 0, 0, 0),
    ("sport.bike", "cove", 500.00, 0, 0, 0, 2),
]


@pytest.fixture(scope="module")
def funnel(spark):
    rows, second = [], 0
    for code, brand, price, v, c, p, other in FUNNEL:
        for label, n in (("view", v), ("cart", c), ("purchase", p), ("error", other)):
            for _ in range(n):
                rows.append((dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second), label, code, brand, price))
                second += 1
    assert len(rows) == 30
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def r6(x):
    return None if x is None else round(x, 6)


def by_key(df, key, value):
    return {r[key]: r6(r[value]) for r in df.collect()}


def test_category_rates(funnel):
    assert by_key(analyses.category_conversion(funnel), "category_code", "conversion_rate") == {
        "apparel.shoes": 3.0,
        "auto.tyre": 0.0,
        "electronics.audio.headphone": 0.2,
        "electronics.phone": 0.125,
        "kids": None,
        "sport.bike": None,
    }
    assert by_key(analyses.category_purchase_share(funnel), "category_code", "purchase_share_pct") == {
        "apparel.shoes": 50.0,
        "auto.tyre": 0.0,
        "electronics.audio.headphone": 16.666667,
        "electronics.phone": 8.333333,
        "kids": 50.0,
        "sport.bike": 0.0,
    }
    assert by_key(analyses.top_abandoned_categories(funnel), "category_code", "cart_abandonment_pct") == {
        "apparel.shoes": -50.0,
        "auto.tyre": None,
        "electronics.audio.headphone": None,
        "electronics.phone": 66.666667,
        "kids": 0.0,
        "sport.bike": None,
    }


def test_category_conversion_order_puts_nulls_last(funnel):
    codes = [r.category_code for r in analyses.category_conversion(funnel).collect()]
    assert codes == ["apparel.shoes", "electronics.audio.headphone", "electronics.phone", "auto.tyre", "kids", "sport.bike"]


def test_price_band_variants_differ_as_intended(funnel):
    filled = {(r.price_range, r.top_level_category): r for r in analyses.price_conversion(funnel).collect()}
    assert {k: (v.views, v.carts, r6(v.conversion_rate), r6(v.margin_of_error)) for k, v in filled.items()} == {
        ("0-20", "electronics"): (4, 2, 0.5, 0.25),
        ("21-50", "apparel"): (1, 2, 2.0, None),
        ("21-50", "electronics"): (5, 0, 0.0, 0.0),
        ("51-100", "kids"): (0, 1, 0.0, 0.0),
        ("101-200", "auto"): (2, 0, 0.0, 0.0),
        ("500+", "electronics"): (4, 1, 0.25, 0.216506),
    }
    unfilled = {(r.price_range, r.top_level_category): (r.views, r6(r.conversion_rate)) for r in analyses.price_conversion_unfilled(funnel).collect()}
    assert unfilled == {
        ("0-20", "electronics"): (4, 0.5),
        ("21-50", "apparel"): (1, 2.0),
        ("21-50", "electronics"): (5, None),
        ("51-100", "kids"): (None, 0.0),
        ("101-200", "auto"): (2, None),
        ("500+", "electronics"): (4, 0.25),
    }
    viewed = [(r.price_range, r.top_level_category, r6(r.conversion_rate)) for r in analyses.price_conversion_viewed(funnel).collect()]
    assert viewed == [
        ("0-20", "electronics", 0.5),
        ("21-50", "apparel", 2.0),
        ("21-50", "electronics", 0.0),
        ("101-200", "auto", 0.0),
        ("500+", "electronics", 0.25),
    ]
    custom = analyses.price_conversion_custom_event(funnel, "add_to_cart").collect()
    assert len(custom) == 5 and all(r.carts == 0 and r.conversion_rate == 0.0 for r in custom)


def test_trend_weighs_categories_equally(funnel):
    trend = {r.price_range: (r6(r.mean_rate), r6(r.mean_rate_error)) for r in reports.price_band_trend(analyses.price_conversion_viewed(funnel)).collect()}
    assert trend == {"0-20": (0.5, None), "21-50": (1.0, 1.0), "101-200": (0.0, None), "500+": (0.25, None)}


def test_abandonment_and_engagement(funnel):
    assert by_key(analyses.cart_abandonment(funnel), "top_level_category", "cart_abandonment_rate") == {
        "apparel": -0.5,
        "auto": 0.0,
        "electronics": 0.333333,
        "kids": 0.0,
    }
    assert by_key(reports.cart_abandonment_percent(analyses.cart_abandonment(funnel)), "top_level_category", "cart_abandonment_pct") == {
        "apparel": 0.0,
        "auto": 0.0,
        "electronics": 33.333333,
        "kids": 0.0,
    }
    assert [(r.brand, r.total_engagement) for r in analyses.top_brands(funnel).collect()] == [
        ("zed", 10),
        ("acme", 9),
        ("bolt", 3),
        ("cove", 0),
    ]
    assert {(r.brand, r.top_level_category): r.total_engagement for r in analyses.brand_category_engagement(funnel).collect()} == {
        ("acme", "apparel"): 4,
        ("acme", "electronics"): 5,
        ("bolt", "auto"): 2,
        ("bolt", "kids"): 1,
        ("zed", "electronics"): 10,
    }


def test_grid_and_bounds(funnel):
    grid = category_event_grid(funnel).collect()
    assert len(grid) == 15 and sum(r.event_count for r in grid) == 28
    assert [r.event_count for r in grid if r.top_level_category == "sport"] == [0, 0, 0]
    bounds = {(r.price_range, r.top_level_category): (r6(r.conversion_pct), r6(r.lower_pct), r6(r.upper_pct)) for r in reports.price_conversion_bounds(analyses.price_conversion(funnel)).collect()}
    assert bounds[("0-20", "electronics")] == (50.0, 25.0, 75.0)
    assert bounds[("21-50", "apparel")] == (200.0, None, None)


def test_empty_input_gives_no_rows_and_full_schema(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    for fn, columns in [
        (analyses.category_conversion, ["category_code", "purchases", "views", "conversion_rate"]),
        (analyses.price_conversion, ["price_range", "top_level_category", "views", "carts", "conversion_rate", "margin_of_error"]),
        (analyses.top_abandoned_categories, ["category_code", "views", "carts", "purchases", "cart_abandonment_pct"]),
        (analyses.top_brands, ["brand", "views", "carts", "purchases", "total_engagement"]),
        (analyses.brand_category_engagement, ["brand", "top_level_category", "views", "purchases", "total_engagement"]),
    ]:
        out = fn(empty)
        assert out.columns == columns
        assert out.count() == 0
    maxima = reports.price_conversion_maxima(analyses.price_conversion_viewed(empty)).collect()
    assert maxima == [Row(max_views=None, max_conversion_rate=None)]


def cells(df, keys, value):
    return {tuple(r[k] for k in keys): r6(r[value]) for r in df.collect()}


def test_brand_and_band_reports(funnel):
    band = ["price_range", "top_level_category"]
    assert by_key(analyses.brand_cart_abandonment(funnel), "brand", "cart_abandonment_rate") == {"acme": 0.0, "zed": 0.0, "bolt": 0.0}
    assert by_key(analyses.brand_conversion(funnel), "brand", "conversion_rate") == {"acme": 0.8, "bolt": 0.5, "zed": 0.111111}
    assert cells(analyses.price_band_purchase_conversion(funnel), band, "conversion_rate") == {
        ("0-20", "electronics"): 0.25,
        ("21-50", "apparel"): 3.0,
        ("21-50", "electronics"): 0.2,
        ("51-100", "kids"): None,
        ("101-200", "auto"): 0.0,
        ("500+", "electronics"): 0.0,
    }
    assert cells(analyses.brand_price_band_conversion(funnel), ["brand", "price_range"], "conversion_rate") == {
        ("acme", "0-20"): 0.5,
        ("acme", "21-50"): 2.0,
        ("bolt", "101-200"): 0.0,
        ("zed", "21-50"): 0.0,
        ("zed", "500+"): 0.25,
    }
    assert cells(analyses.price_band_abandonment(funnel), band, "cart_abandonment_rate") == {
        ("0-20", "electronics"): 0.5,
        ("21-50", "apparel"): -0.5,
        ("21-50", "electronics"): None,
        ("51-100", "kids"): 0.0,
        ("500+", "electronics"): 1.0,
    }
    shares = analyses.brand_engagement_share(analyses.brand_category_engagement(funnel))
    assert cells(shares, ["top_level_category", "brand"], "engagement_share_pct") == {
        ("electronics", "acme"): 33.333333,
        ("electronics", "zed"): 66.666667,
        ("apparel", "acme"): 100.0,
        ("kids", "bolt"): 100.0,
        ("auto", "bolt"): 100.0,
    }


def test_daily_counts_and_reconciliation(funnel):
    day = analyses.daily_funnel_counts(funnel).collect()
    assert [tuple(r) for r in day] == [(dt.date(2024, 1, 1), 16, 6, 6, 0.375, 0.375)]
    own = analyses.category_conversion(funnel)
    other = analyses.category_conversion(funnel.where("category_code in ('kids', 'apparel.shoes')").union(funnel.where("brand = 'acme' and event_type = 'view'")))
    found = cells(analyses.conversion_reconciliation(own, other), ["category_code"], "rate_difference")
    assert found[("apparel.shoes",)] == 1.5 and found[("electronics.phone",)] == 0.125
    assert found[("kids",)] is None and found[("auto.tyre",)] is None and len(found) == 6


def test_quality_reports(spark):
    # Made-up raw rows: one repeated, one differing only in its user, one with a NaN price, one without a brand.
    time, nan = dt.datetime(2024, 1, 1), float("nan")
    rows = [(time, "view", 1, 1, "a", "b", 1.0, user, "s") for user in (1, 1, 2)]
    rows += [(time, "view", 1, 1, "a", "b", nan, 1, "s"), (time, "view", 1, 1, "a", None, 1.0, 1, "s")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    assert duplicate_event_report(raw).first().asDict() == {
        "total_rows": 5,
        "distinct_rows": 4,
        "complete_rows": 3,
        "complete_distinct_rows": 2,
        "cleaned_rows": 1,
        "merged_rows": 1,
    }
    profile = {r.column_name: tuple(r)[1:] for r in raw_event_quality_report(raw).collect()}
    assert profile["price"] == (0, 1, 2, 5) and profile["brand"] == (1, 0, 1, 5) and profile["user_id"] == (0, 0, 2, 5)
