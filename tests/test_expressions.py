from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.functions.expressions import (
    band_order,
    floor_zero,
    price_range,
    proportion_error,
    ratio,
    ratio_or_zero,
    top_level_category,
    utc_date,
)
from storefunnel.operators import analyses
from storefunnel.schema import CLEAN_SCHEMA, PRICE_LABELS, require_columns


def test_top_level_category(spark):
    df = spark.createDataFrame([("a.b.c",), ("kids",), (".a",), ("",), (None,)], "code string")
    assert [r[0] for r in df.select(top_level_category("code")).collect()] == ["a", "kids", "", "", None]


def test_price_bands_are_right_closed(spark):
    cases = {
        -1.0: "0-20", 0.0: "0-20", 20.0: "0-20", 20.01: "21-50", 50.0: "21-50", 50.01: "51-100",
        100.0: "51-100", 100.01: "101-200", 200.0: "101-200", 200.01: "201-500", 500.0: "201-500",
        500.01: "500+", None: None, float("nan"): None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "price double")
    got = [(r.price, r.band) for r in df.select("price", price_range("price").alias("band")).collect()]
    for price, band in got:
        key = price if price is None or not math.isnan(price) else float("nan")
        expected = cases[None] if price is None else (None if math.isnan(price) else cases[key])
        assert band == expected, price


def test_band_order(spark):
    df = spark.createDataFrame([(x,) for x in PRICE_LABELS], "label string")
    assert [r[0] for r in df.select(band_order("label")).collect()] == [1, 2, 3, 4, 5, 6]


def test_guarded_divisions(spark):
    df = spark.createDataFrame([(1, 0), (1, 2), (None, 2), (3, None)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 0.5, None, None]
    assert [r[0] for r in df.select(ratio_or_zero("a", "b")).collect()] == [0.0, 0.5, None, 0.0]


def test_percent_expressions(spark):
    from storefunnel.functions.expressions import abandonment_pct, share_pct

    df = spark.createDataFrame([(3, 1), (0, 0), (1, 3)], "c long, p long")
    assert [r[0] for r in df.select(abandonment_pct("c", "p")).collect()][:2] == [200.0 / 3, None]
    assert [r[0] for r in df.select(share_pct("p", "c")).collect()] == [100.0 / 3, None, 300.0]


def test_proportion_error(spark):
    df = spark.createDataFrame([(0.5, 4), (2.0, 1), (0.0, 0), (0.25, 4)], "p double, n long")
    got = [None if r[0] is None else round(r[0], 6) for r in df.select(proportion_error("p", "n")).collect()]
    assert got == [0.25, None, 0.0, 0.216506]


def test_floor_zero_turns_null_into_zero(spark):
    df = spark.createDataFrame([(-5.0,), (3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(floor_zero("x")).collect()] == [0.0, 3.0, 0.0]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2030-10-05 23:59:59",)], "t string").select(F.to_timestamp("t").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = df.select(F.to_timestamp(F.lit("2030-10-05 23:59:59")).alias("t"))
        assert str(shifted.select(utc_date("t")).first()[0]) == "2030-10-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(df.select(utc_date("t")).first()[0]) == "2030-10-05"


def test_missing_column_is_named(spark):
    no_code = spark.createDataFrame([], T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != "category_code"]))
    with pytest.raises(ValueError, match="category_code"):
        analyses.category_conversion(no_code)
    with pytest.raises(ValueError, match="category_code"):
        require_columns(no_code, ["event_type", "category_code"])
