"""Funnel reports over a folder of store tables.

Each function takes a session and the folder holding the store's tables
(``store_events.parquet`` and friends), cleans the raw events and runs one
analysis, returning its DataFrame without running it. The plans are what a
scheduler runs; the operators they call are in :mod:`storefunnel.operators`.

Cleaning here is the same ``clean_events`` every report uses, so reports
computed separately agree with each other. To publish many reports from one
cleaning, use :func:`storefunnel.plans.ingest.publish_funnel_reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefunnel.operators import analyses, reports
from storefunnel.operators.cleaning import clean_events as clean
from storefunnel.operators.sketch import frequent_items
from storefunnel.operators.funnel import category_event_grid as event_grid
from storefunnel.operators.funnel import only_events, pivot_counts
from storefunnel.operators.ranking import preview
from storefunnel.schema import PURCHASE, VIEW
from storefunnel.sources.events import read_events, table_path

STORE_EVENTS = "store_events"


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store events, read with the declared raw schema."""
    return read_events(spark, table_path(data_dir, STORE_EVENTS))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned store events: complete rows, identifiers dropped, repeats removed."""
    return clean(store_events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_conversion(clean_events(spark, data_dir))


def category_conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(category_conversion(spark, data_dir), 20)


def category_conversion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_series(
        analyses.category_rates(clean_events(spark, data_dir)), None, "category_code", "conversion_rate", "Conversion Rate"
    )


def category_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_purchase_share(clean_events(spark, data_dir))


def category_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_funnel_summary(clean_events(spark, data_dir))


def price_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_conversion(clean_events(spark, data_dir))


def price_conversion_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_conversion_viewed(clean_events(spark, data_dir))


def price_conversion_custom_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_conversion_custom_event(clean_events(spark, data_dir), "add_to_cart")


def price_band_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_views(price_conversion(spark, data_dir))


def price_conversion_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_conversion_bounds(price_conversion(spark, data_dir))


def price_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_trend(analyses.viewed_cells(clean_events(spark, data_dir)))


def price_band_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_trend_bootstrap(analyses.viewed_cells(clean_events(spark, data_dir)))


def price_conversion_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_conversion_maxima(analyses.viewed_cells(clean_events(spark, data_dir)))


def price_band_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_band_purchase_conversion(clean_events(spark, data_dir))


def brand_price_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_price_band_conversion(clean_events(spark, data_dir))


def band_category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.band_category_event_counts(clean_events(spark, data_dir))


def category_event_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_grid(clean_events(spark, data_dir))


def category_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide counts per category code, one zero-filled column per event type found."""
    return pivot_counts(clean_events(spark, data_dir), ["category_code"])


def top_abandoned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_abandoned_categories(clean_events(spark, data_dir), 20)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.cart_abandonment(clean_events(spark, data_dir))


def cart_abandonment_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cart_abandonment_percent(cart_abandonment(spark, data_dir))


def brand_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_cart_abandonment(clean_events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_brands(clean_events(spark, data_dir), 20)


def brand_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_category_engagement(clean_events(spark, data_dir))


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_brands_per_category(brand_category_engagement(spark, data_dir), 5)


def brand_engagement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_series(brand_category_engagement(spark, data_dir), "brand", "top_level_category", "total_engagement")


def brand_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_event_counts(clean_events(spark, data_dir))


def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.distinct_event_types(clean_events(spark, data_dir))


def daily_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_funnel_counts(clean_events(spark, data_dir))


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with at least about 1% of view and purchase rows, counted in bounded memory.

    Every brand with at least 1% of the rows is reported, none below 0.5%, and
    each estimate is within 0.1% of the rows of the true count.
    """
    engaged = only_events(clean_events(spark, data_dir), (VIEW, PURCHASE))
    found = frequent_items(engaged, "brand", epsilon=0.001, support=0.01)
    return found.select(found["item"].alias("brand"), found["estimate"].alias("total_engagement_est"))


def brand_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_conversion(clean_events(spark, data_dir))


def price_band_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.price_band_abandonment(clean_events(spark, data_dir))


def brand_engagement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_engagement_share(brand_category_engagement(spark, data_dir))
