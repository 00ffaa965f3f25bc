"""The funnel analyses over cleaned events.

Each analysis takes a DataFrame of cleaned events (``event_time, event_type,
category_code, brand, price``; only the columns it uses are required) and
returns a DataFrame. All of them are "keys, one funnel aggregate, arithmetic,
optional ranking", so each reads the events once and shuffles once, plus a
final sort where the order is part of the answer.

The questions differ in small ways that matter, so each is its own function:

* conversion is purchases per view per full category code, but carts per view
  per price band and top-level category;
* the price-band variants differ in how they treat cells without views or
  without carts (zero-filled, left NULL, or dropped);
* engagement counts views plus purchases; carts never count;
* abandonment ``(carts - purchases) / carts`` is signed and can be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.functions.expressions import (
    abandonment,
    abandonment_or_zero,
    abandonment_pct,
    engagement,
    price_range,
    proportion_error,
    ratio,
    ratio_or_zero,
    share_pct,
    top_level_category,
    utc_date,
)
from storefunnel.operators.funnel import event_counts, funnel_counts, only_events
from storefunnel.operators.ranking import sort_by_labels, sort_by_metric, top_k, top_k_per_group
from storefunnel.schema import CART, PURCHASE, VIEW, require_columns

BAND_KEYS = ("price_range", "top_level_category")


def with_band_keys(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "price_range": price_range("price"),
            "top_level_category": top_level_category("category_code"),
        }
    )


# Category conversion -----------------------------------------------------


def category_rates(events: DataFrame) -> DataFrame:
    """Purchases per view for each full category code, in no particular order.

    Events of any type make a category present. The rate is NULL without
    views and can exceed 1.
    """
    require_columns(events, ["category_code", "event_type"])
    counts = funnel_counts(events, ["category_code"], [PURCHASE, VIEW])
    return counts.select("category_code", "purchases", "views", ratio("purchases", "views").alias("conversion_rate"))


def category_conversion(events: DataFrame) -> DataFrame:
    """:func:`category_rates`, highest first; missing rates last, ties by the smaller code."""
    return sort_by_metric(category_rates(events), "conversion_rate", ["category_code"])


def category_purchase_share(events: DataFrame) -> DataFrame:
    """Percentage of each category code's events (of every type) that are purchases, highest first."""
    require_columns(events, ["category_code", "event_type"])
    counts = funnel_counts(
        events.where(F.col("category_code").isNotNull()), ["category_code"], [PURCHASE], total="events"
    )
    result = counts.select(
        "category_code",
        share_pct("purchases", "events").alias("purchase_share_pct"),
    )
    return sort_by_metric(result, "purchase_share_pct", ["category_code"])


def category_funnel_summary(events: DataFrame) -> DataFrame:
    """One row per category code with every count and the three category rates."""
    require_columns(events, ["category_code", "event_type"])
    counts = funnel_counts(events.where(F.col("category_code").isNotNull()), ["category_code"], total="events")
    return counts.select(
        "category_code",
        "events",
        "views",
        "carts",
        "purchases",
        ratio("purchases", "views").alias("purchase_per_view"),
        share_pct("purchases", "events").alias("purchase_share_pct"),
        abandonment_pct("carts", "purchases").alias("cart_abandonment_pct"),
    )


def conversion_reconciliation(local: DataFrame, cloud: DataFrame) -> DataFrame:
    """Side-by-side category conversion from two cleanings of the store's events.

    Both inputs are :func:`category_conversion` results. Codes match exactly;
    a side without the code has NULLs, and so does the difference.
    """
    left = local.select(
        F.col("category_code").alias("code_l"),
        F.col("views").alias("local_views"),
        F.col("purchases").alias("local_purchases"),
        F.col("conversion_rate").alias("local_rate"),
    )
    right = cloud.select(
        F.col("category_code").alias("code_r"),
        F.col("views").alias("cloud_views"),
        F.col("purchases").alias("cloud_purchases"),
        F.col("conversion_rate").alias("cloud_rate"),
    )
    joined = left.join(right, left["code_l"].eqNullSafe(right["code_r"]), "full_outer")
    return joined.select(
        F.coalesce("code_l", "code_r").alias("category_code"),
        "local_views",
        "local_purchases",
        "local_rate",
        "cloud_views",
        "cloud_purchases",
        "cloud_rate",
        (F.col("local_rate") - F.col("cloud_rate")).alias("rate_difference"),
    )


# Price-band conversion -----------------------------------------------------


def _band_funnel(events: DataFrame, labels: tuple[str, ...], names: tuple[str, ...] | None = None) -> DataFrame:
    require_columns(events, ["category_code", "event_type", "price"])
    keyed = with_band_keys(only_events(events, labels))
    return funnel_counts(keyed, BAND_KEYS, labels, names)


def price_conversion(events: DataFrame) -> DataFrame:
    """View-to-cart conversion per price band and top-level category, zero-filled.

    Cells with a view or a cart are present. Without views the rate and its
    error are 0; when carts outnumber views the error is NULL.
    """
    counts = _band_funnel(events, (VIEW, CART))
    rate = ratio_or_zero("carts", "views")
    return counts.select(
        *BAND_KEYS,
        "views",
        "carts",
        rate.alias("conversion_rate"),
        proportion_error(rate, "views").alias("margin_of_error"),
    )


def price_conversion_unfilled(events: DataFrame) -> DataFrame:
    """Price-band conversion without the zero fill, as exported for charting.

    ``views`` is NULL when a cell has none (and its rate is then 0); the rate is
    NULL when a viewed cell has no carts.
    """
    counts = _band_funnel(events, (VIEW, CART))
    views, carts = F.col("views"), F.col("carts")
    rate = (
        F.when(views == 0, F.lit(0.0))
        .when(carts == 0, F.lit(None).cast("double"))
        .otherwise(carts.cast("double") / views.cast("double"))
    )
    return counts.select(*BAND_KEYS, F.nullif(views, F.lit(0)).alias("views"), rate.alias("conversion_rate"))


def viewed_cells(events: DataFrame, cart_label: str = CART) -> DataFrame:
    """View-to-cart conversion of the price-band cells with views, in no particular order.

    Reports that aggregate the cells further start from this rather than from
    the ordered :func:`price_conversion_viewed`, so no sort is paid for.
    """
    require_columns(events, ["category_code", "event_type", "price"])
    known = events.where(F.col("category_code").isNotNull())
    counts = _band_funnel(known, (VIEW, cart_label), ("views", "carts"))
    return counts.where(F.col("views") > 0).select(
        *BAND_KEYS, "views", "carts", ratio("carts", "views").alias("conversion_rate")
    )


def price_conversion_viewed(events: DataFrame) -> DataFrame:
    """View-to-cart conversion for viewed cells only, in price order then category."""
    return sort_by_labels(viewed_cells(events, CART), "price_range", then=["top_level_category"])


def price_conversion_custom_event(events: DataFrame, cart_label: str = "add_to_cart") -> DataFrame:
    """As :func:`price_conversion_viewed`, with another label as the cart step; unordered."""
    return viewed_cells(events, cart_label)


def price_band_purchase_conversion(events: DataFrame) -> DataFrame:
    """Purchases per view per price band and top-level category; NULL without views."""
    known = events.where(F.col("category_code").isNotNull())
    counts = _band_funnel(known, (VIEW, PURCHASE))
    return counts.select(*BAND_KEYS, "views", "purchases", ratio("purchases", "views").alias("conversion_rate"))


def brand_price_band_conversion(events: DataFrame) -> DataFrame:
    """View-to-cart conversion per brand and price band, for cells with views."""
    require_columns(events, ["brand", "event_type", "price"])
    keyed = only_events(events.where(F.col("brand").isNotNull()), (VIEW, CART)).withColumn(
        "price_range", price_range("price")
    )
    counts = funnel_counts(keyed, ["brand", "price_range"], (VIEW, CART))
    return counts.where(F.col("views") > 0).select(
        "brand", "price_range", "views", "carts", ratio("carts", "views").alias("conversion_rate")
    )


def band_category_event_counts(events: DataFrame) -> DataFrame:
    """Long counts of view and cart rows per price band, top-level category and event type."""
    require_columns(events, ["category_code", "event_type", "price"])
    keyed = with_band_keys(only_events(events, (VIEW, CART)))
    return event_counts(keyed, [*BAND_KEYS, "event_type"])


# Abandonment ---------------------------------------------------------------


def top_abandoned_categories(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` category codes with the highest abandonment percentage, not clamped.

    NULL (no carts) ranks last; ties go to the smaller code.
    """
    require_columns(events, ["category_code", "event_type"])
    known = events.where(F.col("category_code").isNotNull() & F.col("event_type").isNotNull())
    counts = funnel_counts(known, ["category_code"])
    result = counts.select(
        "category_code",
        "views",
        "carts",
        "purchases",
        abandonment_pct("carts", "purchases").alias("cart_abandonment_pct"),
    )
    return top_k(result, "cart_abandonment_pct", ["category_code"], k)


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Signed abandonment per top-level category with any funnel event; 0 without carts."""
    require_columns(events, ["category_code", "event_type"])
    known = only_events(events.where(F.col("category_code").isNotNull()), (VIEW, CART, PURCHASE))
    counts = funnel_counts(known.withColumn("top_level_category", top_level_category("category_code")), ["top_level_category"])
    return counts.select(
        "top_level_category",
        "views",
        "carts",
        "purchases",
        abandonment_or_zero("carts", "purchases").alias("cart_abandonment_rate"),
    )


def brand_cart_abandonment(events: DataFrame) -> DataFrame:
    """Signed abandonment per brand, for brands with at least one cart."""
    require_columns(events, ["brand", "event_type"])
    known = only_events(events.where(F.col("brand").isNotNull()), (CART, PURCHASE))
    counts = funnel_counts(known, ["brand"], (CART, PURCHASE))
    return counts.where(F.col("carts") > 0).select(
        "brand", "carts", "purchases", abandonment("carts", "purchases").alias("cart_abandonment_rate")
    )


# Engagement ----------------------------------------------------------------


def brand_engagement(events: DataFrame) -> DataFrame:
    """Views, carts, purchases and engagement for every non-NULL brand, unranked."""
    require_columns(events, ["brand", "event_type"])
    counts = funnel_counts(events.where(F.col("brand").isNotNull()), ["brand"])
    return counts.select(
        "brand", "views", "carts", "purchases", engagement("views", "purchases").alias("total_engagement")
    )


def top_brands(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` brands with the most views plus purchases over all their events.

    There is no event filter, so a brand with only carts is present with 0.
    """
    return top_k(brand_engagement(events), "total_engagement", ["brand"], k)


def brand_category_engagement(events: DataFrame) -> DataFrame:
    """Views plus purchases per brand and top-level category, over those two event types only."""
    require_columns(events, ["brand", "category_code", "event_type"])
    keyed = only_events(events, (VIEW, PURCHASE)).withColumn("top_level_category", top_level_category("category_code"))
    counts = funnel_counts(keyed, ["brand", "top_level_category"], (VIEW, PURCHASE))
    return counts.select(
        "brand",
        "top_level_category",
        "views",
        "purchases",
        engagement("views", "purchases").alias("total_engagement"),
    )


def top_brands_per_category(engagement_by_category: DataFrame, k: int = 5) -> DataFrame:
    """Per top-level category, the ``k`` brands with the most engagement there, ranked 1..k."""
    known = engagement_by_category.where(F.col("brand").isNotNull() & F.col("top_level_category").isNotNull())
    ranked = top_k_per_group(known, ["top_level_category"], "total_engagement", ["brand"], k, "brand_rank")
    return ranked.select("top_level_category", "brand_rank", "brand", "total_engagement")


def brand_event_counts(events: DataFrame) -> DataFrame:
    """Long counts per brand and event type (every type), brands that are NULL left out."""
    require_columns(events, ["brand", "event_type"])
    return event_counts(events.where(F.col("brand").isNotNull()), ["brand", "event_type"])


# Other views of the funnel -------------------------------------------------


def distinct_event_types(events: DataFrame) -> DataFrame:
    """Every event type present, compared exactly, with its row count."""
    require_columns(events, ["event_type"])
    return event_counts(events, ["event_type"])


def daily_funnel_counts(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per UTC day of event time, with two rates per view."""
    require_columns(events, ["event_time", "event_type"])
    counts = funnel_counts(events.select(utc_date("event_time").alias("event_date"), "event_type"), ["event_date"])
    return counts.select(
        "event_date",
        "views",
        "carts",
        "purchases",
        ratio("carts", "views").alias("cart_per_view"),
        ratio("purchases", "views").alias("purchase_per_view"),
    )


# Further cuts of the same questions ------------------------------------------


def brand_conversion(events: DataFrame) -> DataFrame:
    """Purchases per view for each non-NULL brand, highest first (NULL without views, last)."""
    require_columns(events, ["brand", "event_type"])
    counts = funnel_counts(only_events(events.where(F.col("brand").isNotNull()), (PURCHASE, VIEW)), ["brand"], (PURCHASE, VIEW))
    result = counts.select("brand", "purchases", "views", ratio("purchases", "views").alias("conversion_rate"))
    return sort_by_metric(result, "conversion_rate", ["brand"])


def price_band_abandonment(events: DataFrame) -> DataFrame:
    """Signed cart abandonment per price band and top-level category; NULL without carts."""
    known = events.where(F.col("category_code").isNotNull())
    counts = _band_funnel(known, (CART, PURCHASE))
    return counts.select(*BAND_KEYS, "carts", "purchases", abandonment("carts", "purchases").alias("cart_abandonment_rate"))


def brand_engagement_share(engagement_by_category: DataFrame) -> DataFrame:
    """Each brand's share of its top-level category's views plus purchases, in percent.

    Category totals are one row per category and are joined back to the
    brand rows; adaptive execution broadcasts them when they are measured small.
    """
    known = engagement_by_category.where(F.col("brand").isNotNull() & F.col("top_level_category").isNotNull())
    totals = known.groupBy("top_level_category").agg(F.sum("total_engagement").alias("category_engagement"))
    joined = known.join(totals, "top_level_category")
    return joined.select(
        "top_level_category",
        "brand",
        "total_engagement",
        F.col("category_engagement").cast("bigint").alias("category_engagement"),
        share_pct("total_engagement", "category_engagement").alias("engagement_share_pct"),
    )
