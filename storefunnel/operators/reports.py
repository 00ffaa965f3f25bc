"""Chart-ready report tables derived from the analyses.

Charts of the funnel need small tidy tables: bands in price order, rates in
percent with error bounds, a trend line per band, and (series, category,
value) rows. These are DataFrame operators over analysis results, so the data
work stays in Spark and only the final, small table reaches a plotting tool.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.functions.expressions import band_order, bounds, floor_zero, percent
from storefunnel.operators.ranking import sort_by_labels


def price_band_views(price_conversion: DataFrame) -> DataFrame:
    """Views per band and top-level category with the band's ordinal, in price order."""
    result = price_conversion.select(
        band_order("price_range").alias("band_order"), "price_range", "top_level_category", "views"
    )
    return result.orderBy("band_order", F.col("top_level_category").asc_nulls_last())


def price_conversion_bounds(price_conversion: DataFrame) -> DataFrame:
    """Conversion in percent with lower and upper bounds one standard error away.

    Every category is kept; bounds are not clipped and are NULL without an error.
    """
    lower, upper = bounds("conversion_rate", "margin_of_error")
    return price_conversion.select(
        "price_range",
        "top_level_category",
        percent("conversion_rate").alias("conversion_pct"),
        percent(lower).alias("lower_pct"),
        percent(upper).alias("upper_pct"),
    )


def price_band_trend(cells: DataFrame) -> DataFrame:
    """Per band, the plain mean of its cells' rates and the standard error of that mean.

    Each category weighs the same whatever its views; counts are never pooled.
    The error is the sample standard deviation over ``sqrt(n)``, NULL when
    fewer than two rates exist. Bands without a rate have no row.
    """
    rated = cells.where(F.col("conversion_rate").isNotNull())
    n = F.count("conversion_rate")
    trend = rated.groupBy("price_range").agg(
        n.alias("categories"),
        F.avg("conversion_rate").alias("mean_rate"),
        F.when(n >= 2, F.stddev_samp("conversion_rate") / F.sqrt(n.cast("double"))).alias("mean_rate_error"),
    )
    result = trend.select(
        band_order("price_range").alias("band_order"), "price_range", "categories", "mean_rate", "mean_rate_error"
    )
    return result.orderBy("band_order")


# Chances that a Poisson variable with mean 1 is at most 0, 1, 2, ...
POISSON_EDGES = tuple(sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12))


def price_band_trend_bootstrap(
    cells: DataFrame, resamples: int = 1000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Per band, the mean rate with a percentile bootstrap confidence interval.

    In each of ``resamples`` resamples every rate gets a weight, 0, 1, 2 and so
    on with the chances of a Poisson distribution with mean 1, as if it had been
    drawn that often. The interval spans the central ``confidence`` share of
    the weighted means. The weights follow from a hash of (seed, band,
    category, resample), and the means are rounded to twelve places, so the
    order in which rates are added does not show in the interval. The means are plain sums, which Spark adds up in each task
    before the shuffle; no task needs all rates of a band.
    """
    rated = cells.where(F.col("conversion_rate").isNotNull())
    drawn = rated.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
    draw = F.xxhash64(F.lit(seed), "price_range", "top_level_category", "resample")
    chance = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    weight = sum((F.when(chance >= edge, 1.0).otherwise(0.0) for edge in POISSON_EDGES), F.lit(0.0))
    means = drawn.groupBy("price_range", "resample").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("conversion_rate").alias("mean_rate"),
        F.round(F.try_divide(F.sum(weight * F.col("conversion_rate")), F.sum(weight)), 12).alias("resample_mean"),
    )
    tail = (1.0 - confidence) / 2.0
    result = means.groupBy("price_range").agg(
        F.max("n").cast("bigint").alias("categories"),
        F.max("mean_rate").alias("mean_rate"),
        F.percentile("resample_mean", F.lit(tail)).alias("ci_lower"),
        F.percentile("resample_mean", F.lit(1.0 - tail)).alias("ci_upper"),
    )
    result = result.select(
        band_order("price_range").alias("band_order"), "price_range", "categories", "mean_rate", "ci_lower", "ci_upper"
    )
    return result.orderBy("band_order")


def price_conversion_maxima(cells: DataFrame) -> DataFrame:
    """The largest view count and the largest rate among the cells, for chart axes."""
    return cells.agg(
        F.max("views").cast("bigint").alias("max_views"), F.max("conversion_rate").alias("max_conversion_rate")
    )


def cart_abandonment_percent(abandonment: DataFrame) -> DataFrame:
    """Abandonment in percent, floored at zero as charted."""
    return abandonment.select(
        "top_level_category", floor_zero(percent("cart_abandonment_rate")).alias("cart_abandonment_pct")
    )


def report_series(df: DataFrame, series: str | None, category: str, value: str, series_name: str | None = None) -> DataFrame:
    """Any report as (series, category, value) chart rows.

    The series comes from the column ``series``, or is the constant
    ``series_name`` for a single-series chart.
    """
    series_col = F.col(series) if series else F.lit(series_name)
    return df.select(
        series_col.cast("string").alias("series"),
        F.col(category).cast("string").alias("category"),
        F.col(value).cast("double").alias("value"),
    )


def series_legend(series: DataFrame) -> DataFrame:
    """The legend of a chart dataset: its distinct series."""
    return series.select("series").distinct()


def band_chart(price_conversion: DataFrame) -> DataFrame:
    """Price-band cells ordered by price then category, as a bar chart draws them."""
    return sort_by_labels(price_conversion, "price_range", then=["top_level_category"])
