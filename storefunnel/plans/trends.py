"""Sales and prices over time: revenue with subtotals, unusual hours, forecasts and stored price summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefunnel.functions.expressions import ratio, share_pct, top_level_category, utc_date
from storefunnel.operators.funnel import funnel_counts, only_events
from storefunnel.plans.funnel_reports import clean_events, store_events
from storefunnel.plans.journeys import with_one_row
from storefunnel.schema import PURCHASE, VIEW
from storefunnel.session import run_path
from storefunnel.sources.events import write_events, written

# The median absolute deviation of normal values, times this, is their standard deviation.
MAD_TO_DEVIATION = 1.4826
# Values kept at the widest level of a price summary: ranks are then off by less than 0.5 %.
SUMMARY_SIZE = 800


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue of the store (level 0), each top-level category (1), category (2) and brand in a category (3).

    Subtotals add up the brands' sums, so the events are grouped once. Without purchases there are no rows.
    """
    keys = ["top_level_category", "category_code", "brand"]
    sold = only_events(store_events(spark, data_dir), [PURCHASE]).where("price is not null and not isnan(price)").distinct()
    brands = sold.groupBy("category_code", "brand").agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    brands = brands.withColumn("top_level_category", top_level_category("category_code"))
    level = (len(keys) - F.bit_count(F.grouping_id())).cast("int").alias("level")
    groups = written(brands.rollup(*keys).agg(level, F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")), "revenue")
    total = groups.where("level = 0").select(F.col("revenue").alias("total"))
    share = share_pct("revenue", "total").alias("revenue_share_pct")
    return with_one_row(groups, total).select("level", *keys, "purchases", "revenue", share)


def unusual_hours(events: DataFrame, limit: float = 4.0) -> DataFrame:
    """Views and conversion of every hour (UTC), compared with the same hour of all days.

    An hour is unusual if it is more than ``limit`` robust standard deviations
    away from the median, which a few bad days hardly move. Hours without events count.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    counts = written(funnel_counts(events, [hour]), "hourly_counts")
    hours = counts.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null")
    filled = hours.select(F.explode(F.sequence("a", "b")).alias("hour")).join(counts, "hour", "left").fillna(0)
    measures = {
        "views": F.col("views").cast("double"),
        "cart_per_view": ratio("carts", "views"),
        "purchase_per_view": ratio("purchases", "views"),
    }
    each = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    values = filled.select("hour", F.pmod("hour", F.lit(24)).alias("hour_of_day"), F.inline(each))
    peers = ["hour_of_day", "measure"]
    values = values.join(values.groupBy(*peers).agg(F.median("value").alias("usual_value")), peers)
    away = F.col("value") - F.col("usual_value")
    values = values.join(values.groupBy(*peers).agg(F.median(F.abs(away)).alias("spread")), peers)
    deviation = ratio(away, MAD_TO_DEVIATION * F.col("spread"))
    return values.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("event_hour"),
        "measure",
        "value",
        "usual_value",
        deviation.alias("deviation"),
        F.coalesce(F.abs(deviation) > limit, F.lit(False)).alias("unusual"),
    )


def funnel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which views or conversion were unusual for that time of day, such as during an outage."""
    return unusual_hours(clean_events(spark, data_dir))


def forecast_sales(events: DataFrame, days: int = 7, half_life: float = 28.0, prior_weeks: float = 4.0) -> DataFrame:
    """Purchases per top-level category on each of the last ``days`` dates, forecast from the dates before them.

    A category's forecast is its mean purchases per date, in which a date counts
    half as much as one ``half_life`` days later, times how the weekday usually
    does in the whole store. Weekdays count as usual until there is data:
    each starts with ``prior_weeks`` average dates.
    """
    daily = written(funnel_counts(events, [utc_date("event_time").alias("event_date"), top_level_category("category_code").alias("top_level_category")], [PURCHASE], total="events"), "daily_sales")
    span = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    span = span.select("first", "last", F.date_sub("last", days).alias("known")).where("first <= known")
    past = with_one_row(daily, span).where("event_date <= known and purchases > 0")

    fade = 0.5 ** (1 / half_life)
    weights = (1 - F.pow(F.lit(fade), F.date_diff("known", "first") + 1)) / (1 - fade)
    sold = F.sum(F.col("purchases") * F.pow(F.lit(fade), F.date_diff("known", "event_date")))
    levels = past.groupBy("top_level_category", weights.alias("weights")).agg(sold.alias("sold"))
    levels = levels.select("top_level_category", (F.col("sold") / F.col("weights")).alias("level"))

    calendar = span.select("known", "last", F.explode(F.sequence("first", "last")).alias("event_date"))
    store = calendar.where("event_date <= known").join(past.groupBy("event_date").agg(F.sum("purchases").alias("sold")), "event_date", "left")
    weekdays = store.groupBy(F.weekday("event_date").alias("weekday")).agg(F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), F.count("*").alias("dates"))
    mean = weekdays.agg((F.sum("sold") / F.sum("dates")).alias("mean"))
    factor = (F.col("sold") + prior_weeks * F.col("mean")) / ((F.col("dates") + prior_weeks) * F.col("mean"))
    weekdays = with_one_row(weekdays, mean).select("weekday", factor.alias("factor"))

    coming = calendar.where("event_date > known").select("event_date", F.weekday("event_date").alias("weekday"))
    coming = coming.join(weekdays, "weekday", "left").select("event_date", F.coalesce("factor", F.lit(1.0)).alias("factor"))
    dates = coming.agg(F.collect_list(F.struct("event_date", "factor")).alias("dates"))  # one row of ``days`` dates
    rows = with_one_row(levels, dates).select("top_level_category", "level", F.inline("dates"))
    actual = daily.select("event_date", "top_level_category", "purchases")
    return rows.join(actual, ["event_date", "top_level_category"], "left").select(
        "event_date",
        "top_level_category",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        (F.col("level") * F.col("factor")).alias("forecast"),
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seven days' purchases per top-level category beside what the days before them let one expect."""
    return forecast_sales(clean_events(spark, data_dir))


def write_price_summaries(events: DataFrame, target: str) -> None:
    """Summarise the prices viewed per date (UTC) and category code, and replace the table at ``target``.

    A summary is a quantile sketch of bounded size; sketches of several dates can be merged.
    """
    views = only_events(events, [VIEW]).groupBy(utc_date("event_time").alias("event_date"), "category_code")
    summaries = views.agg(F.count("*").alias("views"), F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("prices"))
    write_events(summaries.hint("rebalance", "event_date"), target, partition_by=["event_date"])


def price_quantiles_between(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Views and the 10 %, 50 % and 90 % price per category code from ``first`` to ``last``, both included.

    Only the stored summaries of these dates are read. Reported prices are
    prices that were viewed; their ranks are off by less than 0.5 % as a rule.
    """
    if first:
        summaries = summaries.where(F.col("event_date") >= F.lit(first))
    if last:
        summaries = summaries.where(F.col("event_date") <= F.lit(last))
    merged = summaries.groupBy("category_code").agg(F.sum("views").alias("views"), F.kll_merge_agg_double("prices", SUMMARY_SIZE).alias("prices"))
    prices = [F.kll_sketch_get_quantile_double("prices", F.lit(p / 100)).alias(f"price_p{p}") for p in (10, 50, 90)]
    return merged.select("category_code", "views", *prices)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual price range of the products viewed per category, over all dates, from summaries stored per date."""
    target = run_path(spark, "price_summaries")
    write_price_summaries(clean_events(spark, data_dir), target)
    return price_quantiles_between(spark.read.parquet(target))
