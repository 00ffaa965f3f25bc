"""Jobs that follow users over time: visits, prices since the last view, time to purchase, retention.

A user with very many events is no single task's work. Steps in the order of
time first go by user and day, and then by user over one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefunnel.functions.expressions import ratio, top_level_category, utc_date
from storefunnel.operators.funnel import funnel_counts, only_events
from storefunnel.plans.funnel_reports import store_events
from storefunnel.schema import PURCHASE, VIEW
from storefunnel.session import run_path
from storefunnel.sources.events import write_events, written

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def price_since_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, the price when the buyer last viewed the product, and how much it changed since.

    A view at the very time of the purchase counts; of several views at one
    time, the lowest price. Purchases without an earlier view keep their row.
    """
    events = only_events(store_events(spark, data_dir), [VIEW, PURCHASE]).where(~F.isnan("price"))
    events = events.select("user_id", "product_id", "event_time", "event_type", "price").distinct()
    so_far = Window.partitionBy("user_id", "product_id").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    viewed = F.when(F.col("event_type") == VIEW, F.struct("event_time", (-F.col("price")).alias("low")))
    found = events.withColumn("viewed", F.max(viewed).over(so_far)).where(F.col("event_type") == PURCHASE)
    view_price = -F.col("viewed.low")
    return found.select(
        "user_id",
        "product_id",
        F.col("event_time").alias("purchase_time"),
        F.col("price").alias("purchase_price"),
        F.col("viewed.event_time").alias("view_time"),
        view_price.alias("view_price"),
        (F.col("price") - view_price).alias("price_change"),
    )


def with_visit_start(moments: DataFrame, minutes: int) -> DataFrame:
    """``moments`` (one row per ``user_id`` and ``event_time``) with the ``visit_start`` of each.

    A visit starts where the user's previous moment is ``minutes`` or more ago.
    """
    moments = moments.withColumn("day", utc_date("event_time"))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = moments.groupBy("user_id", "day").agg(F.max("event_time").alias("latest"))
    days = days.select("user_id", "day", F.lag("latest").over(by_day).alias("before_day"))
    previous = F.coalesce(F.lag("event_time").over(in_day), F.col("before_day"))
    gap = F.unix_micros("event_time") - F.unix_micros("previous")
    starts = moments.join(days, ["user_id", "day"]).withColumn("previous", previous).drop("before_day")
    starts = starts.withColumn("start", F.when(F.col("previous").isNull() | (gap >= minutes * 60_000_000), F.col("event_time"))).drop("previous")
    last = starts.groupBy("user_id", "day").agg(F.max("start").alias("start"))
    last = last.select("user_id", "day", F.max("start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    start = F.coalesce(F.max("start").over(in_day), F.col("carried"))
    return starts.join(last, ["user_id", "day"]).withColumn("visit_start", start).drop("day", "start", "carried")


def idle_gap_sessions_of(events: DataFrame, minutes: int = 30) -> DataFrame:
    """The visits of all users, told from each other by gaps of ``minutes``, and how far each went.

    ``carted``: a cart at or after the visit's first view; ``purchased``: a purchase at or after the first such cart.
    """
    moments = funnel_counts(events.drop("user_session").distinct(), ["user_id", "event_time"], total="events")
    moments = written(with_visit_start(moments, minutes), "moments")
    keys, time = ["user_id", "visit_start"], F.col("event_time")
    visits = moments.groupBy(*keys).agg(
        F.max(time).alias("visit_end"),
        *[F.sum(name).alias(name) for name in ("events", "views", "carts", "purchases")],
        F.min(F.when(F.col("views") > 0, time)).alias("viewed_at"),
        F.max(F.when(F.col("purchases") > 0, time)).alias("purchased_at"),
    )
    carts = moments.where("carts > 0").select(*keys, "event_time").join(visits.select(*keys, "viewed_at"), keys)
    carts = carts.where("event_time >= viewed_at").groupBy(*keys).agg(F.min("event_time").alias("carted_at"))
    return visits.join(carts, keys, "left").select(
        *keys,
        "visit_end",
        "events",
        "views",
        "carts",
        "purchases",
        F.col("carted_at").isNotNull().alias("carted"),
        F.coalesce(F.col("purchased_at") >= F.col("carted_at"), F.lit(False)).alias("purchased"),
    )


def idle_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits rebuilt from users and times alone, written as a table: a visit ends with half an hour without events."""
    target = run_path(spark, "visits")
    write_events(idle_gap_sessions_of(store_events(spark, data_dir)), target)
    return spark.read.parquet(target)


def with_one_row(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` with the columns of ``other``, which has a single row."""
    return df.withColumn("one", F.lit(1)).join(F.broadcast(other.withColumn("one", F.lit(1))), "one").drop("one")


def time_to_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level category and day since a user's first view, the share of users who have purchased there by then.

    Users who have not purchased yet count as long as they were followed (the Kaplan-Meier estimate).
    """
    events = store_events(spark, data_dir)
    end = events.agg(F.max("event_time").alias("end"))
    keys = ["user_id", "top_level_category"]
    known = only_events(events, [VIEW, PURCHASE]).where("category_code is not null")
    known = known.select("user_id", top_level_category("category_code").alias("top_level_category"), "event_type", "event_time")
    first = known.where(F.col("event_type") == VIEW).groupBy(*keys).agg(F.min("event_time").alias("viewed"))
    bought = known.where(F.col("event_type") == PURCHASE).join(first, keys).where("event_time >= viewed")
    bought = bought.groupBy(*keys).agg(F.min("event_time").alias("bought"))
    cases = with_one_row(first.join(bought, keys, "left"), end)
    length = F.floor((F.unix_micros(F.coalesce("bought", "end")) - F.unix_micros("viewed")) / DAY_MICROS).cast("int")
    ended = cases.groupBy("top_level_category", length.alias("day")).agg(F.count("*").alias("cases"), F.count("bought").alias("purchases"))
    days = ended.groupBy("top_level_category").agg(F.max("day").alias("last")).select("top_level_category", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    filled = days.join(ended, ["top_level_category", "day"], "left").fillna(0, ["cases", "purchases"])
    by_day = Window.partitionBy("top_level_category")
    at_risk = F.sum("cases").over(by_day.orderBy(F.desc("day")))
    filled = filled.withColumn("at_risk", at_risk).withColumn("stayed", 1 - F.col("purchases") / F.col("at_risk"))
    share = 1 - F.product("stayed").over(by_day.orderBy("day"))
    return filled.select("top_level_category", "day", "at_risk", "purchases", share.alias("bought_share"))


def monday(time: Column | str) -> Column:
    """The Monday (UTC) of the week of a timestamp."""
    date = utc_date(time)
    return F.date_sub(date, F.weekday(date))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new users come back, and purchase, in each later week."""
    events = store_events(spark, data_dir)
    weeks = events.groupBy("user_id", monday("event_time").alias("week")).agg(F.bool_or(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("bought"))
    weeks = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    active = written(weeks.groupBy("first_week", later).agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buying_users")), "active_weeks")
    end = active.agg(F.max(F.expr("date_add(first_week, 7 * weeks_later)")).alias("end"))
    new = with_one_row(active.where("weeks_later = 0").select("first_week", F.col("active_users").alias("new_users")), end)
    grid = new.select("first_week", "new_users", F.explode(F.sequence(F.lit(0), (F.date_diff("end", "first_week") / 7).cast("int"))).alias("weeks_later"))
    found = grid.join(active, ["first_week", "weeks_later"], "left").fillna(0, ["active_users", "buying_users"])
    rate = ratio("active_users", "new_users").alias("retention_rate")
    return found.select("first_week", "weeks_later", "new_users", "active_users", "buying_users", rate)
