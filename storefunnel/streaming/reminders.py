"""Reminders of products left in the cart, kept current while raw events stream in.

A user's events fall into visits, divided by a day without events. Events of one
calendar day always share a visit, so it is enough to know for each user and day
the first and the last event, and when each product was last put in the cart and
last purchased. Every batch adds these times for its own events. They are joined
by taking the earliest and the latest, so the answer is the same in whatever order
and batches the events arrive, repeated ones change nothing, and a late event
corrects reminders given before it.

Where visits begin and end is worked out from the days when the reminders are read,
as is whether a visit has ended, which depends on the latest event of all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefunnel.schema import CART, PURCHASE
from storefunnel.streaming.jobs import event_stream, trigger, write_version

DAY = 24 * 60 * 60 * 1_000_000  # microseconds, as all times here

DAYS = "user_id bigint, day bigint, product_id bigint, first bigint, last bigint, cart bigint, purchase bigint"


def summed_up(events: DataFrame) -> DataFrame:
    """One row for each user, day and product put in the cart or purchased, and one without product for the other events."""
    at = F.col("at")
    cart, purchase = (F.col("event_type") == label for label in (CART, PURCHASE))
    day = (at - F.pmod(at, F.lit(DAY))).alias("day")
    return events.groupBy("user_id", day, F.when(cart | purchase, F.col("product_id")).alias("product_id")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.when(cart, at)).alias("cart"), F.max(F.when(purchase, at)).alias("purchase")
    )


def start_cart_reminders(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the reminders in ``table`` current over raw event files arriving at ``source``.

    Read them with :func:`read_cart_reminders`, at any time. The table grows with
    the days, carts and purchases of all users, as events may be late by any time.
    """
    events = event_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    events = events.select("user_id", F.unix_micros("event_time").alias("at"), "event_type", "product_id").dropna(subset=["user_id", "at", "product_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        summed_up(batch).write.mode("overwrite").parquet(f"{table}/days/batch_id={batch_id}")
        write_version(batch.sparkSession.range(1).select(F.lit(batch_id).alias("complete")), f"{table}/progress", batch_id)

    return trigger(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now).start()


def read_cart_reminders(spark: SparkSession, table: str) -> DataFrame:
    """Products in the cart of an ended visit and not purchased there since, as of the last complete batch.

    One row for each visit and product: ``user_id``, ``idle_since`` (the
    visit's last event), ``product_id`` and ``cart_time``. A visit has ended
    when the latest event of all users is a day later or more.
    """
    complete = spark.read.parquet(f"{table}/progress").agg(F.max("complete")).first()[0]
    found = spark.read.schema(f"{DAYS}, batch_id bigint").parquet(f"{table}/days").where(F.col("batch_id") <= complete)
    now = found.agg(F.max("last")).first()[0]
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = found.groupBy("user_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # A visit's last day is the first from here on that a day without events follows.
    ends = F.when(F.coalesce(F.lead("first").over(by_day) - F.col("last") >= DAY, F.lit(True)), F.col("last"))
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("end", ends).select("user_id", "day", F.min("end").over(onward).alias("idle_since"))
    items = found.where("product_id is not null").groupBy("user_id", "day", "product_id").agg(F.max("cart").alias("cart"), F.max("purchase").alias("purchase"))
    items = items.join(days.where(F.col("idle_since") <= (now or 0) - DAY), ["user_id", "day"])
    left = items.groupBy("user_id", "idle_since", "product_id").agg(F.max("cart").alias("cart_time"), F.max("purchase").alias("purchase"))
    left = left.where("cart_time is not null and (purchase is null or purchase < cart_time)")
    times = {name: F.timestamp_micros(name) for name in ("idle_since", "cart_time")}
    return left.withColumns(times).select("user_id", "idle_since", "product_id", "cart_time")
