"""Adding deliveries of raw events to a stored cleaned table and its daily totals.

A cleaned row's date follows from its event time, and repeats have equal times,
so a delivery concerns the dates that it holds and no others. Only these are
read again: rows that are not stored yet are appended to their dates, and the
totals of dates that grew are summed anew.

A delivery may hold rows of any date and may come twice. If a run stops half
way, giving the same delivery again completes it: rows that are stored already
are passed over, and a date is summed again whenever its totals do not cover
all of its rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.functions.expressions import price_range, utc_date
from storefunnel.operators.cleaning import clean_events
from storefunnel.operators.funnel import funnel_counts
from storefunnel.plans.ingest import DATED_SCHEMA
from storefunnel.schema import CLEAN_COLUMNS
from storefunnel.sources.events import exists, written

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        *[T.StructField(name, T.StringType()) for name in ("price_range", "category_code", "brand")],
        *[T.StructField(name, T.LongType()) for name in ("events", "views", "carts", "purchases")],
    ]
)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    return found.select(*schema.fieldNames())


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """All cleaned events of the deliveries so far, with their ``event_date``."""
    return _stored(spark, f"{store}/clean_events", DATED_SCHEMA)


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """Events, views, carts and purchases per date, price band, category code and brand."""
    return _stored(spark, f"{store}/daily_totals", TOTALS_SCHEMA)


def _dates(df: DataFrame) -> list[datetime.date]:
    """The dates in ``df``: as many as the calendar has days, however many rows there are."""
    return [row.event_date for row in df.select("event_date").distinct().toLocalIterator()]


def add_delivery(raw: DataFrame, store: str) -> None:
    """Add the raw events of one delivery to the tables under ``store``."""
    spark = raw.sparkSession
    arrived = written(clean_events(raw).withColumn("event_date", utc_date("event_time")), "delivery")
    concerned = F.col("event_date").isin(_dates(arrived))
    new = arrived.join(stored_events(spark, store).where(concerned), ["event_date", *CLEAN_COLUMNS], "left_anti")
    new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(f"{store}/clean_events")

    stored = stored_events(spark, store).where(concerned)
    rows = stored.groupBy("event_date").agg(F.count("*").alias("n"))
    summed = daily_totals(spark, store).where(concerned).groupBy("event_date").agg(F.sum("events").alias("n"))
    grown = _dates(rows.join(summed, ["event_date", "n"], "left_anti"))
    if grown:
        keys = ["event_date", price_range("price").alias("price_range"), "category_code", "brand"]
        totals = funnel_counts(stored.where(F.col("event_date").isin(grown)), keys, total="events")
        # Replaces the dates that it holds and leaves the others as they are.
        writer = totals.hint("rebalance", "event_date").write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
        writer.partitionBy("event_date").parquet(f"{store}/daily_totals")
