"""Streams read arriving files in batches, stop part-way and resume from saved progress.

The final tables must equal the batch answers over all the rows: repeats
across batches add nothing, late rows count, and restarts neither lose nor
repeat rows.
"""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta
from importlib import resources

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, run_sql, spark_rows
from storefunnel.operators import analyses
from storefunnel.operators.cleaning import clean_events
from storefunnel.schema import CLEAN_SCHEMA, RAW_SCHEMA, TEXT_SCHEMA
from storefunnel.sources.events import read_events, table_path
from storefunnel.sources.text import parse_event_text, read_accepted, read_rejected
from storefunnel.plans import streams
from storefunnel.streaming import jobs, reminders

CHUNKS = 6


def _land(table, landing: str, first: int, last: int, repeat_of: int | None = None) -> None:
    """Write row-order chunks ``first..last-1`` of ``table`` as files; optionally re-send an early chunk."""
    n = table.num_rows
    for i in range(first, last):
        lo, hi = n * i // CHUNKS, n * (i + 1) // CHUNKS
        pq.write_table(table.slice(lo, hi - lo), os.path.join(landing, f"part-{i:03d}.parquet"))
    if repeat_of is not None:
        lo, hi = n * repeat_of // CHUNKS, n * (repeat_of + 1) // CHUNKS
        pq.write_table(table.slice(lo, hi - lo), os.path.join(landing, f"part-late-{repeat_of:03d}.parquet"))


@pytest.fixture()
def raw_table():
    return pq.read_table(table_path(data_dir("odd"), "store_events"))


def test_clean_ingest_resumes_without_loss_or_repeats(spark, scratch, raw_table):
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _land(raw_table, landing, 0, 3)
    jobs.run(jobs.start_clean_ingest(spark, landing, table, checkpoint, max_files_per_trigger=1))
    _land(raw_table, landing, 3, CHUNKS, repeat_of=0)
    jobs.run(jobs.start_clean_ingest(spark, landing, table, checkpoint, max_files_per_trigger=2))
    jobs.run(jobs.start_clean_ingest(spark, landing, table, checkpoint))
    streamed = spark.read.schema(CLEAN_SCHEMA).parquet(table)
    expected = clean_events(read_events(spark, table_path(data_dir("odd"), "store_events")))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


@pytest.mark.parametrize(
    "counts, finish, analysis",
    [
        (jobs.category_counts, jobs.category_rates, analyses.category_conversion),
        (jobs.price_band_counts, jobs.price_band_rates, analyses.price_conversion),
        (jobs.brand_counts, jobs.brand_totals, analyses.brand_engagement),
    ],
)
def test_current_aggregates_equal_batch_answers(spark, scratch, raw_table, counts, finish, analysis):
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _land(raw_table, landing, 0, 2)
    jobs.run(jobs.start_current_aggregate(spark, landing, table, checkpoint, counts, finish, max_files_per_trigger=1))
    _land(raw_table, landing, 2, CHUNKS, repeat_of=1)
    jobs.run(jobs.start_current_aggregate(spark, landing, table, checkpoint, counts, finish, max_files_per_trigger=3))
    streamed = jobs.read_current_aggregate(spark, table)
    expected = analysis(clean_events(read_events(spark, table_path(data_dir("odd"), "store_events"))))
    assert streamed.columns == expected.columns
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def test_text_stream_keeps_repeats_and_quarantines(spark, scratch):
    text = spark.read.schema(TEXT_SCHEMA).parquet(table_path(data_dir("odd"), "event_text_rows"))
    landing = os.path.join(scratch, "landing")
    (
        text.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", 700)
        .option("escape", '"')
        .csv(landing)
    )
    table, checkpoint = os.path.join(scratch, "typed"), os.path.join(scratch, "checkpoint")
    jobs.run(jobs.start_text_ingest(spark, landing, table, checkpoint, "csv", max_files_per_trigger=2))
    jobs.run(jobs.start_text_ingest(spark, landing, table, checkpoint, "csv"))
    accepted, rejected = parse_event_text(text)
    assert_same_rows(spark_rows(read_accepted(spark, table)), spark_rows(accepted))
    assert_same_rows(spark_rows(read_rejected(spark, table)), spark_rows(rejected))


def test_cart_reminders_follow_the_stream(spark, scratch, raw_table):
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    sql = resources.files("storefunnel.plans").joinpath("stream_cart_reminders.sql").read_text()
    # The last chunk comes first, so that most events are late.
    for first, last, repeated in ((CHUNKS - 1, CHUNKS, None), (0, 2, None), (2, CHUNKS - 1, 1)):
        _land(raw_table, landing, first, last, repeated)
        jobs.run(reminders.start_cart_reminders(spark, landing, table, checkpoint, max_files_per_trigger=2))
        so_far = tempfile.mkdtemp(dir=scratch)
        spark.read.parquet(landing).coalesce(1).write.parquet(f"{so_far}/events")
        (file,) = (name for name in os.listdir(f"{so_far}/events") if name.endswith(".parquet"))
        os.symlink(f"{so_far}/events/{file}", f"{so_far}/store_events.parquet")
        names, expected = run_sql(so_far, sql)
        found = reminders.read_cart_reminders(spark, table)
        assert found.columns == names
        assert_same_rows(spark_rows(found), expected)
    assert expected


def test_late_events_correct_reminders(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))

    def found_after(*events):  # made-up events of user 1: day, type, product
        rows = [(datetime(2030, 10, 1) + timedelta(days=day), kind, product, 1) for day, kind, product in events]
        frame = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id bigint, user_id bigint")
        for field in RAW_SCHEMA.fields:
            if field.name not in frame.columns:
                frame = frame.withColumn(field.name, F.lit(None).cast(field.dataType))
        frame.coalesce(1).write.mode("append").parquet(landing)
        jobs.run(reminders.start_cart_reminders(spark, landing, table, checkpoint))
        return sorted((r.product_id, (r.idle_since - datetime(2030, 10, 1)) / timedelta(days=1)) for r in reminders.read_cart_reminders(spark, table).collect())

    assert found_after((0, "cart", 7), (0, "cart", 8), (0.5, None, 9)) == []
    assert found_after((1.5, "view", 7)) == [(7, 0.5), (8, 0.5)]  # exactly a day later: the visit has ended
    assert found_after((0.75, "purchase", 8)) == []  # now less than a day lies between all events
    assert found_after((5, "view", 7)) == [(7, 1.5)]


def test_many_users_leave_carts(spark, scratch):
    # Made-up users who each put one product in the cart; half of them purchase it the next day, in the same visit.
    users = spark.range(300_000).withColumnsRenamed({"id": "user_id"}).withColumn("product_id", F.col("user_id") % 7)
    carts = users.selectExpr("*", "timestamp'2030-10-01 20:00:00' AS event_time", "'cart' AS event_type")
    purchases = users.where("user_id % 2 = 0").selectExpr("*", "timestamp'2030-10-02 19:00:00' AS event_time", "'purchase' AS event_type")
    later = users.limit(1).selectExpr("*", "timestamp'2030-10-09 00:00:00' AS event_time", "'view' AS event_type")
    carts.union(purchases).union(later).write.parquet(f"{scratch}/landing")
    table = f"{scratch}/table"
    start = time.monotonic()
    jobs.run(reminders.start_cart_reminders(spark, f"{scratch}/landing", table, f"{scratch}/checkpoint"))
    found = reminders.read_cart_reminders(spark, table)
    assert found.where("user_id % 2 = 1 AND cart_time = idle_since").count() == found.count() == 150_000
    assert time.monotonic() - start < 60  # a step of its own for each user would take minutes


def test_a_half_written_version_is_not_read(spark, scratch):
    counts = spark.range(100).withColumnRenamed("id", "views")
    for batch_id in range(6):
        jobs.write_version(counts.where(F.col("views") <= batch_id), scratch, batch_id)
    os.makedirs(f"{scratch}/version=2/_temporary/0")
    assert jobs.read_current_aggregate(spark, scratch).count() == 6
    assert sum(name.startswith("version=") for name in os.listdir(scratch)) == jobs.KEPT_VERSIONS


def test_a_replaced_table_is_read_anew(spark, scratch):
    events = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    for category in ("first", "second"):
        part = events.withColumn("category_code", F.lit(category)).coalesce(1)
        part.write.mode("overwrite").parquet(f"{scratch}/{category}")
        (file,) = (name for name in os.listdir(f"{scratch}/{category}") if name.endswith(".parquet"))
        os.replace(f"{scratch}/{category}/{file}", f"{scratch}/store_events.parquet")
        assert [r.category_code for r in streams.stream_category_conversion(spark, scratch).collect()] == [category]
