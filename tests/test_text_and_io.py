from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from support import data_dir
from storefunnel.operators.analyses import category_conversion, price_conversion_unfilled
from storefunnel.operators.quality import event_schema_check
from storefunnel.plans.ingest import ingest_clean_events_to, ingest_event_text_to, text_to_clean_events_to
from storefunnel.schema import CLEAN_SCHEMA, RAW_COLUMNS, TEXT_SCHEMA
from storefunnel.sources.events import (
    read_foreign_clean_events,
    read_report,
    read_events,
    table_path,
    write_events,
    write_report,
)
from storefunnel.sources.text import parse_event_text, read_accepted, read_rejected

GOOD_TIME = "2030-10-05 14:22:05 UTC"

# Made-up raw text rows covering each typing rule.
TEXT_ROWS = [
    (GOOD_TIME, " view ", "1", "2", "a.b", "NA", "12.50", "7", "s1"),  # accepted, trimmed
    (GOOD_TIME, "VIEW", "1", "2", "a.b", "null", "12", "7", ""),  # accepted, case kept, empty is NULL
    tuple(RAW_COLUMNS),  # repeated header: dropped
    (" event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session "),
    ("2030-02-30 10:00:00 UTC", "view", "1", "2", "a", "b", "1.0", "7", "s"),  # impossible date
    ("2030/10/05 10:00", "view", "x", "2", "a", "b", "1.0", "7", "s"),  # misshaped time first
    (GOOD_TIME, "view", "9999999999999999999999999", "2", "a", "b", "1.0", "7", "s"),  # out of range
    (GOOD_TIME, "view", "1", "1.2.3", "a", "b", "1.0", "7", "s"),
    (GOOD_TIME, "view", "1", "2", "a", "b", "12,50", "7", "s"),
    (GOOD_TIME, "view", "1", "2", "a", "b", "NaN", "7", "s"),
    (GOOD_TIME, "view", "1", "2", "a", "b", "-3", "n/a", "s"),
    (None, None, None, None, None, None, None, None, None),  # all NULL: accepted
    ("  ", "cart", "-5", "2", "a", "b", " -0.5 ", "7", "s"),  # blank time is NULL
]


def test_text_typing_rules(spark):
    text = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA)
    accepted, rejected = parse_event_text(text)
    acc = accepted.collect()
    assert [(r.event_type, r.brand, r.price, r.user_session) for r in acc] == [
        ("view", "NA", 12.5, "s1"),
        ("VIEW", "null", 12.0, None),
        (None, None, None, None),
        ("cart", "b", -0.5, "s"),
    ]
    assert acc[0].event_time == dt.datetime(2030, 10, 5, 14, 22, 5)
    assert acc[3].product_id == -5 and acc[3].event_time is None
    rej = rejected.collect()
    assert [r.reject_column for r in rej] == ["event_time", "event_time", "product_id", "category_id", "price", "price", "user_id"]
    assert rej[0].event_time == "2030-02-30 10:00:00 UTC"
    assert len(acc) + len(rej) + 2 == len(TEXT_ROWS)
    assert dict(accepted.dtypes) == {
        "event_time": "timestamp", "event_type": "string", "product_id": "bigint", "category_id": "bigint",
        "category_code": "string", "brand": "string", "price": "double", "user_id": "bigint", "user_session": "string",
    }


def test_text_ingest_accounts_for_every_row(spark, scratch):
    source = table_path(data_dir("sf0.001"), "event_text_rows")
    ingest_event_text_to(spark, source, f"{scratch}/typed")
    accepted, rejected = (read(spark, f"{scratch}/typed").count() for read in (read_accepted, read_rejected))
    text = spark.read.parquet(source)
    headers = text.where(F.col("event_time") == "event_time").count()
    assert accepted + rejected + headers == text.count()
    assert rejected > 0
    counts = text_to_clean_events_to(spark, source, f"{scratch}/typed", f"{scratch}/cleaned").first()
    assert counts.accepted_rows == accepted and counts.rejected_rows == rejected
    assert counts.rows_written == read_events(spark, f"{scratch}/cleaned", CLEAN_SCHEMA).count()


@pytest.mark.parametrize("kept", [slice(0), slice(2), slice(2, 3), slice(4, 5), slice(None)], ids=["none", "accepted", "header", "rejected", "all"])
def test_typed_table_reads_back_whole(spark, scratch, kept):
    text = spark.createDataFrame(TEXT_ROWS[kept], TEXT_SCHEMA)
    text.write.parquet(f"{scratch}/text")
    ingest_event_text_to(spark, f"{scratch}/text", f"{scratch}/typed")
    for read, expected in zip((read_accepted, read_rejected), parse_event_text(text)):
        found = read(spark, f"{scratch}/typed")
        assert found.dtypes == expected.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_ingest_replaces_earlier_output(spark, scratch):
    source = table_path(data_dir("sf0.001"), "store_events")
    target = os.path.join(scratch, "clean events (v1)")
    first = ingest_clean_events_to(spark, source, target).first().rows_written
    second = ingest_clean_events_to(spark, source, target).first().rows_written
    assert first == second == spark.read.parquet(target).count()


def test_csv_ingest_reads_once_with_declared_schema(spark, scratch):
    raw = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    csv_dir = os.path.join(scratch, "raw csv")
    raw.write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss 'UTC'").csv(csv_dir)
    written = ingest_clean_events_to(spark, csv_dir, os.path.join(scratch, "cleaned"), fmt="csv").first().rows_written
    assert written == ingest_clean_events_to(spark, table_path(data_dir("sf0.001"), "store_events"), os.path.join(scratch, "c2")).first().rows_written


def test_report_round_trip_keeps_nulls_and_empty_text(spark, scratch):
    rows = [("0-20", "", 4, 0.5), ("21-50", "a", None, 0.0), ("500+", "b", 3, None), ("51-100", " c ", 1, 2.0)]
    df = spark.createDataFrame(rows, "price_range string, top_level_category string, views bigint, conversion_rate double")
    path = os.path.join(scratch, "export (q2)")
    write_report(df.repartition(3), path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) > 1
    back = sorted(tuple(r) for r in read_report(spark, path).collect())
    assert back == sorted(rows)
    write_report(df.limit(1), path)
    assert read_report(spark, path).count() == 1


def test_foreign_events_by_glob(spark, scratch):
    foreign = spark.read.parquet(table_path(data_dir("sf0.001"), "foreign_clean_events"))
    landing = os.path.join(scratch, "cloud")
    foreign.repartition(3).write.parquet(os.path.join(landing, "part-a"))
    foreign.select(*reversed(foreign.columns)).write.parquet(os.path.join(landing, "part-b"))
    events = read_foreign_clean_events(spark, f"file://{landing}/part-*")
    assert events.columns == list(CLEAN_SCHEMA.fieldNames())
    assert dict(events.dtypes)["event_time"] == "timestamp"
    assert events.count() == 2 * foreign.count()
    assert events.where(F.col("event_time").isNull()).count() == 0
    one = {r.category_code: r.views for r in category_conversion(read_foreign_clean_events(spark, table_path(data_dir("sf0.001"), "foreign_clean_events"))).collect()}
    two = {r.category_code: r.views for r in category_conversion(events).collect()}
    assert two == {k: 2 * v for k, v in one.items()}
    assert price_conversion_unfilled(events).count() > 0


def test_partitioned_write_by_day(spark, scratch):
    from storefunnel.plans.ingest import ingest_clean_events_by_day_to

    source = table_path(data_dir("sf0.001"), "store_events")
    target = os.path.join(scratch, "by day")
    per_day = ingest_clean_events_by_day_to(spark, source, target).collect()
    assert {d for d in os.listdir(target) if d.startswith("event_date=")} == {f"event_date={r.event_date}" for r in per_day}
    assert sum(r.rows_written for r in per_day) == spark.read.parquet(target).count()


def test_schema_check_reads_no_rows(spark):
    good = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    bad = good.drop("brand").withColumn("price", F.col("price").cast("string"))
    check = {(r.table_name, r.column_name): (r.found_type, r.ok) for r in event_schema_check(spark, {"good": good, "bad": bad}).collect()}
    assert check[("good", "brand")] == ("string", True)
    assert check[("bad", "brand")] == (None, False)
    assert check[("bad", "price")] == ("string", False)


def test_write_events_partitioned(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_events(df, os.path.join(scratch, "t"), partition_by=["k"])
    assert {"k=a", "k=b"} <= set(os.listdir(os.path.join(scratch, "t")))


def test_raw_text_csv_keeps_empty_text_apart_from_missing(spark, scratch):
    from storefunnel.sources.events import read_event_text

    # Made-up raw rows: a quoted empty brand, a missing session, spaces kept.
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as f:
        f.write(",".join(RAW_COLUMNS) + "\n")
        f.write('"2030-10-05 14:22:05 UTC"," view ","1","2","a.b","","12.5","7",\n')
    row = read_event_text(spark, path, "csv").first()
    assert row.brand == "" and row.user_session is None and row.event_type == " view "
