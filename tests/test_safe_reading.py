"""Unusual files: missing or moved columns, text with line breaks and quotes, labels that collide."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.operators.cleaning import clean_events
from storefunnel.operators.funnel import pivot_counts
from storefunnel.plans import funnel_reports
from storefunnel.plans.ingest import ingest_clean_events_by_day_to, ingest_clean_events_to
from storefunnel.schema import RAW_COLUMNS, RAW_SCHEMA
from storefunnel.sources.events import MISSING_WORDS, read_csv_by_name, read_events, read_events_csv, read_report, table_path, write_events, write_report
from support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("column", ["brand", "event_type", "user_session"])
def test_a_missing_column_stops_every_job(spark, scratch, column):
    raw = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    raw.drop(column).write.parquet(f"{scratch}/store_events.parquet")
    target = f"{scratch}/cleaned"
    write_events(clean_events(raw), target)
    rows = spark.read.parquet(target).count()
    for job in (
        lambda: funnel_reports.category_conversion(spark, scratch),
        lambda: ingest_clean_events_to(spark, f"{scratch}/store_events.parquet", target),
    ):
        with pytest.raises(ValueError, match=column):
            job()
    assert spark.read.parquet(target).count() == rows > 0


def test_csv_columns_are_taken_by_name_and_text_arrives_whole(spark, scratch):
    # Made-up brands and codes with everything that CSV has to quote.
    odd = ['a\nb', 'say "x"', "back\\slash", "\\", "a,b", " outer ", "NA", "", None, "r\r\nn"]
    rows = [("2030-10-05 14:22:05 UTC", "view", "1", "2", f"c{i}", brand, "1.5", "7", "s") for i, brand in enumerate(odd)]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    write_report(text.select("price", *[c for c in reversed(RAW_COLUMNS) if c != "price"]).repartition(3), f"{scratch}/csv")
    plain = {r.category_code: r.brand for r in read_events_csv(spark, f"{scratch}/csv").collect()}
    assert plain == {f"c{i}": brand or None for i, brand in enumerate(odd)}
    spelled = {r.category_code: r.brand for r in read_events_csv(spark, f"{scratch}/csv", MISSING_WORDS).collect()}
    assert spelled == {**plain, "c6": None}
    assert read_events_csv(spark, f"{scratch}/csv").schema == RAW_SCHEMA
    write_report(text.drop("brand"), f"{scratch}/lacking")
    with pytest.raises(ValueError, match="brand"):
        read_events_csv(spark, f"{scratch}/lacking")


def test_a_large_file_is_read_by_many_tasks_unless_fields_hold_line_breaks(spark, scratch):
    plain = [f'c{i},"brand, {i} ""x""",{i}' for i in range(20_000)]
    broken = ['d,"two\nlines",1', 'd,"""",2', 'd,"\n\n"" ""\n",3']  # made-up brands
    os.makedirs(f"{scratch}/csv")
    for name, rows in (("plain", plain), ("broken", [*broken, *plain]), ("small", ['e,"a\nb",4'])):
        with open(f"{scratch}/csv/{name} 1.csv", "w") as file:
            file.write("\n".join(["category_code,brand,price", *rows]))
    schema = T.StructType([T.StructField("brand", T.StringType()), T.StructField("price", T.LongType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = read_csv_by_name(spark, f"{scratch}/csv", schema, large_bytes=100_000)
        tasks = found.select(F.input_file_name().alias("file"), F.spark_partition_id().alias("task")).distinct().groupBy("file").count()
        assert sorted(r["count"] > 3 for r in tasks.collect()) == [False, False, True]
        assert sorted(r["count"] for r in tasks.collect())[:2] == [1, 1]
        rows = sorted((r.price, r.brand) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(i, f'brand, {i} "x"') for i in range(20_000)] * 2 + [(1, "two\nlines"), (2, '"'), (3, '\n\n" "\n'), (4, "a\nb")]
    assert rows == sorted(expected)


def test_an_earlier_table_survives_a_failed_run(spark, scratch):
    header, row = ",".join(RAW_COLUMNS), "2030-10-05 14:22:05 UTC,view,1,2,c,b,1.5,7,s"
    os.makedirs(f"{scratch}/csv")
    for name, lines in (("a", [header, row]), ("b", [header.replace("brand", "maker"), row])):
        with open(f"{scratch}/csv/{name}.csv", "w") as file:
            file.write("\n".join(lines))
    target = f"{scratch}/cleaned"
    assert ingest_clean_events_to(spark, f"{scratch}/csv/a.csv", target, "csv").first().rows_written == 1
    with pytest.raises(Exception, match="header"):
        ingest_clean_events_to(spark, f"{scratch}/csv", target, "csv")
    assert spark.read.parquet(target).count() == 1
    assert ingest_clean_events_to(spark, f"{scratch}/csv/a.csv", target, "csv").first().rows_written == 1


def test_times_are_exported_in_utc(spark, scratch):
    events = read_events(spark, table_path(data_dir("sf0.001"), "store_events"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_report(events, f"{scratch}/csv")
        assert read_events_csv(spark, f"{scratch}/csv").select("event_time").exceptAll(events.select("event_time")).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reports_keep_line_breaks(spark, scratch):
    rows = [("0-20", 'two\nlines, "quoted"', 3, 0.5), ("500+", "\\", None, None)]
    report = spark.createDataFrame(rows, "price_range string, top_level_category string, views bigint, conversion_rate double")
    write_report(report, f"{scratch}/report")
    assert_same_rows(spark_rows(read_report(spark, f"{scratch}/report")), spark_rows(report))


def test_colliding_labels_can_be_stored(spark, scratch):
    events = spark.createDataFrame([("a", "view"), ("a", "VIEW"), ("b", "category_code"), ("b", None)], "category_code string, event_type string")
    pivot_counts(events, ["category_code"]).write.parquet(f"{scratch}/wide")
    wide = {r[0]: r.asDict() for r in spark.read.parquet(f"{scratch}/wide").collect()}
    assert wide["a"] == {"category_code": "a", "null": 0, "VIEW": 1, "category_code_2": 0, "view_2": 1}
    assert wide["b"]["null"] == wide["b"]["category_code_2"] == 1


def test_daily_files_follow_the_data(spark, scratch):
    source = table_path(data_dir("sf0.001"), "store_events")
    ingest_clean_events_by_day_to(spark, source, f"{scratch}/days")
    files = [f for _, _, names in os.walk(f"{scratch}/days") for f in names if f.endswith(".parquet")]
    days = [d for d in os.listdir(f"{scratch}/days") if d.startswith("event_date=")]
    assert len(days) <= len(files) < 2 * len(days)
