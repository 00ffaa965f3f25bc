"""Ingest jobs: raw events in, cleaned Parquet tables and published reports out.

Every job replaces the table at the location it is given. Counts are taken from the written tables, not from
accumulators during the write: a task retried after a lost executor can add to
an accumulator twice, but the committed table holds each row once.

The ``*_to`` functions take explicit locations, for schedulers. The
two-argument forms take a folder of store tables and write under the session's
shared folder (``spark.checkpoint.dir``), a new location for each run: a later
or a failed run leaves the tables of earlier ones as they are.
"""

from __future__ import annotations

import functools
import hashlib
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.functions.expressions import utc_date
from storefunnel.operators import analyses
from storefunnel.operators.cleaning import clean_events
from storefunnel.operators.funnel import category_event_grid, summed_events
from storefunnel.schema import CLEAN_SCHEMA, RAW_SCHEMA
from storefunnel.session import run_path
from storefunnel.sources.events import read_event_text, read_events, read_events_csv, table_path, write_events
from storefunnel.sources.text import TYPED_SCHEMA, read_accepted, rejected_events, type_event_text, typed_table


log = logging.getLogger(__name__)


def source_key(path: str) -> str:
    """A short stable name for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def count_rows(spark: SparkSession, path: str, name: str = "rows_written", fmt: str = "parquet") -> DataFrame:
    """One row: the number of rows in a written table."""
    return spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias(name))


# Cleaning ingest -----------------------------------------------------------


def ingest_clean_events_to(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", missing_words: Sequence[str] = ()
) -> DataFrame:
    """Read raw events with the declared schema, clean them and replace the table at ``target``.

    Returns one row with ``rows_written``. ``fmt`` is ``parquet`` or ``csv``
    (headed, times like ``2030-10-05 14:22:05 UTC``, fields equal to one of
    ``missing_words`` missing). A missing column stops the job before anything is written.
    """
    if fmt == "csv":
        raw = read_events_csv(spark, source, missing_words)
    else:
        raw = read_events(spark, source, RAW_SCHEMA)
    write_events(clean_events(raw), target)
    return count_rows(spark, target)


def ingest_events(spark: SparkSession, source: str, target: str, fmt: str = "csv") -> int:
    """Clean raw event files into the Parquet table at ``target``; returns the rows written."""
    return ingest_clean_events_to(spark, source, target, fmt).first().rows_written


def ingest_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "store_events")
    return ingest_clean_events_to(spark, source, run_path(spark, "clean_events", source_key(source)))


DATED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def ingest_clean_events_by_day_to(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean raw events and replace a table partitioned by UTC event date.

    A late row goes to the partition of its own event time. Returns rows
    written per date, read back from the partitioned table.
    """
    cleaned = clean_events(read_events(spark, source, RAW_SCHEMA)).withColumn("event_date", utc_date("event_time"))
    # Rows of one date meet in few tasks, and a very large date is split: files follow the data, not tasks times dates.
    write_events(cleaned.hint("rebalance", "event_date"), target, partition_by=["event_date"])
    written = spark.read.schema(DATED_SCHEMA).parquet(target)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_written"))


def ingest_clean_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "store_events")
    return ingest_clean_events_by_day_to(spark, source, run_path(spark, "clean_events_by_day", source_key(source)))


# Text ingest ---------------------------------------------------------------


def ingest_event_text_to(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> None:
    """Type raw text events and replace the table at ``table``, which keeps rejected rows apart.

    The text is read and typed once, without a shuffle, so the job scales with
    the number of input splits. Read the result with ``read_accepted`` and
    ``read_rejected``.
    """
    write_events(typed_table(read_event_text(spark, source, fmt)), table, partition_by=["accepted"])


def ingest_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted text rows, typed as raw events; the rejected ones lie beside them, with the failing column."""
    source = table_path(data_dir, "event_text_rows")
    table = run_path(spark, "event_text", source_key(source))
    ingest_event_text_to(spark, source, table)
    return read_accepted(spark, table)


def event_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the text ingest: original fields and the first failing column."""
    return rejected_events(type_event_text(read_event_text(spark, table_path(data_dir, "event_text_rows"))))


def text_to_clean_events_to(spark: SparkSession, source: str, typed: str, cleaned: str, fmt: str = "parquet") -> DataFrame:
    """Type raw text into the table at ``typed``, clean its accepted rows and replace the table at ``cleaned``.

    Returns one row with ``accepted_rows``, ``rejected_rows`` and
    ``rows_written``, counted from the written tables.
    """
    ingest_event_text_to(spark, source, typed, fmt)
    write_events(clean_events(read_accepted(spark, typed)), cleaned)
    rows = spark.read.schema(TYPED_SCHEMA).parquet(typed).groupBy().agg(
        F.count_if("accepted").alias("accepted_rows"), F.count_if(~F.col("accepted")).alias("rejected_rows")
    )
    one = F.lit(1).alias("one")
    return rows.select(one, "*").join(count_rows(spark, cleaned).select(one, "*"), "one").drop("one")


def text_to_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table written from the raw text rows; the row counts go to the log."""
    source = table_path(data_dir, "event_text_rows")
    base = run_path(spark, "text_to_clean", source_key(source))
    counts = text_to_clean_events_to(spark, source, f"{base}/typed", f"{base}/cleaned").first()
    log.info(
        "text ingest of %s: %d accepted, %d rejected, %d cleaned rows written",
        source,
        counts.accepted_rows,
        counts.rejected_rows,
        counts.rows_written,
    )
    return read_events(spark, f"{base}/cleaned", CLEAN_SCHEMA)


# Publishing ----------------------------------------------------------------

# Reports published from one cleaning, each a function of the cleaned events or their sums.
PUBLISHED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "category_conversion": analyses.category_conversion,
    "category_purchase_share": analyses.category_purchase_share,
    "price_conversion": analyses.price_conversion,
    "price_conversion_viewed": analyses.price_conversion_viewed,
    "category_event_grid": category_event_grid,
    "top_abandoned_categories": analyses.top_abandoned_categories,
    "cart_abandonment": analyses.cart_abandonment,
    "top_brands": analyses.top_brands,
    "brand_category_engagement": analyses.brand_category_engagement,
}


def publish_funnel_reports_to(
    spark: SparkSession, source: str, target: str, parallel_jobs: int = 4
) -> DataFrame:
    """Clean raw events once, write the cleaned table, then write every report from its counts.

    The cleaned table is read once, to count its events by everything that the
    reports group by. Each report adds up that small table, and the reports are
    submitted ``parallel_jobs`` at a time, so their stages share the executors
    instead of queueing one after another. Returns a manifest: one row per
    report with the rows written.
    """
    cleaned_path = f"{target}/clean_events"
    write_events(clean_events(read_events(spark, source, RAW_SCHEMA)), cleaned_path)
    summed = summed_events(read_events(spark, cleaned_path, CLEAN_SCHEMA))
    write_events(summed, f"{target}/event_counts")
    summed = spark.read.schema(summed.schema).parquet(f"{target}/event_counts")

    def publish(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> str:
        name, report = item
        write_events(report(summed), f"{target}/reports/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        names = list(pool.map(publish, PUBLISHED_REPORTS.items()))
    counts = [
        count_rows(spark, f"{target}/reports/{name}").select(F.lit(name).alias("report_name"), "rows_written")
        for name in names
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def publish_funnel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "store_events")
    return publish_funnel_reports_to(spark, source, run_path(spark, "published", source_key(source)))
