"""Streaming jobs over a folder of store tables, run until the available input is consumed.

Each function starts its stream with an available-now trigger, waits for it,
and returns the resulting table as a batch DataFrame. Progress and outputs live
under the session's shared folder, one location per input, so running a job
again resumes from its saved progress: input already read is not read again,
and the result stays the same. A table whose file was replaced is a new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefunnel.plans.ingest import source_key
from storefunnel.schema import CLEAN_SCHEMA
from storefunnel.session import output_path
from storefunnel.sources.events import table_path
from storefunnel.sources.text import read_accepted
from storefunnel.streaming import jobs, reminders


def single_table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly one Parquet table file; file streams read folders or globs."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def table_location(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` keeps its table and progress over ``store_events`` as it is now: another file, another place."""
    file = spark.read.format("binaryFile").load(table_path(data_dir, "store_events"))
    versions = file.select("path", "length", F.unix_millis("modificationTime").alias("time")).collect()
    return output_path(spark, "streams", job, source_key(repr(sorted(map(tuple, versions)))))


def _locations(spark: SparkSession, job: str, source: str, location: str | None) -> tuple[str, str]:
    base = location or output_path(spark, "streams", job, source_key(source))
    return f"{base}/table", f"{base}/checkpoint"


def stream_ingest_events_from(
    spark: SparkSession, source: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cleaned events appended by a stream over raw event files arriving at ``source``.

    ``location`` holds the table and the saved progress; by default one
    location per input under the shared folder, so a rerun resumes.
    """
    table, checkpoint = _locations(spark, "clean_events", source, location)
    jobs.run(jobs.start_clean_ingest(spark, source, table, checkpoint, max_files_per_trigger))
    return spark.read.schema(CLEAN_SCHEMA).parquet(table)


def stream_ingest_events(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = location or table_location(spark, data_dir, "clean_events")
    return stream_ingest_events_from(spark, single_table_glob(data_dir, "store_events"), location)


# Funnel aggregates a stream can keep current: (streaming counts, rates added to each result).
CURRENT_REPORTS = {
    "category_conversion": (jobs.category_counts, jobs.category_rates),
    "price_conversion": (jobs.price_band_counts, jobs.price_band_rates),
    "brand_engagement": (jobs.brand_counts, jobs.brand_totals),
}


def current_report_from(
    spark: SparkSession,
    source: str,
    report: str,
    location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep one of :data:`CURRENT_REPORTS` current over raw event files arriving at ``source``."""
    counts, finish = CURRENT_REPORTS[report]
    table, checkpoint = _locations(spark, report, source, location)
    jobs.run(jobs.start_current_aggregate(spark, source, table, checkpoint, counts, finish, max_files_per_trigger))
    return jobs.read_current_aggregate(spark, table)


def _current_report(spark: SparkSession, data_dir: str, report: str, location: str | None) -> DataFrame:
    location = location or table_location(spark, data_dir, report)
    return current_report_from(spark, single_table_glob(data_dir, "store_events"), report, location)


def stream_category_conversion(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    return _current_report(spark, data_dir, "category_conversion", location)


def stream_price_conversion(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    return _current_report(spark, data_dir, "price_conversion", location)


def stream_brand_engagement(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    return _current_report(spark, data_dir, "brand_engagement", location)


def cart_reminders_from(
    spark: SparkSession, source: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Products left in the carts of users who have been idle for a day, followed over raw event files arriving at ``source``."""
    table, checkpoint = _locations(spark, "cart_reminders", source, location)
    jobs.run(reminders.start_cart_reminders(spark, source, table, checkpoint, max_files_per_trigger))
    return reminders.read_cart_reminders(spark, table)


def stream_cart_reminders(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = location or table_location(spark, data_dir, "cart_reminders")
    return cart_reminders_from(spark, single_table_glob(data_dir, "store_events"), location)


def stream_event_text_ingest_from(
    spark: SparkSession, landing: str, fmt: str = "csv", location: str | None = None
) -> DataFrame:
    """Type the raw text files arriving in ``landing``; returns the typed rows so far.

    The table at ``<location>/events`` also has the rejected rows; ``read_rejected`` returns them.
    """
    base = location or output_path(spark, "streams", "event_text", source_key(landing))
    jobs.run(jobs.start_text_ingest(spark, landing, f"{base}/events", f"{base}/events_checkpoint", fmt))
    return read_accepted(spark, f"{base}/events")
