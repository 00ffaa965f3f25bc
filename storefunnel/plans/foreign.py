"""Jobs over events cleaned by another engine.

Another engine's cleaning of the store's events can arrive as Parquet on an
object store: a text event time, an extra stored row index, and repeats
between its runs. These jobs read such tables by column name (path or glob),
analyse them as stored, export a report as headed CSV, read that report back,
and reconcile the other engine's conversion with this library's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefunnel.operators import analyses, reports
from storefunnel.plans import funnel_reports
from storefunnel.plans.ingest import source_key
from storefunnel.session import run_path
from storefunnel.sources.events import read_foreign_clean_events as read_foreign
from storefunnel.sources.events import read_report, table_path, write_report

FOREIGN_EVENTS = "foreign_clean_events"


def foreign_events_path(data_dir: str) -> str:
    return table_path(data_dir, FOREIGN_EVENTS)


def read_foreign_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other engine's cleaned events in the cleaned-events schema, repeats kept."""
    return read_foreign(spark, foreign_events_path(data_dir))


def category_conversion_at(spark: SparkSession, uri: str) -> DataFrame:
    """Category conversion over cleaned events stored at ``uri`` (a path, URI or glob), as stored."""
    return analyses.category_conversion(read_foreign(spark, uri, ["event_type", "category_code"]))


def category_conversion_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_conversion_at(spark, foreign_events_path(data_dir))


def price_conversion_export_to(spark: SparkSession, uri: str, target: str) -> DataFrame:
    """Price-band conversion without zero fill over the events at ``uri``, written as headed CSV.

    Replaces the folder at ``target`` and returns the report read back from
    all of its part files, exactly as exported.
    """
    write_report(analyses.price_conversion_unfilled(read_foreign(spark, uri, ["event_type", "category_code", "price"])), target)
    return read_report(spark, target)


def _export_path(spark: SparkSession, data_dir: str, job: str) -> str:
    # A new location for each run: the DataFrame that an earlier run returned still reads its own files.
    return run_path(spark, job, source_key(foreign_events_path(data_dir)))


def price_conversion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_conversion_export_to(
        spark, foreign_events_path(data_dir), _export_path(spark, data_dir, "price_conversion_export")
    )


def export_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price-band report, read every part file back and summarise the rate per band."""
    target = _export_path(spark, data_dir, "export_band_trend")
    price_conversion_export_to(spark, foreign_events_path(data_dir), target)
    return reports.price_band_trend(read_report(spark, target))


def conversion_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category conversion of this cleaning beside that of the other engine."""
    local = analyses.category_rates(funnel_reports.clean_events(spark, data_dir))
    cloud = analyses.category_rates(read_foreign(spark, foreign_events_path(data_dir), ["event_type", "category_code"]))
    return analyses.conversion_reconciliation(local, cloud)
