"""Checks to run on raw and foreign event tables before the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefunnel.operators import quality
from storefunnel.plans.foreign import foreign_events_path
from storefunnel.plans.funnel_reports import store_events
from storefunnel.sources.events import table_path


def raw_event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_event_quality_report(store_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_report(store_events(spark, data_dir))


def event_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and type check of the store's raw and foreign event tables; reads schemas only."""
    tables = {
        "store_events": spark.read.parquet(table_path(data_dir, "store_events")),
        "foreign_clean_events": spark.read.parquet(foreign_events_path(data_dir)),
    }
    return quality.event_schema_check(spark, tables)
