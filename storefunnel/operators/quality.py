"""Data-quality checks on raw event tables.

These answer "what will cleaning do to this table?" before it runs: missing
values and distinct values per column, how many rows each cleaning step
keeps, and whether a table has the columns the analyses read.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.operators.cleaning import is_complete
from storefunnel.schema import ANALYSIS_COLUMNS, CLEAN_COLUMNS


def _column_profile(raw: DataFrame, name: str) -> DataFrame:
    kinds = dict(raw.dtypes)
    groups = raw.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    is_nan = F.isnan("value") if kinds[name] in ("double", "float") else F.lit(False)
    return groups.agg(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(is_nan, F.col("n"))), F.lit(0)).cast("bigint").alias("nan_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def raw_event_quality_report(raw: DataFrame) -> DataFrame:
    """One row per column: NULLs, NaNs, distinct non-NULL values and the table's row count.

    NaN counts as one distinct value and text compares exactly. Each column
    is grouped on its own values: the scan reads only that column, rows are
    counted per value inside each task before the shuffle, and the NULL, NaN
    and distinct counts all come from those per-value counts. Together the
    columns read the table once, and no row is copied per column.
    """
    return functools.reduce(DataFrame.unionByName, [_column_profile(raw, name) for name in raw.columns])


def duplicate_event_report(raw: DataFrame, kept: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Rows that survive each cleaning step, in one row.

    ``total_rows``; ``distinct_rows`` over all columns (NULL equals NULL, NaN
    equals NaN); ``complete_rows`` (no NULL, no NaN); ``complete_distinct_rows``;
    ``cleaned_rows`` (distinct kept columns among complete rows); and
    ``merged_rows``, complete distinct rows that cleaning folds together because
    they differ only in dropped columns.

    Both groupings aggregate partially inside each task before they shuffle,
    so a row repeated a huge number of times (or one action logged for many
    users) reaches the shuffle at most once per task.
    """
    columns = raw.columns
    complete = is_complete(raw)
    rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("complete", complete)
    per_kept = rows.groupBy(*kept).agg(
        F.sum("n").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0)).alias("complete_n"),
        F.count_if("complete").alias("complete_distinct"),
        F.max(F.col("complete").cast("int")).alias("any_complete"),
    )
    totals = per_kept.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("complete_n"), F.lit(0)).cast("bigint").alias("complete_rows"),
        F.coalesce(F.sum("complete_distinct"), F.lit(0)).cast("bigint").alias("complete_distinct_rows"),
        F.count_if(F.col("any_complete") == 1).alias("cleaned_rows"),
    )
    return totals.withColumn("merged_rows", F.col("complete_distinct_rows") - F.col("cleaned_rows"))


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("required_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def event_schema_check(
    spark: SparkSession, tables: Mapping[str, DataFrame], required: Mapping[str, str] = ANALYSIS_COLUMNS
) -> DataFrame:
    """Compare each table's schema with the columns the analyses need. No rows are read.

    One row per table and required column: the required type, the type found
    (lower case, NULL when absent) and whether they match.
    """
    rows = []
    for table, df in tables.items():
        found = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
        for name, kind in required.items():
            rows.append((table, name, kind, found.get(name), found.get(name) == kind))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
