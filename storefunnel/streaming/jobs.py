"""Streaming ingest and always-current funnel reports.

Raw events arrive as files. A stream reads them with a declared schema,
cleans them exactly as the batch job does and either appends the cleaned
rows to a table or keeps a funnel aggregate current.

Exactness across batches: a row that repeats an earlier row (in the same or
any earlier batch, however late it arrives) must add nothing. That needs
state holding every distinct cleaned row ever seen, so no watermark can bound
it. The state is kept in the RocksDB state store, which lives on local disk of
the executors, is checkpointed to the shared folder and is spread over the
shuffle partitions; it grows with the distinct rows, not with memory.

Restarts: every query saves its progress in a checkpoint folder. The Parquet
file sink commits each batch through its own log, and the ``foreachBatch``
sinks here write each batch to a location named by the batch id (or replace a
complete result), so a batch that is run again after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storefunnel.functions.expressions import engagement, proportion_error, ratio, ratio_or_zero
from storefunnel.operators.analyses import BAND_KEYS, with_band_keys
from storefunnel.operators.cleaning import clean_events
from storefunnel.operators.funnel import funnel_counts, only_events
from storefunnel.schema import CART, PURCHASE, RAW_SCHEMA, TEXT_SCHEMA, VIEW
from storefunnel.sources.events import RAW_TEXT_CSV_OPTIONS
from storefunnel.sources.text import typed_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def stateful_settings(spark: SparkSession, state_partitions: int | None):
    """Settings for starting a stateful query, restored once it has started.

    State lives in RocksDB, so large deduplication state spills to disk, and
    each batch checkpoints only its changes rather than whole snapshots. The
    number of state partitions is fixed when a query's checkpoint is created;
    by default it is one per core of the cluster, so every core works on the
    state and no partition is idle. A started query keeps its own copy of the
    settings, so the session is left as it was.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
    }
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def event_stream(
    spark: SparkSession,
    source: str,
    schema: StructType = RAW_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of event files at ``source`` (a folder or glob), read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**RAW_TEXT_CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# Cleaned table -------------------------------------------------------------


def start_clean_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append cleaned events from arriving raw files to the Parquet table at ``table``.

    Incomplete rows are dropped and a row equal in the kept columns to any
    earlier row adds nothing, however late it comes.
    """
    cleaned = clean_events(event_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    with stateful_settings(spark, state_partitions):
        return trigger(writer, available_now).start()


# Current aggregates --------------------------------------------------------


# Results kept in a table of versions; each batch replaces the oldest.
KEPT_VERSIONS = 4


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Add ``df``, a small finished result, to ``table`` as its newest version.

    A version is one file, which appears only once it is complete.
    """
    version = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1)
    version.write.mode("overwrite").parquet(f"{table}/version={batch_id % KEPT_VERSIONS}")


def read_current_aggregate(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete result in ``table``; a batch that is being written is not seen yet."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == (-1 if newest is None else newest)).drop("batch_id", "version")


def start_current_aggregate(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    counts: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``finish(counts(cleaned events))`` current in the table at ``table``.

    ``counts`` is a streaming aggregate kept as state; after every batch its
    complete result (one row per group, small) is added to the table as its
    newest version, with ``finish`` adding the rates; the last few versions are
    kept. Read it with :func:`read_current_aggregate`.
    """
    cleaned = clean_events(event_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (
        counts(cleaned)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_version(finish(batch), table, batch_id))
    )
    with stateful_settings(spark, state_partitions):
        return trigger(writer, available_now).start()


def category_counts(cleaned: DataFrame) -> DataFrame:
    return funnel_counts(cleaned, ["category_code"], (PURCHASE, VIEW))


def category_rates(counts: DataFrame) -> DataFrame:
    return counts.select("category_code", "purchases", "views", ratio("purchases", "views").alias("conversion_rate"))


def price_band_counts(cleaned: DataFrame) -> DataFrame:
    return funnel_counts(with_band_keys(only_events(cleaned, (VIEW, CART))), BAND_KEYS, (VIEW, CART))


def price_band_rates(counts: DataFrame) -> DataFrame:
    rate = ratio_or_zero("carts", "views")
    return counts.select(
        *BAND_KEYS,
        "views",
        "carts",
        rate.alias("conversion_rate"),
        proportion_error(rate, "views").alias("margin_of_error"),
    )


def brand_counts(cleaned: DataFrame) -> DataFrame:
    return funnel_counts(cleaned.where(F.col("brand").isNotNull()), ["brand"])


def brand_totals(counts: DataFrame) -> DataFrame:
    return counts.select(
        "brand", "views", "carts", "purchases", engagement("views", "purchases").alias("total_engagement")
    )


# Text ingest ---------------------------------------------------------------


def start_text_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Type arriving raw text files into the table at ``table``, one folder for each batch.

    Repeats are kept and header lines dropped, as in the batch text ingest.
    Read the result with ``read_accepted`` and ``read_rejected``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        typed_table(batch).write.mode("overwrite").partitionBy("accepted").parquet(f"{table}/batch_id={batch_id}")

    text = event_stream(spark, source, TEXT_SCHEMA, fmt, max_files_per_trigger)
    writer = text.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger(writer, available_now).start()
