"""Typing of raw CSV text events, with a quarantine for malformed rows.

A headed CSV export arrives as nine text columns. Typing happens in one
projection of built-in expressions (pattern checks and ``try_`` casts), so it
runs inside whole-stage code generation with no Python per row and no shuffle.

Rules, applied to every row:

* Header lines repeated inside the data (every field equal to its column
  name) are dropped; they are neither accepted nor rejected.
* Each field is trimmed of surrounding white space, and empty text becomes
  NULL. Other text, including ``NA``, ``null`` and ``None``, stays text with
  its case.
* A non-NULL field must fit its type: ``event_time`` reads
  ``YYYY-MM-DD HH:MM:SS UTC`` and is a real time; ``product_id``,
  ``category_id`` and ``user_id`` are an optional ``-`` and digits within the
  64-bit range; ``price`` is an optional ``-``, digits, and an optional ``.``
  with digits. NULLs pass.
* A row with any failing field is rejected, with the first failing column in
  the order event_time, product_id, category_id, price, user_id. Rejected rows
  keep their fields exactly as they arrived.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.schema import RAW_COLUMNS, RAW_SCHEMA, TEXT_SCHEMA
from storefunnel.sources.events import parse_time_text

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# White space trimmed from both ends of a field: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

# Order in which failing columns are reported.
CHECKED_COLUMNS = ("event_time", "product_id", "category_id", "price", "user_id")

_TYPES = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}

# The table that a text ingest writes, with a folder each for accepted and rejected
# rows. Rejected rows keep their fields as they arrived in ``arrived``.
TYPED_SCHEMA = T.StructType(
    [
        *RAW_SCHEMA.fields,
        T.StructField("arrived", TEXT_SCHEMA),
        T.StructField("reject_column", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def clean_field(c: Column | str) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(col, F.lit(WHITE_SPACE)), F.lit(""))


def _typed(name: str, text: Column) -> Column:
    kind = _TYPES[name]
    if name == "event_time":
        return parse_time_text(text)
    if kind == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if kind == "double":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return text


def is_header(columns: tuple[str, ...] = RAW_COLUMNS) -> Column:
    """True for a header line repeated inside the data."""
    every_field = functools.reduce(lambda a, b: a & b, [clean_field(c) == F.lit(c) for c in columns])
    return F.coalesce(every_field, F.lit(False))


def type_event_text(text: DataFrame) -> DataFrame:
    """Add typed columns (``t_<name>``) and ``reject_column`` to raw text rows.

    Header lines are removed. ``reject_column`` is NULL for an accepted row.
    """
    trimmed = {c: clean_field(c) for c in RAW_COLUMNS}
    typed = {f"t_{c}": _typed(c, trimmed[c]) for c in RAW_COLUMNS}
    rows = text.where(~is_header()).withColumns(typed)
    first_failure = F.lit(None).cast("string")
    for c in reversed(CHECKED_COLUMNS):
        failed = trimmed[c].isNotNull() & F.col(f"t_{c}").isNull()
        first_failure = F.when(failed, F.lit(c)).otherwise(first_failure)
    return rows.withColumn("reject_column", first_failure)


def accepted_events(typed: DataFrame) -> DataFrame:
    """Accepted rows with the nine raw columns typed as in the raw event schema."""
    return typed.where(F.col("reject_column").isNull()).select(
        *[F.col(f"t_{c}").cast(_TYPES[c]).alias(c) for c in RAW_COLUMNS]
    )


def rejected_events(typed: DataFrame) -> DataFrame:
    """Rejected rows with their original text fields and the first failing column."""
    return typed.where(F.col("reject_column").isNotNull()).select(*RAW_COLUMNS, "reject_column")


def parse_event_text(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw text rows into (accepted typed rows, rejected rows)."""
    typed = type_event_text(text)
    return accepted_events(typed), rejected_events(typed)


def typed_table(text: DataFrame) -> DataFrame:
    """Raw text rows in the form of :data:`TYPED_SCHEMA`, to be written with ``accepted`` as the partition."""
    accepted = F.col("reject_column").isNull()
    return type_event_text(text).select(
        *[F.col(f"t_{c}").cast(_TYPES[c]).alias(c) for c in RAW_COLUMNS],
        F.when(~accepted, F.struct(*RAW_COLUMNS)).alias("arrived"),
        "reject_column",
        accepted.alias("accepted"),
    )


def read_accepted(spark: SparkSession, table: str) -> DataFrame:
    """Accepted rows of a written :func:`typed_table`, as :func:`accepted_events` returns them."""
    return spark.read.schema(TYPED_SCHEMA).parquet(table).where("accepted").select(*RAW_COLUMNS)


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Rejected rows of a written :func:`typed_table`, as :func:`rejected_events` returns them."""
    return spark.read.schema(TYPED_SCHEMA).parquet(table).where("not accepted").select("arrived.*", "reject_column")
