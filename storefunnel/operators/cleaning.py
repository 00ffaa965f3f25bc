"""Cleaning of raw store events.

Cleaning is three steps in a fixed order: drop incomplete rows, drop the
identifier columns, then drop repeated rows. The order changes the result: a
row with a missing session is dropped even though the session column goes away
afterwards, and two users' otherwise identical actions become one row.

Deduplication is the only shuffle that grows with the raw input. Spark plans it
as a partial aggregate per task (repeats placed close together collapse before
the shuffle) followed by a hash exchange on all kept columns. The event time is
part of the key, so even a product with a third of all rows spreads evenly.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefunnel.schema import IDENTIFIER_COLUMNS


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when none of ``subset`` (default: all columns) is NULL or a floating-point NaN."""
    kinds = dict(df.dtypes)
    checks = []
    for name in subset or df.columns:
        checks.append(F.col(name).isNotNull())
        if kinds[name] in ("double", "float"):
            checks.append(~F.isnan(name))
    return functools.reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating-point column, in any of ``subset``.

    With no subset every column is checked. The checks are plain predicates,
    so the NULL tests reach the Parquet reader as pushed filters.
    """
    return df.where(is_complete(df, subset))


def drop_identifiers(df: DataFrame, names: Sequence[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Remove identifier columns; absent names are ignored."""
    return df.drop(*names)


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row per distinct combination of all columns."""
    return df.dropDuplicates()


def clean_events(raw: DataFrame, identifiers: Sequence[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop incomplete rows, then the identifier columns, then repeated rows.

    Text is kept exactly as stored, and a brand spelled ``NA`` is a value, not
    a missing one. Zero and negative prices stay.
    """
    return deduplicate(drop_identifiers(drop_incomplete(raw), identifiers))
