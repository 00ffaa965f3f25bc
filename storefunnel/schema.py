"""Schemas, event labels and price bands shared by every job.

The raw event layout is the one a store's event export uses: one row per user
action with nine columns. Cleaning keeps five of them. Declaring both schemas
lets readers skip type inference, which would otherwise cost a full pass over
the input before any work starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# The same nine columns as untyped CSV text, before any type is applied.
TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_COLUMNS])

# Columns that identify a product, category, user or session; cleaning drops them.
IDENTIFIER_COLUMNS = ("product_id", "category_id", "user_id", "user_session")

CLEAN_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name not in IDENTIFIER_COLUMNS])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Funnel event labels, compared exactly.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
FUNNEL_LABELS = (VIEW, CART, PURCHASE)

# Price bands: each band is right-closed at its edge; prices above the last edge
# fall into the open top band. Labels in price order.
PRICE_EDGES = (20.0, 50.0, 100.0, 200.0, 500.0)
PRICE_LABELS = ("0-20", "21-50", "51-100", "101-200", "201-500", "500+")

# Columns and Spark type names that the funnel analyses read.
ANALYSIS_COLUMNS: Mapping[str, str] = {
    "event_type": "string",
    "category_code": "string",
    "brand": "string",
    "price": "double",
}


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming the first missing column.

    Only the schema is inspected, so no Spark job starts.
    """
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"required column {name!r} is missing; found {sorted(present)}")
    return df
