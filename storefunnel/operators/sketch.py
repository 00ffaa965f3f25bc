"""Heavy hitters in bounded memory with Spark's frequent-items sketch.

``approx_top_k`` keeps a frequent-items sketch (Misra-Gries family, as in
Apache DataSketches) of at most ``max_items_tracked`` counters per task, and
merges the sketches of all tasks. Memory per task and the data shuffled are
bounded by the sketch size, whatever the number of distinct items, and all of
it runs in the JVM.

Error: each reported count is within ``3.5 * N / m`` of the true count, where
``N`` is the number of rows and ``m`` the sketch's map size, a power of two no
smaller than the largest power of two at or below ``max_items_tracked``. For
the default 10,000 tracked items that is below ``0.00043 * N``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_error(max_items_tracked: int) -> float:
    """Upper bound on the error of a count, as a share of all rows."""
    return 3.5 / (2 ** int(math.floor(math.log2(max_items_tracked))))


def frequent_items(
    df: DataFrame,
    column: str,
    support: float = 0.01,
    epsilon: float = 0.001,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Items whose share of the rows may reach ``support``, with estimated counts.

    Returns ``(item, estimate, rows)``. Every item with a true count of at
    least ``support * rows`` is present; no item below
    ``(support - 2 * epsilon) * rows`` is; each estimate is within
    ``epsilon * rows`` of the true count. NULL items are not counted.
    """
    if sketch_error(max_items_tracked) > epsilon:
        raise ValueError(f"{max_items_tracked} tracked items cannot give an error of {epsilon}")
    if not 0 < 2 * epsilon < support:
        raise ValueError("need 0 < 2 * epsilon < support")
    k = min(max_items_tracked, math.floor(1.0 / (support - 2 * epsilon)) + 1)
    items = df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    summary = items.agg(
        F.expr(f"approx_top_k(item, {k}, {max_items_tracked})").alias("top"),
        F.count(F.lit(1)).alias("rows"),
    )
    found = summary.select(F.inline("top"), "rows")
    return found.where(F.col("count") >= F.lit(support - epsilon) * F.col("rows")).select(
        "item", F.col("count").alias("estimate"), "rows"
    )
