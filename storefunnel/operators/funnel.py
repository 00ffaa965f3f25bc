"""Funnel aggregates: conditional counts of event labels per group.

Every funnel question is "derive keys, count each label per group, then do
arithmetic". Counting all labels with ``count_if`` in one aggregate reads the
events once and shuffles once; Spark's partial aggregation sums counts inside
each task first, so a hot key (one product or category with a third of the
rows) sends only one partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefunnel.functions.expressions import label_count, price_range, share_pct, top_level_category
from storefunnel.schema import FUNNEL_LABELS, require_columns

# Count column names for the funnel labels.
COUNT_NAMES: Mapping[str, str] = {"view": "views", "cart": "carts", "purchase": "purchases"}


# In tables of :func:`summed_events`, the number of events that a row stands for.
EVENT_ROWS = "event_rows"


def count_name(label: str) -> str:
    return COUNT_NAMES.get(label, f"{label}_count")


def funnel_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    labels: Sequence[str] = FUNNEL_LABELS,
    names: Sequence[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with a count for each label (0, never NULL).

    ``names`` renames the counts (defaults: ``views``, ``carts``, ``purchases``);
    ``total`` adds a count of all rows of the group under that name. In a
    table of :func:`summed_events`, each row counts as the events it stands for.
    """
    require_columns(df, ["event_type"])
    names = list(names) if names else [count_name(x) for x in labels]
    if EVENT_ROWS in df.columns:
        counts = [F.coalesce(F.sum(F.when(F.col("event_type") == label, F.col(EVENT_ROWS))), F.lit(0)) for label in labels]
        rows = F.sum(EVENT_ROWS)
    else:
        counts, rows = [label_count(label) for label in labels], F.count(F.lit(1))
    aggs = [count.alias(name) for count, name in zip(counts, names)]
    if total:
        aggs.append(rows.alias(total))
    return df.groupBy(*keys).agg(*aggs)


def summed_events(events: DataFrame) -> DataFrame:
    """Cleaned events summed up by category code, brand, event type and price band, to count many reports from.

    The catalog bounds the size of the result, however many events there are.
    ``price`` is the lowest in the row's band, so that it falls into the same band again.
    """
    band = price_range("price").alias("band")
    summed = events.groupBy("category_code", "brand", "event_type", band).agg(F.min("price").alias("price"), F.count("*").alias(EVENT_ROWS))
    return summed.drop("band")


def event_share(df: DataFrame, keys: Sequence[str], label: str, name: str = "share_pct") -> DataFrame:
    """Percentage of each group's rows (of every event type) that carry ``label``."""
    counts = funnel_counts(df, keys, [label], ["hits"], total="rows")
    return counts.select(*keys, share_pct("hits", "rows").alias(name))


def event_counts(df: DataFrame, keys: Sequence[str | Column], name: str = "event_count") -> DataFrame:
    """Long table: rows per group of ``keys``; groups without rows are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def only_events(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep rows whose event type is one of ``labels``; the filter reaches the Parquet scan."""
    require_columns(df, ["event_type"])
    return df.where(F.col("event_type").isin(list(labels)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def fill_zero(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Replace missing counts with 0."""
    return df.fillna(0, subset=list(counts))


def column_or_zero(df: DataFrame, name: str) -> Column:
    """The column ``name``, or a literal 0 when the table has no such column (an unseen label)."""
    return F.col(name) if name in df.columns else F.lit(0).cast("bigint").alias(name)


def drop_inactive(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Drop groups whose counts are all zero."""
    return df.where(F.greatest(*[F.col(c) for c in counts]) > 0)


def key_grid(keys: DataFrame, key: str, labels: Sequence[str], column: str = "event_type") -> DataFrame:
    """Every distinct ``key`` paired with every label.

    Each key row is expanded into one row per label in place, so no join of
    keys with a table of labels is needed.
    """
    return keys.select(key).distinct().select(key, F.explode(F.array(*[F.lit(x) for x in labels])).alias(column))


def densify(grid: DataFrame, counts: DataFrame, on: Sequence[str], value: str = "event_count") -> DataFrame:
    """Counts for every cell of ``grid``: a left join on ``on``, unmatched cells 0."""
    return fill_zero(grid.join(counts, list(on), "left"), [value])


def attach_counts(left: DataFrame, right: DataFrame, on: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Left-join a second aggregate onto a first; cells missing on the right get 0."""
    return fill_zero(left.join(right, list(on), "left"), counts)


def distinct_names(labels: Sequence[object], taken: Sequence[str]) -> list[str]:
    """A column name for each label, NULL as ``null``, that Spark and its file formats tell apart.

    Names are compared without regard to case. A label that meets a name
    already taken gets the first free ending of ``_2``, ``_3`` and so on.
    """
    used, names = {name.lower() for name in taken}, []
    for label in labels:
        base = name = "null" if label is None else str(label)
        ending = 2
        while name.lower() in used:
            name, ending = f"{base}_{ending}", ending + 1
        used.add(name.lower())
        names.append(name)
    return names


def pivot_counts(
    df: DataFrame, keys: Sequence[str], labels: Sequence[str] | None = None, column: str = "event_type"
) -> DataFrame:
    """Wide table: one count column per label, zero-filled, in one aggregate.

    Without ``labels`` the distinct values of ``column`` are found first (a
    small job) and sorted, a NULL value first. Columns are named by
    :func:`distinct_names`, so labels such as ``view`` and ``VIEW`` can be stored side by side.
    """
    if labels is None:
        labels = sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda v: (v is not None, v))
    counts = [
        F.count_if(F.col(column).eqNullSafe(F.lit(label))).alias(name)
        for label, name in zip(labels, distinct_names(labels, keys))
    ]
    if not counts:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*counts)


def category_event_grid(events: DataFrame, labels: Sequence[str] = FUNNEL_LABELS) -> DataFrame:
    """Dense (top-level category, event type) counts, zeros included.

    Every non-NULL top-level category found in rows of any event type gets one
    row per label. The counts come from one aggregate and are unpivoted in
    place, so no grid of keys has to be joined back.
    """
    require_columns(events, ["category_code", "event_type"])
    names = [f"n_{i}" for i in range(len(labels))]
    wide = funnel_counts(
        events.where(F.col("category_code").isNotNull()).withColumn("top_level_category", top_level_category("category_code")),
        ["top_level_category"],
        labels,
        names,
    )
    cells = F.array(
        *[F.struct(F.lit(label).alias("event_type"), F.col(n).alias("event_count")) for label, n in zip(labels, names)]
    )
    return wide.select("top_level_category", F.inline(cells))
