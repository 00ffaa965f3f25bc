"""Column expressions used by the funnel analyses.

Every function returns a ``Column`` built from Spark's own functions, so the
arithmetic runs inside whole-stage code generation and never calls Python per
row. Divisions are guarded: ANSI mode raises on a zero divisor, even for doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefunnel.schema import PRICE_EDGES, PRICE_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_level_category(code: Column | str) -> Column:
    """The category path up to its first dot; the whole path if it has none.

    ``a.b.c`` gives ``a``, ``kids`` gives ``kids`` and ``.a`` gives the empty string.
    """
    return F.substring_index(_col(code), ".", 1)


def price_range(
    price: Column | str,
    edges: Sequence[float] = PRICE_EDGES,
    labels: Sequence[str] = PRICE_LABELS,
) -> Column:
    """Label a price with its band.

    Bands are right-closed: a price equal to an edge belongs to the band below
    it, a negative price to the first band and anything above the last edge to
    the open top band. A NULL or NaN price has no band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("price bands need one more label than edges")
    p = _col(price)
    expr = F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(p <= F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(label: Column | str, labels: Sequence[str] = PRICE_LABELS) -> Column:
    """The 1-based position of a band label in price order (0 for an unknown label)."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), _col(label))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def zero_to_null(x: Column | str) -> Column:
    """Turn a zero into NULL, as a missing denominator."""
    return F.nullif(_col(x), F.lit(0))


def proportion_error(p: Column | str, n: Column | str, z: float = 1.0) -> Column:
    """Binomial standard error ``z * sqrt(p (1 - p) / n)`` of a proportion.

    0 when ``n`` is 0, and NULL when ``p`` exceeds 1 (the root of a negative
    number): a rate of carts over views is not a proportion when carts
    outnumber views.
    """
    p, n = _col(p), _col(n)
    return (
        F.when(n == 0, F.lit(0.0))
        .when(p > 1, F.lit(None).cast("double"))
        .otherwise(F.lit(float(z)) * F.sqrt(p * (F.lit(1.0) - p) / n.cast("double")))
    )


def percent(x: Column | str) -> Column:
    """A ratio in percent."""
    return _col(x) * F.lit(100.0)


def bounds(rate: Column | str, error: Column | str) -> tuple[Column, Column]:
    """Lower and upper bounds one error away from a rate, not clipped."""
    r, e = _col(rate), _col(error)
    return r - e, r + e


def abandonment(carts: Column | str, purchases: Column | str) -> Column:
    """``(carts - purchases) / carts``; NULL without carts, negative when purchases exceed carts."""
    c, p = _col(carts), _col(purchases)
    return ratio(c - p, c)


def abandonment_or_zero(carts: Column | str, purchases: Column | str) -> Column:
    """As :func:`abandonment`, but 0 when there are no carts."""
    c, p = _col(carts), _col(purchases)
    return ratio_or_zero(c - p, c)


def abandonment_pct(carts: Column | str, purchases: Column | str) -> Column:
    """``100 * (carts - purchases) / carts``; NULL without carts, not clamped."""
    c, p = _col(carts), _col(purchases)
    return F.try_divide(F.lit(100.0) * (c - p).cast("double"), c.cast("double"))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when the whole is 0."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def floor_zero(x: Column | str) -> Column:
    """Clamp negative values to 0; a NULL also becomes 0."""
    return F.greatest(_col(x), F.lit(0.0))


def engagement(views: Column | str, purchases: Column | str) -> Column:
    """Engagement counts views and purchases; carts do not count."""
    return _col(views) + _col(purchases)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def label_count(label: str, column: str = "event_type") -> Column:
    """Number of rows whose ``column`` equals ``label`` exactly: 0, never NULL."""
    return F.count_if(F.col(column) == F.lit(label))
