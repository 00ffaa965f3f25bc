"""The bootstrap interval equals a plain-Python computation with the same hash-seeded draws."""

from __future__ import annotations

import math
import struct

import numpy as np
import xxhash
from pyspark.sql import functions as F

from storefunnel.operators.reports import price_band_trend_bootstrap

MASK = (1 << 64) - 1


def _signed(u: int) -> int:
    return u - (1 << 64) if u >= 1 << 63 else u


def spark_xxhash64(*values) -> int:
    """Spark's xxhash64 over ints and strings: each value hashed with the previous hash as seed."""
    h = 42
    for v in values:
        data = struct.pack("<i", v) if isinstance(v, int) else v.encode("utf-8")
        h = _signed(xxhash.xxh64_intdigest(data, seed=h & MASK))
    return h


def test_hash_matches_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit(7), F.lit("21-50"), F.lit(3), F.lit(11)).alias("h")).first()
    assert row.h == spark_xxhash64(7, "21-50", 3, 11)


def weight(chance: float) -> int:
    """The value of a Poisson variable with mean 1 at this point of its distribution."""
    k, below = 0, math.exp(-1)
    while chance >= below:
        k += 1
        below += math.exp(-1) / math.factorial(k)
    return k


def brute_force(cells: dict[str, list[float]], resamples: int, confidence: float, seed: int):
    out = {}
    tail = (1.0 - confidence) / 2.0
    for band, rates in cells.items():
        means = []
        for b in range(1, resamples + 1):
            drawn = [weight(((spark_xxhash64(seed, band, f"c{k}", b) & MASK) >> 11) / 2**53) for k in range(len(rates))]
            if sum(drawn):
                means.append(sum(w * r for w, r in zip(drawn, rates)) / sum(drawn))
        out[band] = (len(rates), float(np.percentile(means, 100 * tail)), float(np.percentile(means, 100 * (1 - tail))))
    return out


def test_bootstrap_equals_brute_force(spark):
    # Made-up category rates per band, with repeats and a single-rate band.
    cells = {
        "0-20": [0.1, 0.25, 0.25, 0.4, 0.05, 0.3],
        "21-50": [0.5, 1.5, 0.0],
        "500+": [0.2],
    }
    df = spark.createDataFrame(
        [(band, f"c{k}", rate) for band, rates in cells.items() for k, rate in enumerate(rates)] + [("101-200", "c0", None)],
        "price_range string, top_level_category string, conversion_rate double",
    )
    trend = price_band_trend_bootstrap(df, 300, 0.9, 5)
    assert "collect_list" not in trend._jdf.queryExecution().toString()
    got = {r.price_range: (r.categories, r.ci_lower, r.ci_upper) for r in trend.collect()}
    want = brute_force(cells, 300, 0.9, 5)
    assert set(got) == set(want)
    for band, (n, lo, hi) in want.items():
        assert got[band][0] == n
        assert abs(got[band][1] - lo) < 1e-12 and abs(got[band][2] - hi) < 1e-12, band
