"""How likely users are to purchase soon, learned from what earlier users did next.

A logistic regression learns from an earlier week: what users had done before
it, and whether they purchased in it. The same description of users at the
cutoff then gives their score. Counts are taken per week of history, so that
users described after a longer history compare with those learned from.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefunnel.schema import CART, PURCHASE, VIEW
from storefunnel.sources.events import written

# Times are counted in seconds, so that no change of the clock makes a week longer or shorter.
DAY = 86_400.0
WEEK = 7 * DAY


def seconds() -> Column:
    return F.unix_micros("event_time") / 1_000_000


def behaviour(cutoff: float, start: float) -> dict[str, Column]:
    """Aggregates that describe a user by the rows from ``start`` up to ``cutoff``: counts per week, and how recent the last row is."""
    time = seconds()
    spans = {"day": cutoff - DAY, "week": cutoff - WEEK, "all": min(start, cutoff - WEEK)}
    kinds = {"rows": F.lit(True)} | {label: F.col("event_type") == label for label in (VIEW, CART, PURCHASE)}
    result = {}
    for span, since in spans.items():
        for kind, chosen in kinds.items():
            n = F.count_if(chosen & (time <= cutoff) & (time >= since))
            result[f"{kind}_{span}"] = F.log1p(n * (WEEK / (cutoff - since)))
    result["days_since"] = F.log1p((cutoff - F.max(F.when(time <= cutoff, time))) / DAY)
    return result


def purchase_propensity(events: DataFrame) -> DataFrame:
    """Users known a week before the latest event: whether they ``purchased`` in that week, and the ``score`` they had before it.

    The score is a probability. Where the earlier week has no purchaser, or
    nobody but purchasers, every user gets that week's (smoothed) share of purchasers.
    """
    time = seconds()
    start, end = events.agg(F.min(time), F.max(time)).first()
    if end is None:
        return events.select("user_id", F.lit(False).alias("purchased"), F.lit(0.0).alias("score")).limit(0)
    bought = F.col("event_type") == PURCHASE
    cutoffs = {"learn": end - 2 * WEEK, "score": end - WEEK}
    described = []
    for name, cutoff in cutoffs.items():
        numbers = behaviour(cutoff, start)
        later = F.count_if(bought & (time > cutoff) & (time <= cutoff + WEEK)) > 0
        known = F.count_if(time <= cutoff) > 0
        described.append(F.struct(known.alias("known"), later.alias("purchased"), *[v.alias(k) for k, v in numbers.items()]).alias(name))
    users = written(events.where("user_id is not null").groupBy("user_id").agg(*described), "user_behaviour")
    learn, score = (users.where(f"{name}.known").select("user_id", f"{name}.*") for name in cutoffs)
    n, purchasers = learn.agg(F.count("*"), F.count_if("purchased")).first()
    if not 0 < purchasers < n:
        return score.select("user_id", "purchased", F.lit((purchasers + 1) / (n + 2)).alias("score"))
    vectors = VectorAssembler(inputCols=list(numbers), outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(learn).withColumn("label", F.col("purchased").cast("double")))
    scored = model.transform(vectors.transform(score))
    return scored.select("user_id", "purchased", vector_to_array("probability")[1].alias("score"))
