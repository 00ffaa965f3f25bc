"""Mixing sources of documents to target weights.

Every source gets a number of words to give to the mix: its weight's share of
all words, but at most a few times what it has. The words are dealt out in
blocks of equal length by the Sainte-Laguë method: the next block goes to the
source with the highest quotient of its target by 1, 3, 5, ... A source's blocks
are then dealt to its shards in the same way, and every shard takes them from
its documents in a seeded random order, from the start again once all are used.

A source has more shards the larger it is, and so do shards documents, both in
proportion to the square root. So no task orders more than a small part of a
source, and none deals blocks to very many shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefunnel.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
# A source of n words has about the square root of n / SHARD_WORDS shards.
SHARD_WORDS = 1000


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text; a missing text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"))


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) and the ``target`` of each, in words.

    The targets add up to all sources' words. None is above ``most_repeats``
    times its source's size; what a source cannot give is shared by the others,
    by weight. A source without a positive weight gets nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    limit = F.col("source_size") * most_repeats
    everything = Window.partitionBy(F.lit(0))
    # Sources reach their limits in this order as the words for each unit of weight rise.
    earlier = everything.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    weighed = sources.withColumns({"weight": weight, "limit": limit, "total": F.sum("source_size").over(everything)})
    some = weighed.where("weight > 0").withColumn("level", left / F.nullif(open_weight, F.lit(0.0)))
    some = some.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
    none = weighed.where("weight = 0").withColumns({"level": F.lit(0.0), "target": F.lit(0.0)})
    return some.unionByName(none).drop("limit", "total", "level")


def apportion(parties: DataFrame, group: Sequence[str], party: Sequence[str]) -> DataFrame:
    """``parties`` and the ``quota`` of each: its part of its group's ``seats``, by ``votes``, with the Sainte-Laguë method.

    The result is that of giving out seat after seat to the party with the
    highest quotient. Far fewer quotients are compared: rounding can move a
    party from its exact share only by its part of half the number of parties,
    so seats below that are certain.
    """
    own = Window.partitionBy(*group)
    share = F.coalesce(F.col("votes") / F.nullif(F.sum("votes").over(own), F.lit(0)), F.lit(0.0))
    parties = parties.withColumns({"share": share, "slack": share * F.count("*").over(own) / 2 + 1})
    parties = parties.withColumn("certain", F.greatest(F.floor(F.col("share") * F.col("seats") - F.col("slack")), F.lit(0)))
    parties = parties.withColumn("open", F.col("seats") - F.sum("certain").over(own))
    possible = F.ceil(F.col("share") * F.col("seats") + F.col("slack"))
    quotients = parties.select("*", F.explode(F.sequence(F.col("certain") + 1, possible)).alias("seat"))
    quotient = F.col("votes") / (2 * F.col("seat") - 1)
    place = F.row_number().over(own.orderBy(quotient.desc(), *party, "seat"))
    won = quotients.withColumn("won", place <= F.col("open"))
    counted = won.groupBy(*group, *party).agg((F.first("certain") + F.count_if("won")).alias("quota"))
    return parties.drop("share", "slack", "certain", "open").join(counted, [*group, *party])


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, block_words: int = 16, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document, for sources mixed by ``weights`` (``source``, ``weight``).

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target`` (both of the source, in words) and
    ``taken``, at most ``most_repeats`` times the size. The mix holds the whole
    text ``taken div size`` times and then its first ``taken % size`` words.
    The same documents and ``seed`` always give the same mix.

    Missing sources are a source of their own; a source that ``weights`` lacks
    gives nothing. Missing and empty texts have size 0. Rows with equal or
    missing ``doc_id`` are documents of their own. Other columns are left out.
    """
    sizes = saved(document_sizes(docs), "document_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.select(F.col("source").alias("weighed"), "weight"), F.col("source").eqNullSafe(F.col("weighed")), "left")
    sources = source_targets(sources.drop("weighed"), most_repeats)
    all_sources = Window.partitionBy(F.lit(0))
    sources = sources.select(
        "source",
        "source_size",
        "target",
        F.lit(0).alias("mix"),
        F.row_number().over(all_sources.orderBy("source")).alias("number"),
        F.col("target").alias("votes"),
        F.round(F.sum("target").over(all_sources) / block_words).cast("bigint").alias("seats"),
        F.ceil(F.sqrt((F.col("source_size") + 1) / SHARD_WORDS)).alias("shards"),
    )
    sources = saved(apportion(sources, ["mix"], ["number"]).drop("mix", "votes", "seats"), "source_quotas")

    own = sources.withColumnRenamed("source", "own")
    dealt = sizes.join(own, F.col("source").eqNullSafe(F.col("own"))).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))
    shards = dealt.groupBy("number", "shard").agg(F.sum("size").alias("votes"), F.first("quota").alias("seats"))
    quotas = saved(apportion(shards, ["number"], ["shard"]).select("number", "shard", F.col("votes").alias("words"), F.col("quota").alias("blocks")), "shard_quotas")

    shuffled = Window.partitionBy("number", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    taken = F.least(F.col("blocks") * block_words, F.col("words") * most_repeats)
    start = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.least(F.col("size"), F.expr("asked % words") - F.col("start")), F.lit(0))
    placed = dealt.join(quotas, ["number", "shard"]).withColumns({"asked": taken, "start": start})
    amount = F.when(F.col("size") > 0, F.expr("asked div words") * F.col("size") + part).otherwise(0)
    return placed.select("doc_id", "source", "size", "source_size", "target", amount.cast("bigint").alias("taken"))


def repeating_weights(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight`` of all sources of ``docs``: ``weights`` in turn, by code point, missing sources last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().select("source", F.get(values, place % len(weights)).alias("weight"))
