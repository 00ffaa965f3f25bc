"""Intermediate tables in the shared folder, and sets of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefunnel.session import run_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Later steps read the written files instead of repeating the work, and a
    lost executor costs only the tasks that it was running.
    """
    spark = df.sparkSession
    path = run_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a`` and ``b``), the smallest node that it is linked to.

    Returns ``node`` and ``root``. Alternates two steps until nothing changes:
    every node passes its smallest neighbour to its larger neighbours, then to
    its smaller ones. The number of rounds grows with the logarithm of the
    longest chain of links, the edges never grow in number, and a node with
    very many links is a row in a join, never one task's group.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(smaller.union(least).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
