"""Labelled documents to learn from: a bounded sample, and the split that keeps some documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """True for the documents that nothing is learned from: one in ``folds``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the same on every run: the documents whose ids hash lowest.
    Only it is broadcast, so the documents are read once and never shuffled.
    """
    usable = labels.where(~is_held_out() & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    sample = usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
