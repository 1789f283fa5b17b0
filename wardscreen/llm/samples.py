"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, label, text)`` of at most ``per_class`` labelled documents for each of 0 and 1.

    The documents with the lowest hashes of their ids are taken, so the choice depends on nothing else.
    Labels other than 0 and 1, labels without a text and null ids are passed over. Only the chosen ids
    are broadcast, never a table that grows.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    labels = labels.where("doc_id is not null").dropDuplicates(["doc_id"])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    bad, good = (labels.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("text is not null").join(F.broadcast(bad.unionByName(good)), "doc_id")
