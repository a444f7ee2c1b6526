"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: str, most: int) -> DataFrame:
    """``text, label`` of about ``most`` labelled documents at most, chosen by a hash of their ids.

    ``train`` says, over ``doc_id``, whose labels may be learned.  A document with
    several labels takes the largest; null labels are left out.
    """
    known = (labels.where(f"{label} is not null and doc_id is not null").where(train)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").alias("label"))
