"""Labelled documents for training a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that a classifier learns from at most.
SAMPLE = 6000


def held_out() -> Column:
    """The third of the ids that no classifier learns from. A missing id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def sample_labels(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> DataFrame:
    """``docs`` with ``label``, for ``size`` labelled documents at most, none of them held out.

    They are the first by a hash of the id, so reruns agree. A document that is labelled twice counts once,
    with the larger label. The broadcast side has ``size`` rows at most.
    """
    chosen = labels.where(~held_out() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("_label")).where("_label is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", "label")
