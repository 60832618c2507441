"""Bounded, reproducible training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.tables import saved


def training_sample(docs: DataFrame, labels: DataFrame, label: str, trained_on: Column,
                    most: int) -> DataFrame:
    """Up to ``most`` labelled documents as ``(doc_id, text, label)``, in order of a hash of the id.

    Only labels where ``trained_on`` holds are read. The ids are few enough to broadcast, so
    the documents are filtered where they lie.
    """
    chosen = (labels.filter(trained_on & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-documents")
