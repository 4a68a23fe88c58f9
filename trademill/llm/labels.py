"""Labelled example documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.llm.gathering import sample_per_class


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``text`` and ``label`` of about ``per_class`` labelled documents of each class.

    Documents without a label, and those whose labels contradict each other, are no examples.
    """
    agreed = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where(F.col("label") == F.col("most"))
        .drop("most")
    )
    chosen = sample_per_class(agreed, "label", F.col("key"), per_class)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "key")  # about per_class rows a class
