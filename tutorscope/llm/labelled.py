"""Labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents that ``learn`` marks.

    They are drawn by a hash of their id, so reruns agree. Only the drawn ids are
    broadcast; texts stay where they are read. A document with several labels has the largest.
    """
    drawn = (
        labels.where(learn & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
