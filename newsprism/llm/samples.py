"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(modulus: int, name: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``modulus``: a fixed fold for every document; null ids are in fold -1."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % modulus, F.lit(-1))


def labelled_texts(documents: DataFrame, labels: DataFrame, training: Column, per_class: int) -> pa.Table:
    """Texts and labels of at most ``per_class`` training documents of label 0 and as many of label 1.

    ``labels`` has ``doc_id`` and ``label``; ``training`` is a condition on
    ``doc_id``. Rows are taken in the order of a hash of the id, so the same
    tables give the same sample.
    """
    known = labels.where(F.col("label").isin(0, 1) & training).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(*order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").toArrow()
    return found.sort_by("doc_id").select(["label", "text"])
