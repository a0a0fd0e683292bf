"""Splitting labelled documents into a part to learn from and a part held out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids (by CRC-32 of the id as text) that models never learn from; false for NULL."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int) -> pd.DataFrame:
    """At most ``per_label`` whole texts of each label, picked by a hash of their ids, as ``text`` and ``label``.

    Ids are picked first, so only the picked documents' texts are moved. Held-out
    documents, NULL labels and NULL texts are left out.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    # Each label's first ids by hash: a small top list per hash slice, then the top of those.
    slices = known.where(~held_out(F.col("doc_id"))).withColumn("order", F.xxhash64("doc_id")).withColumn("slice", F.pmod("order", F.lit(64)))
    by_slice = Window.partitionBy("label", "slice").orderBy("order", "doc_id")
    few = slices.withColumn("place", F.row_number().over(by_slice)).where(F.col("place") <= -(-per_label // 64) * 2)
    picked = few.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id"))).where(F.col("place") <= per_label)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    found = texts.join(F.broadcast(picked.select("doc_id", "label", "order")), "doc_id").toPandas()
    return found.sort_values(["order", "doc_id", "text"]).reset_index(drop=True)[["text", "label"]]
