"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept and the folder with the other tables, and returns the
documents to go on with. ``run`` writes every step's result to shared storage and
reads it back, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import find_contamination
from sluice.llm.exact_dedup import without_copies
from sluice.llm.jaccard_join import find_near_copies
from sluice.llm.mixing import mix_sources
from sluice.llm.tables import read_table, small_side, staged, without_ids
from sluice.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the folder's labels finds toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents that differ in white space at most."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies; rows without an id stay."""
    found = find_near_copies(docs)
    return without_ids(docs, staged(found.where("doc_id != component_id"), "near_copies"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a good part of; rows without an id stay."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return without_ids(docs, staged(found.where("contaminated AND doc_id IS NOT NULL"), "contaminated"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares; ``copy`` numbers the repeats.

    Rows that share an id are repeated alike, and rows without one are used once.
    """
    copies = mix_sources(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    changed = staged(copies.where("copies != 1"), "copies")
    used = docs.drop("copies", "copy").join(small_side(changed, 64), "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return used.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
