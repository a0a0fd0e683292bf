"""Exact deduplication: a stream of fingerprints against keyed state that never expires.

Documents are fingerprinted once (digest of the text without white space). The
fingerprints stream through a grouped aggregation whose state lives on disk in
RocksDB and has no watermark, so a copy is recognised however late it arrives.
Per digest the state holds the row that stays (its id and the file its content
is in) and the number of rows seen. A shared digest is only a hint: the texts
behind it are compared byte by byte, and texts that differ are kept apart.

Continue with the same ``checkpoint`` to add later documents to the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import ROW, read_table, small_side, staged, with_row_key, without_ids
from sluice.session import new_run_folder

# Session settings while the stream runs. Without preallocation, many small state partitions take little disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` less every blank, tab and line break; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def preferred() -> Column:
    """Aggregate: the row that stays, with the most code points, then the smallest id; rows without an id last."""
    return F.min(F.struct((-F.col("n_chars")).alias("n_chars"), F.isnull("doc_id").alias("no_id"), "doc_id", ROW, "file"))


def accumulate(fingerprints: DataFrame, checkpoint: str) -> DataFrame:
    """Stream staged ``fingerprints`` into the state at ``checkpoint``; returns the state, one row per digest."""
    spark = fingerprints.sparkSession
    files = sorted({f.rsplit("/", 1)[0] for f in fingerprints.inputFiles()})
    if files:
        stream = spark.readStream.schema(fingerprints.schema).parquet(files[0])
        before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            query = (
                stream.groupBy("digest")
                .agg(preferred().alias("first"), F.count(F.lit(1)).alias("group_size"))
                .writeStream.format("noop")
                .outputMode("update")
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint)
    first, size = (f"value.{f.name}" for f in state.schema["value"].dataType.fields)
    return state.select("key.digest", F.col(first).alias("first"), F.col(size).alias("group_size"))


def find_copies(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``keep_file``.

    Texts are equal when they match after removing white space; NULL counts as
    empty. Of each group the row with the most code points stays, of those the one
    with the smallest id. There is one output row per input row; of repeated rows
    one is ``kept``, and rows without an id stay only if no other row of their
    group has as many code points. Other columns are ignored. ``keep_file`` names
    the file that the row that stays was read from, if it came straight from one.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    content = without_white_space(F.col("text"))
    fingerprints = staged(
        with_row_key(
            source.select(
                "doc_id",
                F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
                digest(content).alias("digest"),
                F.input_file_name().alias("file"),
            )
        ),
        "fingerprints",
    )
    checkpoint = f"{new_run_folder(spark, 'exact_dedup')}/state"
    groups = staged(accumulate(fingerprints, checkpoint), "digest_groups")

    shared = groups.where("group_size > 1").select("digest")
    copies = staged(fingerprints.join(small_side(shared, 128), "digest", "left_semi").select("doc_id"), "copies")
    ids = small_side(copies.where("doc_id IS NOT NULL"), 64)
    read_again = source.join(ids, "doc_id", "left_semi").unionByName(source.where("doc_id IS NULL"))
    contents = read_again.select(digest(content).alias("digest"), content.alias("content"))
    # Equal smallest and largest content means that all rows of the digest hold the same bytes.
    differing = staged(
        contents.groupBy("digest").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("digest"),
        "differing_digests",
    )
    if differing.isEmpty():
        matched = fingerprints.join(groups, "digest")
    else:
        texts = with_row_key(source.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), digest(content).alias("digest"), content.alias("content"), F.input_file_name().alias("file")))
        texts = staged(texts.join(differing, "digest", "left_semi"), "differing_texts")
        apart = texts.groupBy("digest", "content").agg(preferred().alias("first"), F.count(F.lit(1)).alias("group_size"))
        matched = (
            fingerprints.join(groups, "digest")
            .join(differing, "digest", "left_anti")
            .unionByName(texts.join(apart, ["digest", "content"]).drop("content"))
        )
    return matched.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"),
        "digest",
        F.col("first.file").alias("keep_file"),
    )


def without_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept."""
    found = staged(find_copies(documents, doc_id, text), "found_copies")
    ids = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    # An id tells which row to drop unless several rows, or none, carry it; those are told apart by text.
    named = documents.where(F.col(doc_id).isNotNull())
    one_row = without_ids(named, staged(ids.where("NOT kept OR rows > 1").select(F.col("doc_id").alias(doc_id)), "settled_ids"), doc_id)
    shared = staged(ids.where("kept AND rows > 1").select("doc_id"), "shared_ids")
    unclear = found.where("kept").join(small_side(shared, 64), "doc_id", "left_semi").unionByName(found.where("kept AND doc_id IS NULL"))
    digests = staged(unclear.select("digest").distinct(), "unclear_digests")
    if digests.isEmpty():
        return one_row
    several = documents.where(F.col(doc_id).isNull()).unionByName(named.join(small_side(shared.withColumnRenamed("doc_id", doc_id), 64), doc_id, "left_semi").select(*documents.columns))
    marked = several.withColumn("_digest", sha256(without_white_space(F.col(text))))
    kept = marked.join(small_side(digests.withColumnRenamed("digest", "_digest"), 128), "_digest", "left_semi").dropDuplicates(["_digest"])
    return one_row.unionByName(kept.select(*documents.columns))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the document that stands for its group of equal texts."""
    return find_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
