"""Benchmark decontamination: find benchmark passages inside training documents.

An item is cut into windows of consecutive words; a document contains an item's
window when the same words stand next to each other in it. The search is a
prefix-filtered set join: a window is a set of shingles (three neighbouring
words each), and since a document must hold *all* of them, it must hold the
rarest one. So only the rarest shingle of each window is joined with the
documents' shingles. Its place in the window then fixes where the window would
start in the document; windows that would stick out of the document are
dropped, and the others are compared word by word.

Only the benchmark's shingles are ever broadcast, and only when their counted
size allows; the documents' words then stay where they were read. Beyond that size
positions are shuffled by shingle, and only matches are joined with the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import ROW, ascii_lower, read_table, small_side, staged, with_row_key
from sluice.operators.joins import fits_broadcast

# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; NULL has none."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def shingle_key(words: Column, start: Column, length: int) -> Column:
    """Hash of ``length`` neighbouring words from ``start`` (words beyond the end are left out)."""
    return F.xxhash64(*(F.get(words, start + i) for i in range(length)))


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """One row per distinct window: its words, length and the ids of the items holding it.

    An item shorter than ``window`` words is one window; one without words has none.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words_of(F.col(text)).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("length", F.size("window"))
    )


def _document_shingles(docs: DataFrame, size: int) -> DataFrame:
    """One row per position at which a shingle of ``size`` words starts in a document."""
    return docs.where(F.col("n_words") >= size).select(
        ROW, "n_words", "words", F.posexplode("words").alias("at", "_word")
    ).where(F.col("at") <= F.col("n_words") - size).withColumn(
        "shingle", shingle_key(F.col("words"), F.col("at"), size)
    ).drop("_word")


def _window_hits(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Occurrences of windows whose shingles have ``size`` words: document row, start, end, items."""
    shingles = staged(
        windows.select(
            "window", "items", "length",
            F.explode(F.sequence(F.lit(0), F.col("length") - size)).alias("offset"),
        ).withColumn("shingle", shingle_key(F.col("window"), F.col("offset"), size)),
        "benchmark_shingles",
    )
    known = small_side(shingles.select("shingle").distinct(), 32)
    counts = _document_shingles(docs, size).select("shingle").join(known, "shingle").groupBy("shingle").count()
    # A window with a shingle that no document holds occurs nowhere.
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window", "items", "length")
        .agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"),
        )
        .where("rarest.count > 0")
        .select("window", "items", "length", "rarest.shingle", "rarest.offset")
    )
    rarest = staged(rarest, "rarest_shingles")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    places = _document_shingles(docs, size)
    if fits_broadcast(rarest.count() * 1024):
        placed = places.join(F.broadcast(rarest), "shingle").where(inside)
    else:
        # Both sides are shuffled, so a position travels without its document's words; matches fetch them afterwards.
        placed = places.drop("words").join(rarest, "shingle").where(inside).join(docs.select(ROW, "words"), ROW)
    return (
        placed.where(F.slice("words", start + 1, F.col("length")) == F.col("window"))
        .select(ROW, start.alias("start"), (start + F.col("length")).alias("end"), "items")
    )


def covered(spans: Column) -> Column:
    """How many positions the (start, end) spans cover together; spans are sorted by start."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, s: F.struct(
            F.greatest(acc["upto"], s["end"]).alias("upto"),
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("total"),
        ),
        lambda acc: acc["total"],
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Judge every document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans``, ``contaminated``.

    ``spans`` are the (start, end) word positions at which benchmark windows
    occur, ``n_hit`` the words they cover, ``items`` the ids (as text, sorted) of
    the items they come from. A document is contaminated when it has a hit and
    at most ``words_per_hit`` words for each word hit.

    There is one output row per input row, repeated rows and rows without an id
    included. A NULL or empty text has no words and is clean; an empty benchmark
    leaves every document clean. Items without an id share the id ``''``. Columns
    other than the named ones are ignored.
    """
    words = words_of(F.col(text))
    docs = staged(
        with_row_key(documents.select(F.col(doc_id).alias("doc_id"), words.alias("words"))).withColumn(
            "n_words", F.size("words")
        ),
        "document_words",
    )
    windows = staged(item_windows(benchmark, item_id, item_text, window), "benchmark_windows")
    # Windows shorter than a shingle are looked up by all their words; at most SHINGLE sizes occur.
    size = F.least(F.col("length"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())
    judged = docs.select(ROW, "doc_id", F.col("n_words").cast("long").alias("n_words"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    if not sizes:
        found = judged.select(ROW, none.alias("spans"), F.array().cast("array<string>").alias("items")).limit(0)
    else:
        hits = None
        for n in sizes:
            part = _window_hits(docs, windows.where(size == n), n)
            hits = part if hits is None else hits.unionByName(part)
        found = hits.groupBy(ROW).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    n_hit = covered(F.col("spans"))
    return (
        judged.join(found, ROW, "left")
        .withColumn("spans", F.coalesce("spans", none))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
        .select("doc_id", "n_words", "n_hit", "items", "spans", "contaminated")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder judged against its benchmark, with a digest of the items found."""
    judged = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
