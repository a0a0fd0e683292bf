"""Mixing sources to target weights by entropy balancing.

Every source should supply a given number of words. Among all ways to repeat or
thin out documents that meet those numbers, entropy balancing takes the one
closest to using each document once. Its solution has a simple form: a
document of ``x`` words is used at the rate ``exp(lambda * x)``, capped at
``most`` copies, with one ``lambda`` per source. The lambdas minimise a convex
dual and are found by Newton steps, each one aggregation over the table of
(source, size) counts, which is as exact as the documents themselves and far
smaller. A bracket around each lambda catches steps that overshoot.

Rates are then rounded to whole copies. Each source is dealt into small buckets
by a hash of the documents' ids and texts; in a bucket documents are rounded from the
largest to the smallest, each making up for the words the earlier ones are off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, small_side, staged

WORD_BREAK = r"[\x20\x09-\x0D]+"
# Documents rounded together; their list is built in one task.
BUCKET = 256
TOLERANCE = 1e-4
MOST_STEPS = 60


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: its words and the words it should supply.

    Sources in code point order (NULL last) take ``weights`` in turn and share all
    words in proportion; no target exceeds ``most`` times its source's words, and
    what is cut is shared among the others. The windows run over one row per
    source, not over documents.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # The shared level is the highest one at which the fullest sources are cut and the rest reach it.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    cut = F.sum("cap").over(by_room) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    level = (F.sum("source_size").over(everything) - cut) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("key", "source_size", "rows", "cap", "target")
    )


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the ``tilt`` of each source: rates ``least(most, exp(tilt * size / mean))`` meet its target."""
    counts = staged(sizes.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")), "size_counts")
    mean = F.greatest(F.lit(1.0), F.col("source_size") / F.col("rows"))
    # At the upper end of the bracket even a one-word document reaches the cap.
    state = staged(
        targets.withColumn("mean", mean)
        .withColumn("tilt", F.lit(0.0))
        .withColumn("low", F.lit(-50.0) * F.col("mean"))
        .withColumn("high", F.log(F.lit(float(most))) * F.col("mean") + 1)
        .withColumn("off", F.lit(1.0)),
        "tilts",
    )
    for _ in range(MOST_STEPS):
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * x, F.log(F.lit(float(most)))))
        free = F.col("tilt") * x < F.log(F.lit(float(most)))
        sums = counts.join(small_side(state, 256), "key").groupBy("key").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.when(free, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.when(F.col("slope") > 0, gap / F.col("slope"))
        inside = (step > F.col("new_low")) & (step < F.col("new_high"))
        done = F.abs(gap) <= F.col("target") * TOLERANCE
        state = staged(
            state.join(small_side(sums, 128), "key")
            .withColumn("new_low", low)
            .withColumn("new_high", high)
            .withColumn("new_tilt", F.when(done, F.col("tilt")).when(inside, step).otherwise((F.col("new_low") + F.col("new_high")) / 2))
            .select(
                "key", "source_size", "rows", "cap", "target", "mean",
                F.col("new_tilt").alias("tilt"), F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                F.when(done, 0.0).otherwise(1.0).alias("off"),
            ),
            "tilts",
        )
        if state.where("off > 0").isEmpty():
            return state
    raise RuntimeError(f"sources still off their targets after {MOST_STEPS} steps")


def _rounded(docs: Column, most: int) -> Column:
    """Copies for each (size, ..., rate) of ``docs``, largest first, carrying the words still owed."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))

    def step(acc: Column, doc: Column) -> Column:
        wanted = acc["owed"] + doc["rate"] * doc["size"]
        copies = F.least(F.lit(most), F.greatest(F.lit(0), F.round(wanted / doc["size"]).cast("int")))
        return F.struct(
            (wanted - copies * doc["size"]).alias("owed"), F.concat(acc["copies"], F.array(copies)).alias("copies")
        )

    return F.aggregate(docs, start, step, lambda acc: acc["copies"])


def mix_sources(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
) -> DataFrame:
    """How often the mix uses every document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are words between white space. No document is used more than ``most``
    times, and one without words is used 0 times. There is one output row per
    input row, repeated rows and rows without an id included; rows without a
    source form a source of their own, last in order. The same rows always give
    the same copies, however they are partitioned. Other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = staged(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("text_hash")
        ).withColumn("key", key),
        "document_sizes",
    )
    targets = staged(source_targets(sizes, weights, most), "source_targets")
    tilts = solve_tilts(sizes, targets, most)
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))
    # Repeated rows are counted first and dealt in parts of a bucket's size, so that no bucket holds all of them.
    alike = sizes.where("size > 0").groupBy("key", "doc_id", "text_hash", "size").agg(F.count(F.lit(1)).alias("n"))
    parts = alike.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / BUCKET))))
    parts = parts.withColumn("n", F.least(F.lit(BUCKET), F.col("n") - F.col("part") * BUCKET).cast("int"))
    bucket = F.pmod(F.xxhash64("doc_id", "text_hash", "part"), F.ceil(F.col("rows") / BUCKET))
    filled = parts.join(small_side(tilts, 256), "key").withColumn("rate", rate).withColumn("bucket", bucket)
    listed = F.sort_array(F.collect_list(F.struct("size", "doc_id", "text_hash", "rate", "n")), asc=False)
    dealt = filled.groupBy("key", "bucket").agg(F.flatten(F.transform(listed, lambda d: F.array_repeat(d, d["n"]))).alias("docs"))
    copies = dealt.select(
        F.explode(F.arrays_zip(F.col("docs").alias("doc"), _rounded(F.col("docs"), most).alias("copies"))).alias("r"), "key"
    ).select("key", F.col("r.doc.doc_id").alias("doc_id"), F.col("r.doc.size").alias("size"), F.col("r.copies").alias("copies"))
    empty = sizes.where("size = 0").select("key", "doc_id", "size", F.lit(0).alias("copies"))
    return copies.unionByName(empty).join(small_side(targets, 128), "key").select("doc_id", "size", "source_size", "target", "copies")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents mixed by source: words each document has and words the mix takes from it."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
