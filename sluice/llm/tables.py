"""Reading a corpus folder's tables, staging intermediate ones, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.joins import fits_broadcast
from sluice.session import new_run_folder
from sluice.sources.files import table_path

# Whether Spark deletes a query's shuffle files as soon as the query has finished.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most bytes of rows that Spark hands to Python at once. Every running task holds such a batch on both sides.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ROW = "_row"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new run folder on shared storage and read back, which cuts its lineage.

    Nothing needs the shuffle files of the write afterwards, so they don't stay on disk
    until the driver happens to collect its garbage. Long rows go to Python in small
    batches, as the executors' heap doesn't bound their memory.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/{label}"
    settings = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: "16m"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """Number the rows (unique, not consecutive). Stage the result before using the numbers twice."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if its counted rows, at ``row_bytes`` each, fit the broadcast limit.

    Give a staged or otherwise cheap table: it is counted here and read again by the join.
    """
    return F.broadcast(df) if fits_broadcast(df.count() * row_bytes) else df


def without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``ids``; only a long list of ids makes ``df`` shuffle."""
    return df.join(small_side(ids.select(key), 64), key, "left_anti").select(*df.columns)
