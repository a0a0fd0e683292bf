"""The ids a table holds as bitmaps: an exact set of 64-bit ids in about a bit each.

Ids are cut into buckets of 32,768; a bucket that holds any has one bitmap of 4
KB. For serial ids that is a hundredth of the ids themselves, so a load can test
new rows against them without reading the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import fits_broadcast
from sluice.operators.keys import LOADED_FLAG

# Bytes per row of broadcast bitmaps, overhead included.
BITMAP_BYTES = 4096 + 64


def bitmaps(ids: DataFrame, key: str = "id") -> DataFrame:
    """``bucket`` and ``bitmap`` of the distinct ids in ``key``; NULL ids are left out."""
    placed = ids.where(F.col(key).isNotNull()).select(F.bitmap_bucket_number(key).alias("bucket"), F.bitmap_bit_position(key).alias("position"))
    return placed.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bitmap"))


def merged(parts: DataFrame) -> DataFrame:
    """One bitmap per bucket from several."""
    return parts.groupBy("bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def fit_broadcast(parts: DataFrame) -> bool:
    """Whether the bitmaps, merged and counted, are small enough to be broadcast."""
    return fits_broadcast(parts.select("bucket").distinct().count() * BITMAP_BYTES)


def id_count(parts: DataFrame) -> int:
    """How many different ids the bitmaps hold."""
    return merged(parts).agg(F.coalesce(F.sum(F.bitmap_count("bitmap")), F.lit(0))).first()[0]


def _bit(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1


def flag_held(rows: DataFrame, parts: DataFrame, key: str = "id", broadcast: bool = False) -> DataFrame:
    """``rows`` plus a boolean ``_loaded``: whether the bitmaps hold the row's ``key``. A NULL id is never held.

    With ``broadcast`` (for bitmaps that were measured to be small) the rows are not shuffled.
    """
    held = F.broadcast(merged(parts)) if broadcast else merged(parts)
    held = held.withColumnRenamed("bucket", "_bucket").withColumnRenamed("bitmap", "_bitmap")
    flag = F.coalesce(_bit(F.col("_bitmap"), F.bitmap_bit_position(key)), F.lit(False))
    return rows.join(held, F.bitmap_bucket_number(key) == F.col("_bucket"), "left").withColumn(LOADED_FLAG, flag).drop("_bucket", "_bitmap")
