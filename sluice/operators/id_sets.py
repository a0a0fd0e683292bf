"""Picking rows by large sets of ids without shuffling the rows.

A set of serial ids takes about a bit an id: 1,024 neighbouring ids share one row of 16
integers. So hundreds of millions of ids can still be broadcast, and building the
set takes little memory, as each task holds its part of it in this form too. Ids far
apart take a row each; a set that gets too large that way is joined as plain ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import broadcast_if_measured_small, fits_broadcast, key_set_bytes

WORDS = 16
# Bytes per row of a broadcast set, overhead included.
BLOCK_BYTES = 200


def _shift(direction: str, value: Column, bits: Column) -> Column:
    return F.call_function(f"shift{direction}", value, bits.cast("int"))


def block_of(key: str = "id") -> Column:
    """The block of 1,024 ids that an id lies in."""
    return F.shiftright(key, 10)


def bit_of(key: str = "id") -> Column:
    """An id's bit in its word of 64 ids."""
    return _shift("left", F.lit(1).cast("long"), F.pmod(F.col(key), F.lit(64)))


def id_blocks(ids: DataFrame, key: str = "id") -> DataFrame:
    """The distinct ids in ``key`` as rows of ``_block`` and ``_words``; NULL ids are left out."""
    word = F.pmod(F.shiftright(key, 6), F.lit(WORDS))
    words = [F.coalesce(F.bit_or(F.when(word == i, bit_of(key))), F.lit(0).cast("long")).alias(f"_{i}") for i in range(WORDS)]
    held = ids.where(F.col(key).isNotNull()).groupBy(block_of(key).alias("_block")).agg(*words)
    return held.select("_block", F.array(*(f"_{i}" for i in range(WORDS))).alias("_words"))


def flag_in_blocks(rows: DataFrame, blocks: DataFrame, flag: str, key: str = "id") -> DataFrame:
    """``rows`` plus a boolean ``flag``: whether ``blocks`` hold the row's ``key``. A NULL id is never held."""
    word = F.get("_words", F.pmod(F.shiftright(key, 6), F.lit(WORDS)).cast("int"))
    held = F.coalesce(word.bitwiseAND(bit_of(key)) != 0, F.lit(False))
    return rows.join(blocks, block_of(key) == F.col("_block"), "left").withColumn(flag, held).drop("_block", "_words")


def held_ids() -> Column:
    """Aggregate over blocks: how many ids they hold."""
    return F.coalesce(F.sum(sum((F.bit_count(F.get("_words", F.lit(i))) for i in range(WORDS)), F.lit(0).cast("long"))), F.lit(0))


def stored_blocks(ids: DataFrame, path: str, key: str = "id") -> DataFrame | None:
    """The distinct ids as blocks stored in ``path`` and marked for broadcast, or None if they are too many."""
    id_blocks(ids, key).write.mode("errorifexists").parquet(path)
    blocks = ids.sparkSession.read.parquet(path)
    return F.broadcast(blocks) if fits_broadcast(blocks.count() * BLOCK_BYTES) else None


def measured_blocks(ids: DataFrame, key: str = "id") -> DataFrame | None:
    """The distinct ids as blocks marked for broadcast, or None if they are too many. ``ids`` are read twice."""
    blocks = id_blocks(ids, key)
    return F.broadcast(blocks) if fits_broadcast(blocks.count() * BLOCK_BYTES) else None


def pick_ids(rows: DataFrame, ids: DataFrame, count: int, how: str = "left_semi", key: str = "id") -> DataFrame:
    """``rows`` whose ``key`` is among ``ids`` (``left_semi``) or not (``left_anti``).

    ``ids`` are stored or otherwise cheap to read, and ``count`` is at least their number.
    """
    if fits_broadcast(key_set_bytes(count)) or (blocks := measured_blocks(ids, key)) is None:
        return rows.join(broadcast_if_measured_small(ids, key_set_bytes(count)), key, how)
    picked = F.col("_picked") if how == "left_semi" else ~F.col("_picked")
    return flag_in_blocks(rows, blocks, "_picked", key).where(picked).drop("_picked")
