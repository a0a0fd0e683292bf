"""Broadcast only what has been measured.

A broadcast copies the small side of a join to every executor; it is safe only
when that side's size is known. File-size estimates are not enough (compressed
Parquet can grow many times in memory), so the session turns estimate-based
broadcasting off and jobs mark a side for broadcast only after counting it.
Sides above the limit are joined with a shuffle, where adaptive execution
splits partitions of hot keys and may still broadcast a side whose shuffle
output it measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest measured size of a side this library broadcasts.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Bytes per row of a broadcast hash table on one 64-bit key, overhead included.
KEY_ROW_BYTES = 32


def key_set_bytes(rows: int) -> int:
    """Upper bound of a broadcast set of ``rows`` 64-bit keys."""
    return rows * KEY_ROW_BYTES


def keyed_text_bytes(rows: int, text_bytes: int) -> int:
    """Upper bound of a broadcast table of ``rows`` (64-bit key, text) pairs holding ``text_bytes`` of text."""
    return rows * (KEY_ROW_BYTES + 16) + text_bytes


def text_size(column: str):
    """Aggregate: total UTF-8 bytes of a text column (for ``keyed_text_bytes``)."""
    return F.coalesce(F.sum(F.octet_length(column)), F.lit(0))


def fits_broadcast(size_bytes: int, limit: int | None = None) -> bool:
    """Whether a side of measured ``size_bytes`` may be broadcast (``limit`` defaults to the module's)."""
    return size_bytes <= (BROADCAST_LIMIT_BYTES if limit is None else limit)


def broadcast_if_measured_small(df: DataFrame, size_bytes: int, limit: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when its measured size is within ``limit``; otherwise unchanged."""
    return F.broadcast(df) if fits_broadcast(size_bytes, limit) else df
