"""Key sets and the new-row test of an incremental load.

"New" is decided on the key alone: a candidate is new when the target holds no
row with its key, so every copy of a new row passes and a NULL key always
passes (``NOT EXISTS`` semantics, not ``NOT IN``). A key is one column name or a
list of them (a composite key); a NULL in any part makes the key match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import broadcast_if_measured_small, key_set_bytes

# Distinct ids the warehouse target holds.
TARGET_KEYS_SQL = "SELECT DISTINCT id FROM loaded_houses"

LOADED_FLAG = "_loaded"

# Rows that one task makes distinct at most, and how many parts are used before tasks get that many. Up to
# so many parts, Spark writes shuffled rows straight to their part's file instead of sorting them in memory.
DISTINCT_ROWS = 2_000_000
DIRECT_PARTS = 200

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """The column names of a key given as one name or a list of names."""
    return [key] if isinstance(key, str) else list(key)


def distinct_keys(df: DataFrame, key: Key = "id") -> DataFrame:
    """Distinct values of ``key``; copies collapse in a partial aggregation before the shuffle."""
    return df.select(*key_columns(key)).distinct()


def distinct_by_key(rows: DataFrame, key: str = "id") -> DataFrame:
    """The distinct rows of a table in which few share a ``key``.

    Rows are dealt by their key into parts of bounded size, counted beforehand. Making
    them distinct where they are read would hold all rows of a file part in memory,
    which are many in compressed files, and find few copies.
    """
    count = rows.count()
    parts = max(min(DIRECT_PARTS, 1 + 10 * count // DISTINCT_ROWS), -(-count // DISTINCT_ROWS))
    return rows.repartition(parts, key).distinct()


def flag_loaded(
    candidates: DataFrame, target: DataFrame, key: Key = "id", key_count: int | None = None
) -> DataFrame:
    """``candidates`` plus a boolean ``_loaded``: whether the target holds the row's key.

    A left join to the target's distinct keys, so one pass yields both the new
    rows and the old-row count. With ``key_count`` (a measured count of those
    keys) the key set is broadcast when it is small enough.
    """
    columns = key_columns(key)
    marks = distinct_keys(target, columns).withColumn(LOADED_FLAG, F.lit(True))
    if key_count is not None:
        marks = broadcast_if_measured_small(marks, key_set_bytes(key_count) * len(columns))
    return candidates.join(marks, columns, "left").withColumn(
        LOADED_FLAG, F.coalesce(F.col(LOADED_FLAG), F.lit(False))
    )


def new_records(candidates: DataFrame, target: DataFrame, key: Key = "id") -> DataFrame:
    """Candidates whose key the target does not hold (left anti join on distinct target keys)."""
    columns = key_columns(key)
    return candidates.join(distinct_keys(target, columns), columns, "left_anti")
