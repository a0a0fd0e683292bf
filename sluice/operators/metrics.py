"""Counts a load reports: candidates, new, old, target rows and keys, and table health figures.

Counts are DataFrames, not collected numbers, so they compose with other jobs
and are computed where the data lives. Single-row results are combined with a
union and a global aggregation rather than a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import row_digest
from sluice.operators.cleaning import clean_houses
from sluice.operators.selection import NEW_HOUSES_CTE

_CANDIDATE_COUNTS_CTE = (
    NEW_HOUSES_CTE
    + """, counts AS (
  SELECT (SELECT count(*) FROM enriched) AS total,
         (SELECT count(*) FROM new_houses) AS new,
         (SELECT count(*) FROM loaded_houses) AS target_rows,
         (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END)
            FROM loaded_houses) AS target_keys
)
"""
)

# The counts a load would produce, without writing anything.
LOAD_METRICS_SQL = (
    _CANDIDATE_COUNTS_CTE
    + "SELECT total, new, total - new AS old, target_rows, target_keys FROM counts"
)

# The load's four last-value gauges; existing counts raw target rows.
LOAD_GAUGES_SQL = (
    _CANDIDATE_COUNTS_CTE
    + "SELECT target_rows AS existing_rows, new AS new_rows, total - new AS old_rows, "
    "total AS total_rows FROM counts"
)

# Exact number of distinct ids in the target.
DISTINCT_TARGET_KEY_COUNT_SQL = "SELECT count(*) AS target_keys FROM (SELECT DISTINCT id FROM loaded_houses)"

# Rows, distinct rows and distinct first-column values of each table.
ROW_COUNTS_SQL = """
SELECT 'persons' AS table_name, (SELECT count(*) FROM persons) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM persons)) AS distinct_keys
UNION ALL
SELECT 'houses', (SELECT count(*) FROM houses),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM houses)),
       (SELECT count(*) FROM (SELECT DISTINCT id FROM houses))
UNION ALL
SELECT 'loaded_houses', (SELECT count(*) FROM loaded_houses),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_houses)),
       (SELECT count(*) FROM (SELECT DISTINCT id FROM loaded_houses))
UNION ALL
SELECT 'monitoring_metrics', (SELECT count(*) FROM monitoring_metrics),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM monitoring_metrics)),
       (SELECT count(*) FROM (SELECT DISTINCT timestamp FROM monitoring_metrics))
"""


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row (union, then one global aggregation)."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def keyed_rows(target: DataFrame, key: str = "id") -> DataFrame:
    """One row per distinct target key with ``_rows``, how many rows carry it (partially aggregated)."""
    return target.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def candidate_counts(houses: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``total`` candidates (clean rows, copies counted) and ``old``, those whose id is loaded.

    Enrichment never changes the candidate count (the names side has one row per
    id), so the persons join is not needed for counting. Candidates are reduced to
    one row per id first, so an id delivered very often meets the target once.
    """
    marks = keyed_rows(target).select("id", F.lit(True).alias("_loaded"))
    flagged = keyed_rows(clean_houses(houses)).join(marks, "id", "left")
    return flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("_loaded"), F.col("_rows"))), F.lit(0)).alias("old"),
    )


def target_counts(target: DataFrame) -> DataFrame:
    """One row: ``target_rows`` (copies counted) and ``target_keys`` (distinct ids, NULL as one value)."""
    return keyed_rows(target).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count(F.lit(1)).alias("target_keys"),
    )


def load_metrics(houses: DataFrame, target: DataFrame) -> DataFrame:
    """``total, new, old, target_rows, target_keys`` of a load, without writing anything."""
    row = combine_single_rows(candidate_counts(houses, target), target_counts(target))
    return row.select(
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") - F.col("old")).cast("bigint").alias("new"),
        F.col("old").cast("bigint").alias("old"),
        F.col("target_rows").cast("bigint").alias("target_rows"),
        F.col("target_keys").cast("bigint").alias("target_keys"),
    )


def load_gauges(houses: DataFrame, target: DataFrame) -> DataFrame:
    """The four gauges: ``existing_rows`` counts raw target rows, copies included."""
    return load_metrics(houses, target).select(
        F.col("target_rows").alias("existing_rows"),
        F.col("new").alias("new_rows"),
        F.col("old").alias("old_rows"),
        F.col("total").alias("total_rows"),
    )


def distinct_key_count(df: DataFrame, key: str = "id", name: str = "target_keys") -> DataFrame:
    """Exact distinct values of ``key`` (a NULL counts as one value)."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(name))


def approx_key_count(
    df: DataFrame, key: str = "id", name: str = "approx_target_keys", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys over every row; copies don't move it.

    With a relative standard deviation of 1% the estimate stays well within 5%
    of the exact count, from one pass without a shuffle of the keys.
    """
    return df.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(name))


def table_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``row_count``, ``distinct_rows`` (NULL = NULL, NaN = NaN) and ``distinct_keys`` (first column).

    Two partially aggregated group-bys (first column and row digest, then the first
    column) replace three separate distinct counts. Rows are told apart by 128-bit
    digests, so their other columns are not shuffled.
    """
    first = F.col(df.columns[0]).alias("_key")
    per_row = df.select(first, row_digest(df.columns).alias("_row")).groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("_key").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    )
