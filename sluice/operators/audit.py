"""The audit history: building a run's row, checking the history's laws, daily summaries.

Audit rows that are exact copies are replays of one insert; NULLs compare equal
when telling rows apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import broken_rules, utc_date
from sluice.schemas import AUDIT

COUNT_COLUMNS = [
    "existing_rows_in_clickhouse",
    "new_rows_to_insert",
    "old_rows_in_clickhouse",
    "total_rows_in_postgres",
]

# Audit rows breaking the audit's laws, one row per (distinct row, rule).
AUDIT_CONSISTENCY_SQL = """
WITH d AS (
  SELECT timestamp, existing_rows_in_clickhouse, new_rows_to_insert, old_rows_in_clickhouse,
         total_rows_in_postgres, count(*) AS copies
  FROM monitoring_metrics
  GROUP BY ALL
), rules AS (
  SELECT *, 'null_count' AS rule FROM d
  WHERE existing_rows_in_clickhouse IS NULL OR new_rows_to_insert IS NULL
     OR old_rows_in_clickhouse IS NULL OR total_rows_in_postgres IS NULL
  UNION ALL
  SELECT *, 'old_mismatch' FROM d
  WHERE existing_rows_in_clickhouse IS NOT NULL AND new_rows_to_insert IS NOT NULL
    AND old_rows_in_clickhouse IS NOT NULL AND total_rows_in_postgres IS NOT NULL
    AND old_rows_in_clickhouse <> total_rows_in_postgres - new_rows_to_insert
  UNION ALL
  SELECT *, 'negative' FROM d
  WHERE existing_rows_in_clickhouse < 0 OR new_rows_to_insert < 0
     OR old_rows_in_clickhouse < 0 OR total_rows_in_postgres < 0
  UNION ALL
  SELECT *, 'replayed' FROM d WHERE copies > 1
)
SELECT timestamp, existing_rows_in_clickhouse, new_rows_to_insert, old_rows_in_clickhouse,
       total_rows_in_postgres, rule, copies
FROM rules
"""

# Per UTC day: loads, reruns, rows appended, the day's last existing figure, rows with NULLs.
AUDIT_DAILY_SUMMARY_SQL = """
WITH d AS (
  SELECT DISTINCT timestamp, existing_rows_in_clickhouse, new_rows_to_insert,
         old_rows_in_clickhouse, total_rows_in_postgres,
         CAST(timezone('UTC', timestamp) AS DATE) AS run_date
  FROM monitoring_metrics
), latest AS (SELECT run_date, max(timestamp) AS t FROM d GROUP BY run_date)
SELECT d.run_date,
       count(*) AS runs,
       count(*) FILTER (WHERE new_rows_to_insert = 0) AS reruns,
       coalesce(sum(new_rows_to_insert), 0) AS appended,
       max(CASE WHEN d.timestamp = latest.t THEN existing_rows_in_clickhouse END) AS last_existing,
       count(*) FILTER (WHERE existing_rows_in_clickhouse IS NULL OR new_rows_to_insert IS NULL
                          OR old_rows_in_clickhouse IS NULL OR total_rows_in_postgres IS NULL)
         AS null_rows
FROM d JOIN latest ON d.run_date = latest.run_date
GROUP BY d.run_date
"""


def audit_row(
    spark: SparkSession, existing: int, new: int, old: int, total: int, at: dt.datetime | None = None
) -> DataFrame:
    """One audit row stamped ``at`` (default: now, read once, so every read of the row agrees).

    Counts are widened to 64 bits.
    """
    stamp = at or dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(stamp, existing, new, old, total)], AUDIT)


def audit_consistency(audit: DataFrame) -> DataFrame:
    """One row per (distinct audit row, broken rule) with ``copies``, how often the row occurs."""
    counts = [F.col(c) for c in COUNT_COLUMNS]
    all_present = counts[0].isNotNull()
    for c in counts[1:]:
        all_present = all_present & c.isNotNull()
    any_null = ~all_present
    rules = {
        "null_count": any_null,
        "old_mismatch": all_present
        & (F.col("old_rows_in_clickhouse") != F.col("total_rows_in_postgres") - F.col("new_rows_to_insert")),
        "negative": (counts[0] < 0) | (counts[1] < 0) | (counts[2] < 0) | (counts[3] < 0),
        "replayed": F.col("copies") > 1,
    }
    distinct_rows = audit.groupBy(*audit.columns).agg(F.count(F.lit(1)).alias("copies"))
    flagged = broken_rules(distinct_rows, rules, [*audit.columns, "copies"])
    return flagged.select(*audit.columns, "rule", F.col("copies").cast("bigint"))


def audit_daily_summary(audit: DataFrame) -> DataFrame:
    """Per UTC date: ``runs``, ``reruns``, ``appended``, ``last_existing``, ``null_rows`` over distinct rows.

    ``last_existing`` comes from the day's latest row; among rows sharing that
    time the largest non-NULL value wins (``max`` of a struct orders NULL first).
    """
    any_null = F.lit(False)
    for c in COUNT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    distinct_rows = audit.distinct().withColumn("run_date", utc_date(F.col("timestamp")))
    latest = F.max(F.struct(F.col("timestamp"), F.col("existing_rows_in_clickhouse")))
    return distinct_rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("new_rows_to_insert") == 0).alias("reruns"),
        F.coalesce(F.sum("new_rows_to_insert"), F.lit(0)).cast("bigint").alias("appended"),
        latest["existing_rows_in_clickhouse"].cast("bigint").alias("last_existing"),
        F.count_if(any_null).alias("null_rows"),
    )
