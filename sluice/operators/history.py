"""Replaying past loads from the data: what each audited run should have counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import utc_date, whole_second
from sluice.operators.cleaning import clean_houses
from sluice.schemas import AUDIT_COLUMNS

# Per distinct audit row, the counts of its run re-derived from the rows' creation times.
LOAD_HISTORY_REPLAY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM monitoring_metrics),
stored AS (SELECT DISTINCT id, date_trunc('second', time_stamp) AS t, id IN (SELECT id FROM houses) AS known FROM loaded_houses),
complete AS (
  SELECT DISTINCT id, date_trunc('second', time_stamp) AS t FROM houses
  WHERE id IS NOT NULL AND area IS NOT NULL AND year IS NOT NULL AND plot_size IS NOT NULL AND floor IS NOT NULL
    AND is_plot_owned IS NOT NULL AND parking_lot_owned IS NOT NULL AND is_single_unit IS NOT NULL AND owner_id IS NOT NULL
    AND house_price IS NOT NULL AND time_stamp IS NOT NULL AND NOT coalesce(isnan(number_of_bedroom), TRUE)
    AND NOT coalesce(isnan(number_of_bathroom), TRUE)
), placed AS (SELECT r.*, (SELECT max(p."timestamp") FROM runs p WHERE p."timestamp" < r."timestamp") AS before FROM runs r),
counted AS (
  SELECT placed.*,
         (SELECT count(*) FROM stored WHERE NOT known OR t <= before) AS replayed_existing,
         (SELECT count(*) FROM stored WHERE known AND t <= placed."timestamp" AND (before IS NULL OR t > before)) AS replayed_new,
         (SELECT count(*) FROM complete WHERE t <= placed."timestamp") AS replayed_total
  FROM placed
)
SELECT "timestamp", existing_rows_in_clickhouse, new_rows_to_insert, old_rows_in_clickhouse, total_rows_in_postgres,
       replayed_existing, replayed_new, replayed_total - replayed_new AS replayed_old, replayed_total
FROM counted
"""


def totals_at(times: DataFrame, events: DataFrame, counts: list[str]) -> DataFrame:
    """For every ``time`` of ``times``, the running totals of ``counts`` over events up to it.

    ``events`` has one row per second at most, with its ``time``. Totals run within
    each day, and over one row per day, so no task sorts the whole history.
    """
    marked = events.select("time", *counts, F.lit(False).alias("wanted")).unionByName(
        times.select("time", *(F.lit(0).cast("long").alias(c) for c in counts), F.lit(True).alias("wanted"))
    ).withColumn("day", utc_date(F.col("time")))
    in_day = Window.partitionBy("day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = marked.select("day", "time", "wanted", *(F.sum(c).over(in_day).alias(c) for c in counts)).where("wanted")
    days = marked.groupBy("day").agg(*(F.sum(c).alias(c) for c in counts))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in counts))
    return running.join(before, "day").select("time", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in counts))


def replay_loads(audit: DataFrame, target: DataFrame, houses: DataFrame) -> DataFrame:
    """Every distinct audit row with the counts of its run as the data tells them.

    A run is taken to have loaded what the target holds and was created since the
    run before. Rows that the source lacks were there from the start.
    """
    runs = audit.select(*AUDIT_COLUMNS).distinct()
    stored = target.select("id", whole_second(F.col("time_stamp")).alias("time")).dropDuplicates(["id"])
    known = houses.select("id").distinct().withColumn("known", F.lit(True))
    placed = stored.join(known, "id", "left")
    complete = clean_houses(houses).select("id", whole_second(F.col("time_stamp")).alias("time")).dropDuplicates(["id"])
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    loaded = placed.where("known").groupBy("time").agg(F.count(one).alias("loaded"), F.sum(none).alias("total"))
    arrived = complete.groupBy("time").agg(F.sum(none).alias("loaded"), F.count(one).alias("total"))
    events = loaded.unionByName(arrived).groupBy("time").agg(F.sum("loaded").alias("loaded"), F.sum("total").alias("total"))
    # One row per run: its own totals and those of the run before.
    times = runs.select(F.col("timestamp").alias("time")).distinct()
    in_order = Window.orderBy("time")
    at = totals_at(times, events, ["loaded", "total"]).withColumn("before", F.coalesce(F.lag("loaded").over(in_order), F.lit(0)))
    foreign = placed.where("known IS NULL").agg(F.count(one).alias("foreign"))
    counted = at.withColumn("foreign", foreign.scalar()).select(
        F.col("time").alias("timestamp"),
        (F.col("foreign") + F.col("before")).alias("replayed_existing"),
        (F.col("loaded") - F.col("before")).alias("replayed_new"),
        (F.col("total") - F.col("loaded") + F.col("before")).alias("replayed_old"),
        F.col("total").alias("replayed_total"),
    )
    return runs.join(counted, "timestamp").select(*AUDIT_COLUMNS, "replayed_existing", "replayed_new", "replayed_old", "replayed_total")
