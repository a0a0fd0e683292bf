"""Reports on the target's state against the source: reconciliation, lag, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import complete_row, seconds_between, utc_date, whole_second
from sluice.operators.id_sets import held_ids, id_blocks
from sluice.operators.metrics import combine_single_rows
from sluice.operators.selection import NEW_HOUSES_CTE

# Per house id: rows in source and target and the load status.
RECONCILE_SOURCE_TARGET_SQL = """
WITH src AS (
  SELECT id, count(*) AS source_rows,
         bool_or(id IS NOT NULL AND area IS NOT NULL AND number_of_bedroom IS NOT NULL
           AND number_of_bathroom IS NOT NULL AND year IS NOT NULL AND plot_size IS NOT NULL
           AND floor IS NOT NULL AND is_plot_owned IS NOT NULL AND parking_lot_owned IS NOT NULL
           AND is_single_unit IS NOT NULL AND owner_id IS NOT NULL AND house_price IS NOT NULL
           AND time_stamp IS NOT NULL AND NOT isnan(number_of_bedroom)
           AND NOT isnan(number_of_bathroom)) AS any_complete
  FROM houses GROUP BY id
), tgt AS (SELECT id, count(*) AS target_rows FROM loaded_houses GROUP BY id)
SELECT coalesce(s.id, t.id) AS id, coalesce(s.source_rows, 0) AS source_rows,
       coalesce(t.target_rows, 0) AS target_rows,
       CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN 'loaded'
            WHEN t.id IS NULL AND s.any_complete THEN 'pending'
            WHEN t.id IS NULL THEN 'rejected'
            ELSE 'target_only' END AS status
FROM src s FULL OUTER JOIN tgt t ON s.id = t.id
"""

# New houses created no later than the newest row the target holds.
LATE_ARRIVALS_SQL = (
    NEW_HOUSES_CTE
    + """, newest AS (SELECT max(time_stamp) AS t FROM loaded_houses)
SELECT DISTINCT n.id, n.time_stamp,
       (epoch_us(newest.t) - epoch_us(n.time_stamp)) / 1000000.0 AS lag_seconds
FROM new_houses n, newest
WHERE date_trunc('second', n.time_stamp) <= newest.t
"""
)

# Newest row on each side and the rows waiting to be loaded.
TARGET_FRESHNESS_SQL = (
    NEW_HOUSES_CTE
    + """, s AS (SELECT max(time_stamp) AS source_latest FROM houses),
t AS (SELECT max(time_stamp) AS target_latest FROM loaded_houses),
p AS (SELECT count(*) AS pending_rows, count(DISTINCT id) AS pending_ids,
             min(time_stamp) AS oldest_pending FROM new_houses)
SELECT source_latest, target_latest,
       (epoch_us(source_latest) - epoch_us(target_latest)) / 1000000.0 AS lag_seconds,
       pending_rows, pending_ids, oldest_pending
FROM s, t, p
"""
)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct id of either side: ``source_rows``, ``target_rows`` and ``status``.

    Both sides are counted in one aggregation, which combines repeated deliveries
    before the shuffle and holds each id once. A join would hold it four times, and
    ids compress so well that one task gets many millions of them.
    """
    none = F.lit(None).cast("boolean")
    rows = source.select("id", F.lit(True).alias("in_source"), complete_row(source.schema).alias("complete")).unionByName(
        target.select("id", F.lit(False).alias("in_source"), none.alias("complete"))
    )
    counted = rows.groupBy("id").agg(
        F.count_if("in_source").alias("source_rows"),
        F.count_if(~F.col("in_source")).alias("target_rows"),
        F.max("complete").alias("any_complete"),
    )
    status = (
        F.when((F.col("source_rows") > 0) & (F.col("target_rows") > 0), "loaded")
        .when(F.col("source_rows") == 0, "target_only")
        .when(F.col("any_complete"), "pending")
        .otherwise("rejected")
    )
    return counted.select("id", "source_rows", "target_rows", status.alias("status"))


def late_arrivals(new_rows: DataFrame, target: DataFrame) -> DataFrame:
    """New rows created at or before the newest target row (compared at whole seconds), one per id.

    The newest target time is a scalar subquery, evaluated once.
    """
    newest = target.agg(F.max("time_stamp")).scalar()
    return (
        new_rows.where(whole_second(F.col("time_stamp")) <= newest)
        .select(
            "id",
            "time_stamp",
            seconds_between(newest, F.col("time_stamp")).alias("lag_seconds"),
        )
        .distinct()
    )


def freshness(houses: DataFrame, target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row: newest source and target times, their lag, and the pending rows, ids and oldest time."""
    row = combine_single_rows(
        houses.agg(F.max("time_stamp").alias("source_latest")),
        target.agg(F.max("time_stamp").alias("target_latest")),
        new_rows.agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.min("time_stamp").alias("oldest_pending"),
        ),
        id_blocks(new_rows).agg(held_ids().alias("pending_ids")),
    )
    return row.select(
        "source_latest",
        "target_latest",
        seconds_between(F.col("source_latest"), F.col("target_latest")).alias("lag_seconds"),
        F.col("pending_rows").cast("bigint"),
        F.col("pending_ids").cast("bigint"),
        "oldest_pending",
    )


# Per owner: distinct houses, their total area and price, and the name stored with the latest one.
OWNER_PORTFOLIOS_SQL = """
SELECT person_id, arg_max(owner_full_name, (time_stamp, id)) AS owner_full_name, count(*) AS houses,
       CAST(sum(area) AS BIGINT) AS total_area, CAST(sum(house_price) AS BIGINT) AS total_price
FROM (SELECT DISTINCT * FROM loaded_houses) GROUP BY person_id
"""

# Per month and number of bedrooms: distinct houses and the median price per square metre.
PRICE_TRENDS_SQL = """
SELECT CAST(date_trunc('month', time_stamp) AS DATE) AS month, number_of_bedroom, count(*) AS houses,
       median(CAST(house_price AS DOUBLE) / area) AS median_price
FROM (SELECT DISTINCT * FROM loaded_houses) WHERE area > 0
GROUP BY ALL
"""


def owner_portfolios(target: DataFrame) -> DataFrame:
    """Per ``person_id``: its latest stored name, distinct houses, and their total area and price."""
    houses = target.select("id", "person_id", "owner_full_name", "area", "house_price", "time_stamp").dropDuplicates(["id"])
    return houses.groupBy("person_id").agg(
        F.max_by("owner_full_name", F.struct("time_stamp", "id")).alias("owner_full_name"),
        F.count(F.lit(1)).alias("houses"),
        F.sum("area").alias("total_area"),
        F.sum("house_price").alias("total_price"),
    )


def price_trends(target: DataFrame) -> DataFrame:
    """Per UTC month and ``number_of_bedroom``: distinct houses of positive area and their exact median price per square metre.

    A group may hold a large part of all houses, so none is collected. Equal prices
    are counted first, and the middle ones are found by running counts over slices
    of the price range and, within the slice they fall into, over its prices.
    """
    group = ["month", "number_of_bedroom"]
    month = F.trunc(utc_date(F.col("time_stamp")), "month")
    price = F.col("house_price").cast("double") / F.col("area")
    houses = target.where("area > 0").select("id", month.alias("month"), "number_of_bedroom", price.alias("price")).dropDuplicates(["id"])
    # Slices are price ranges that grow with the price: 64 of them each time it doubles.
    size = F.floor(64 * F.log2(1 + F.abs("price")))
    counted = houses.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("n")).withColumn("slice", F.when(F.col("price") < 0, -size - 1).otherwise(size))
    slices = counted.groupBy(*group, "slice").agg(F.sum("n").alias("held"))
    up_to = Window.partitionBy(*group).orderBy("slice")
    placed = slices.withColumn("before", F.sum("held").over(up_to) - F.col("held")).withColumn("houses", F.sum("held").over(Window.partitionBy(*group)))
    # The middle places, counted from 1: one for an odd number of houses, two for an even one.
    low, high = F.floor((F.col("houses") + 1) / 2), F.floor(F.col("houses") / 2) + 1
    middle = placed.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low)).drop("held")
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*group, "slice"]]
    within = counted.alias("c").join(middle.alias("m"), same).select("c.*", "m.before", "m.houses")
    ranked = within.withColumn("last", F.col("before") + F.sum("n").over(Window.partitionBy(*group, "slice").orderBy("price")))
    first = F.col("last") - F.col("n") + 1
    taken = F.when((first <= low) & (F.col("last") >= low), F.col("price")), F.when((first <= high) & (F.col("last") >= high), F.col("price"))
    return ranked.groupBy(*group, "houses").agg(((F.max(taken[0]) + F.max(taken[1])) / 2).alias("median_price"))
