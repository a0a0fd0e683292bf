"""Cleaning: keep complete fact rows, set the others aside with their reasons, count the reasons.

A row is incomplete when any column is NULL or a floating-point column is NaN.
Empty text, out-of-range numbers and infinities are not defects here; the
domain checks report those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import complete_row, incomplete_columns, missing_value

# Complete houses rows, owner_id renamed person_id.
CLEAN_HOUSES_SQL = """
SELECT id, area, number_of_bedroom, number_of_bathroom, year, plot_size, floor, is_plot_owned,
       parking_lot_owned, is_single_unit, owner_id AS person_id, house_price, time_stamp
FROM houses
WHERE id IS NOT NULL AND area IS NOT NULL AND number_of_bedroom IS NOT NULL
  AND number_of_bathroom IS NOT NULL AND year IS NOT NULL AND plot_size IS NOT NULL
  AND floor IS NOT NULL AND is_plot_owned IS NOT NULL AND parking_lot_owned IS NOT NULL
  AND is_single_unit IS NOT NULL AND owner_id IS NOT NULL AND house_price IS NOT NULL
  AND time_stamp IS NOT NULL AND NOT isnan(number_of_bedroom) AND NOT isnan(number_of_bathroom)
"""

# Houses rows cleaning drops, with the offending columns in table order.
QUARANTINE_HOUSES_SQL = """
SELECT id, reasons FROM (
  SELECT id, list_filter([
      CASE WHEN id IS NULL THEN 'id' END,
      CASE WHEN area IS NULL THEN 'area' END,
      CASE WHEN number_of_bedroom IS NULL OR isnan(number_of_bedroom) THEN 'number_of_bedroom' END,
      CASE WHEN number_of_bathroom IS NULL OR isnan(number_of_bathroom) THEN 'number_of_bathroom' END,
      CASE WHEN year IS NULL THEN 'year' END,
      CASE WHEN plot_size IS NULL THEN 'plot_size' END,
      CASE WHEN floor IS NULL THEN 'floor' END,
      CASE WHEN is_plot_owned IS NULL THEN 'is_plot_owned' END,
      CASE WHEN parking_lot_owned IS NULL THEN 'parking_lot_owned' END,
      CASE WHEN is_single_unit IS NULL THEN 'is_single_unit' END,
      CASE WHEN owner_id IS NULL THEN 'owner_id' END,
      CASE WHEN house_price IS NULL THEN 'house_price' END,
      CASE WHEN time_stamp IS NULL THEN 'time_stamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM houses)
WHERE len(reasons) > 0
"""

# Per column, the houses rows dropped for a NULL or NaN in it, plus 'any'.
DROP_REASONS_SQL = """
WITH flags AS (
  SELECT (id IS NULL)::INT AS id, (area IS NULL)::INT AS area,
         (number_of_bedroom IS NULL OR isnan(number_of_bedroom))::INT AS number_of_bedroom,
         (number_of_bathroom IS NULL OR isnan(number_of_bathroom))::INT AS number_of_bathroom,
         (year IS NULL)::INT AS year, (plot_size IS NULL)::INT AS plot_size,
         (floor IS NULL)::INT AS floor, (is_plot_owned IS NULL)::INT AS is_plot_owned,
         (parking_lot_owned IS NULL)::INT AS parking_lot_owned,
         (is_single_unit IS NULL)::INT AS is_single_unit, (owner_id IS NULL)::INT AS owner_id,
         (house_price IS NULL)::INT AS house_price, (time_stamp IS NULL)::INT AS time_stamp
  FROM houses
), counted AS (
  SELECT count(*) AS n,
         sum(id) AS id, sum(area) AS area, sum(number_of_bedroom) AS number_of_bedroom,
         sum(number_of_bathroom) AS number_of_bathroom, sum(year) AS year,
         sum(plot_size) AS plot_size, sum(floor) AS floor, sum(is_plot_owned) AS is_plot_owned,
         sum(parking_lot_owned) AS parking_lot_owned, sum(is_single_unit) AS is_single_unit,
         sum(owner_id) AS owner_id, sum(house_price) AS house_price, sum(time_stamp) AS time_stamp,
         sum(greatest(id, area, number_of_bedroom, number_of_bathroom, year, plot_size, floor,
                      is_plot_owned, parking_lot_owned, is_single_unit, owner_id, house_price,
                      time_stamp)) AS "any"
  FROM flags
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, rows / n AS share
FROM counted UNPIVOT (rows FOR column_name IN (id, area, number_of_bedroom, number_of_bathroom,
     year, plot_size, floor, is_plot_owned, parking_lot_owned, is_single_unit, owner_id,
     house_price, time_stamp, "any"))
"""


def clean_houses(houses: DataFrame) -> DataFrame:
    """Complete houses rows (copies kept, values unchanged), ``owner_id`` renamed ``person_id``."""
    return houses.where(complete_row(houses.schema)).withColumnRenamed("owner_id", "person_id")


def with_reasons(df: DataFrame) -> DataFrame:
    """Rows that cleaning would drop, with ``reasons``: their NULL or NaN columns in table order.

    Rows are tested with the plain completeness predicate first, so the reason
    array is built only for the few incomplete rows.
    """
    return df.where(~complete_row(df.schema)).withColumn("reasons", incomplete_columns(df.schema))


def quarantine_houses(houses: DataFrame) -> DataFrame:
    """Incomplete houses rows as ``id, reasons`` (copies stay separate rows)."""
    return with_reasons(houses).select("id", "reasons")


def drop_reasons(houses: DataFrame) -> DataFrame:
    """Per column (and 'any'), how many rows carry a NULL or NaN there, and their share of all rows.

    One pass with one partial aggregation; the thirteen-plus-one counts are then
    turned into rows with ``stack``.
    """
    fields = houses.schema.fields
    flags = {f.name: missing_value(f.name, f.dataType) for f in fields}
    any_flag = F.lit(False)
    for flag in flags.values():
        any_flag = any_flag | flag
    counts = houses.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        F.count_if(any_flag).alias("any"),
    )
    names = [*flags.keys(), "any"]
    stack_args = ", ".join(f"'{name}', `{name}`" for name in names)
    return counts.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_name, rows)", "_all").select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("_all").cast("double")).alias("share"),
    )
