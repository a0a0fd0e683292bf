"""Table-wide constraint checks: primary and unique keys, foreign keys, value domains.

Each check returns the offending keys as a DataFrame, so a caller can fail the
load (``raise_if_any``) or set the rows aside. Every check aggregates with a
partial (map-side) step first, so a key repeated in a large share of rows
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.birthplace import parse_point
from sluice.functions.columns import ascii_digits, broken_rules, fits_int32, utc_year
from sluice.operators.keys import Key, key_columns

# Houses ids carried by two or more rows.
DUPLICATE_HOUSE_IDS_SQL = (
    "SELECT id, count(*) AS row_count FROM houses GROUP BY id HAVING count(*) > 1"
)
# Persons ids carried by two or more rows.
DUPLICATE_PERSON_IDS_SQL = (
    "SELECT id, count(*) AS row_count FROM persons GROUP BY id HAVING count(*) > 1"
)
# Target ids stored more than once.
DUPLICATE_TARGET_IDS_SQL = (
    "SELECT id, count(*) AS row_count FROM loaded_houses GROUP BY id HAVING count(*) > 1"
)
# National codes held by two or more distinct persons.
SHARED_NATIONAL_CODES_SQL = """
SELECT national_code, list_sort(list(id)) AS person_ids
FROM (SELECT DISTINCT national_code, id FROM persons WHERE national_code IS NOT NULL)
GROUP BY national_code HAVING count(*) > 1
"""
# Houses whose owner id names no person.
DANGLING_OWNERS_SQL = """
SELECT DISTINCT id, owner_id FROM houses h
WHERE owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM persons p WHERE p.id = h.owner_id)
"""
# Target ids no houses row carries.
TARGET_ORPHANS_SQL = """
SELECT id, count(*) AS row_count FROM loaded_houses t
WHERE NOT EXISTS (SELECT 1 FROM houses h WHERE h.id = t.id)
GROUP BY id
"""
# Houses values outside their domains, one row per (id, rule).
HOUSE_DOMAINS_SQL = """
WITH r AS (
  SELECT id, 'area_range' AS rule FROM houses WHERE area NOT BETWEEN 60 AND 200
  UNION ALL SELECT id, 'bedroom_domain' FROM houses
    WHERE number_of_bedroom IS NOT NULL AND (isnan(number_of_bedroom) OR number_of_bedroom NOT IN (1, 2, 3, 4))
  UNION ALL SELECT id, 'bathroom_domain' FROM houses
    WHERE number_of_bathroom IS NOT NULL AND (isnan(number_of_bathroom) OR number_of_bathroom NOT IN (1, 1.5, 2, 2.5))
  UNION ALL SELECT id, 'year_format' FROM houses
    WHERE year IS NOT NULL AND NOT (regexp_full_match(year, '[0-9]{4}')
      AND TRY_CAST(year AS INTEGER) BETWEEN 2000
          AND coalesce(year(timezone('UTC', time_stamp)), 2026))
  UNION ALL SELECT id, 'plot_size_range' FROM houses WHERE plot_size NOT BETWEEN 0 AND 60
  UNION ALL SELECT id, 'floor_range' FROM houses WHERE floor NOT BETWEEN 0 AND 10
  UNION ALL SELECT id, 'parking_range' FROM houses WHERE parking_lot_owned NOT BETWEEN 0 AND 5
  UNION ALL SELECT id, 'plot_owned_rule' FROM houses
    WHERE is_plot_owned AND plot_size IS NOT NULL AND floor IS NOT NULL AND (plot_size = 0 OR floor > 1)
  UNION ALL SELECT id, 'single_unit_rule' FROM houses WHERE is_single_unit AND floor > 1
  UNION ALL SELECT id, 'price_range' FROM houses
    WHERE house_price NOT BETWEEN 70 * CAST(area AS BIGINT) AND 180 * CAST(area AS BIGINT)
  UNION ALL SELECT id, 'price_width' FROM houses
    WHERE house_price NOT BETWEEN -2147483648 AND 2147483647
)
SELECT DISTINCT id, rule FROM r
"""
# Persons values outside their domains, one row per (id, rule).
PERSON_DOMAINS_SQL = """
WITH p AS (
  SELECT *,
         CASE WHEN json_valid(place_of_birth) AND json_type(place_of_birth) = 'OBJECT'
                   AND json_type(place_of_birth, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(place_of_birth, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_valid(place_of_birth) AND json_type(place_of_birth) = 'OBJECT'
                   AND json_type(place_of_birth, '$.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(place_of_birth, '$.long') AS DOUBLE) END AS lon
  FROM persons
), r AS (
  SELECT id, 'f_name_length' AS rule FROM p WHERE length(f_name) > 50
  UNION ALL SELECT id, 'l_name_length' FROM p WHERE length(l_name) > 50
  UNION ALL SELECT id, 'national_code_format' FROM p
    WHERE national_code IS NOT NULL AND NOT regexp_full_match(national_code, '[0-9]{10}')
  UNION ALL SELECT id, 'place_of_birth_json' FROM p
    WHERE place_of_birth IS NOT NULL AND (lat IS NULL OR lon IS NULL)
  UNION ALL SELECT id, 'place_of_birth_range' FROM p
    WHERE lat IS NOT NULL AND lon IS NOT NULL
      AND (lat NOT BETWEEN 35.6 AND 35.8 OR lon NOT BETWEEN 51.24 AND 51.5)
  UNION ALL SELECT id, 'birthday_range' FROM p
    WHERE birthday NOT BETWEEN DATE '1950-01-01' AND DATE '2000-12-31'
)
SELECT DISTINCT id, rule FROM r
"""


class ConstraintViolation(ValueError):
    """A check found offending rows and the caller asked the load to fail."""


def raise_if_any(violations: DataFrame, what: str) -> DataFrame:
    """Fail when ``violations`` holds a row; otherwise return it unchanged (empty)."""
    if not violations.isEmpty():
        raise ConstraintViolation(f"{what}: {violations.limit(5).collect()}")
    return violations


def duplicate_keys(df: DataFrame, key: Key = "id") -> DataFrame:
    """Keys (one column or several) carried by two or more rows, with ``row_count``; copies count separately."""
    return (
        df.groupBy(*key_columns(key))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def split_duplicate_keys(df: DataFrame, key: Key = "id") -> tuple[DataFrame, DataFrame]:
    """``(kept, set_aside)``: rows whose key occurs once, and rows whose key occurs more than once."""
    columns = key_columns(key)
    repeated = duplicate_keys(df, columns).select(*columns)
    return df.join(repeated, columns, "left_anti"), df.join(repeated, columns, "left_semi")


def shared_values(df: DataFrame, value: str, key: str, out: str) -> DataFrame:
    """Non-NULL ``value``s held by two or more distinct ``key``s, with those keys sorted in ``out``.

    (value, key) pairs are made distinct first (a person delivered twice counts
    once); only values with a second key are kept.
    """
    pairs = df.where(F.col(value).isNotNull()).select(value, key).distinct()
    return (
        pairs.groupBy(value)
        .agg(F.array_sort(F.collect_list(key)).alias(out))
        .where(F.size(out) > 1)
    )


def absent_references(child: DataFrame, parent: DataFrame, fk: str, key: str = "id") -> DataFrame:
    """The distinct non-NULL ``fk`` values of ``child`` that name no parent ``key``."""
    parents = parent.select(F.col(key).alias(fk)).distinct()
    return child.where(F.col(fk).isNotNull()).select(fk).distinct().join(parents, fk, "left_anti")


def dangling_references(
    child: DataFrame, parent: DataFrame, fk: str, key: str = "id", absent: DataFrame | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``fk`` names no parent ``key``, one row per (child key, fk).

    ``absent`` may hold the result of ``absent_references``, stored beforehand:
    Spark can then split the rows of a parent that very many children name.
    """
    if absent is None:
        absent = absent_references(child, parent, fk, key)
    found = child.select(key, fk).join(absent, fk, "left_semi")
    # Made distinct on a wrapped value: on the plain one Spark would reuse the join's partitions, and so not split them.
    return found.select(key, F.struct(fk).alias("_fk")).distinct().select(key, F.col("_fk")[fk].alias(fk))


def orphan_keys(df: DataFrame, known: DataFrame, key: Key = "id") -> DataFrame:
    """Distinct keys of ``df`` absent from ``known``, with ``row_count`` in ``df``.

    Both sides are reduced to one row per key first, so they meet in the join
    already partitioned alike.
    """
    columns = key_columns(key)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.join(known.select(*columns).distinct(), columns, "left_anti")


def _violations(df: DataFrame, rules: dict) -> DataFrame:
    return broken_rules(df, rules, ["id"]).distinct()


def house_domain_violations(houses: DataFrame) -> DataFrame:
    """One row per (houses id, broken rule). A NULL value breaks no rule; bounds are inclusive."""
    area, price = F.col("area"), F.col("house_price")
    bedroom, bathroom = F.col("number_of_bedroom"), F.col("number_of_bathroom")
    year, floor, plot = F.col("year"), F.col("floor"), F.col("plot_size")
    latest_year = F.coalesce(utc_year(F.col("time_stamp")), F.lit(2026))
    rules = {
        "area_range": ~area.between(60, 200),
        "bedroom_domain": F.isnan(bedroom) | ~bedroom.isin(1.0, 2.0, 3.0, 4.0),
        "bathroom_domain": F.isnan(bathroom) | ~bathroom.isin(1.0, 1.5, 2.0, 2.5),
        "year_format": year.isNotNull()
        & ~(ascii_digits(year, 4) & year.try_cast("int").between(F.lit(2000), latest_year)),
        "plot_size_range": ~plot.between(0, 60),
        "floor_range": ~floor.between(0, 10),
        "parking_range": ~F.col("parking_lot_owned").between(0, 5),
        "plot_owned_rule": F.col("is_plot_owned")
        & plot.isNotNull()
        & floor.isNotNull()
        & ((plot == 0) | (floor > 1)),
        "single_unit_rule": F.col("is_single_unit") & (floor > 1),
        "price_range": ~price.between(area.cast("bigint") * 70, area.cast("bigint") * 180),
        "price_width": ~fits_int32(price),
    }
    return _violations(houses, rules)


def person_domain_violations(persons: DataFrame) -> DataFrame:
    """One row per (persons id, broken rule). A NULL value breaks no rule; bounds are inclusive.

    Lengths count Unicode code points, so decomposed accents count extra. The
    birthplace is parsed in the same projection, without a join.
    """
    point = parse_point(F.col("place_of_birth"))
    lat, lon = point["lat"], point["long"]
    first_day = F.lit("1950-01-01").cast("date")
    last_day = F.lit("2000-12-31").cast("date")
    rules = {
        "f_name_length": F.length("f_name") > 50,
        "l_name_length": F.length("l_name") > 50,
        "national_code_format": ~ascii_digits(F.col("national_code"), 10),
        "place_of_birth_json": F.col("place_of_birth").isNotNull() & (lat.isNull() | lon.isNull()),
        "place_of_birth_range": lat.isNotNull()
        & lon.isNotNull()
        & (~lat.between(35.6, 35.8) | ~lon.between(51.24, 51.5)),
        "birthday_range": ~F.col("birthday").between(first_day, last_day),
    }
    return _violations(persons, rules)
