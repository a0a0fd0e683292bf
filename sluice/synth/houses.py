"""Repeatable synthetic houses: n rows with owners drawn from a persons table.

Every random value is a hash of (seed, column name, house id) mapped to
[0, 1), so the same parameters give the same rows however Spark splits the
work. The hash is the first 13 hex digits of an MD5, divided by 2^52: exact in
a double, and computable by other SQL engines too, so generated tables can be
checked against plain SQL. Owners are picked uniformly among the distinct person ids plus "no
owner": the ids are numbered 0..k-1 in parallel and each house joins the
person whose number it drew, so no list of ids ever passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ids import number_rows
from sluice.schemas import HOUSES_COLUMNS
from sluice.sources.tables import read_houses, read_persons

_HEX_DIGITS = 13
_SCALE = float(16**_HEX_DIGITS)


def uniform(seed: int, name: str, key: Column) -> Column:
    """A value in [0, 1) determined by (seed, name, key) alone: md5("seed|name|key") read as a fraction."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(name), key.cast("string"))
    prefix = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(prefix, 16, 10).cast("bigint").cast("double") / F.lit(_SCALE)


def sql_uniform(seed: int, name: str, key_sql: str) -> str:
    """``uniform`` written as DuckDB SQL over the key expression ``key_sql``."""
    return (
        f"(CAST('0x' || substr(md5('{seed}|{name}|' || CAST({key_sql} AS VARCHAR)), 1, {_HEX_DIGITS}) AS BIGINT)"
        f" / {_SCALE!r})"
    )


def sql_uniform_int(seed: int, name: str, key_sql: str, low: str, high: str) -> str:
    """``uniform_int`` written as DuckDB SQL; ``low`` and ``high`` are SQL expressions."""
    return (
        f"CAST(({low}) + floor({sql_uniform(seed, name, key_sql)} * CAST(({high}) - ({low}) + 1 AS DOUBLE)) AS BIGINT)"
    )


def uniform_int(seed: int, name: str, key: Column, low, high) -> Column:
    """An integer in [low, high], both ends included; bounds may be columns."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    span = (high_c - low_c + 1).cast("double")
    return (low_c + F.floor(uniform(seed, name, key) * span)).cast("bigint")


def coin(seed: int, name: str, key: Column) -> Column:
    return uniform(seed, name, key) < 0.5


def house_columns(
    key: Column, seed: int, created_at: dt.datetime, stamp: Column | None = None
) -> list[Column]:
    """Every houses column but ``owner_id``, drawn for the house whose id is ``key``.

    ``time_stamp`` is ``stamp`` when given, else ``created_at``; years run up to
    the year of ``created_at``.

    Flags and the price depend on other columns as the domains require: a plot
    can be owned only with a plot on floor 0 or 1, a single unit only on floor 0
    or 1, and the price lies within 70 to 180 per square metre.
    """
    area = uniform_int(seed, "area", key, 60, 200)
    plot = uniform_int(seed, "plot_size", key, 0, 60)
    floor = uniform_int(seed, "floor", key, 0, 10)
    creation_year = created_at.astimezone(dt.timezone.utc).year  # a naive time counts as local time
    return [
        key.alias("id"),
        area.cast("int").alias("area"),
        uniform_int(seed, "number_of_bedroom", key, 1, 4).cast("double").alias("number_of_bedroom"),
        (1 + 0.5 * uniform_int(seed, "number_of_bathroom", key, 0, 3)).cast("double").alias("number_of_bathroom"),
        uniform_int(seed, "year", key, 2000, creation_year).cast("string").alias("year"),
        plot.cast("int").alias("plot_size"),
        floor.cast("int").alias("floor"),
        F.when((plot != 0) & (floor <= 1), coin(seed, "is_plot_owned", key)).otherwise(F.lit(False)).alias(
            "is_plot_owned"
        ),
        uniform_int(seed, "parking_lot_owned", key, 0, 5).cast("int").alias("parking_lot_owned"),
        F.when(floor <= 1, coin(seed, "is_single_unit", key)).otherwise(F.lit(False)).alias("is_single_unit"),
        uniform_int(seed, "house_price", key, area * 70, area * 180).alias("house_price"),
        (stamp if stamp is not None else F.lit(created_at).cast("timestamp")).alias("time_stamp"),
    ]


def generate_houses(
    spark: SparkSession,
    persons: DataFrame,
    n: int,
    seed: int,
    first_id: int,
    created_at: dt.datetime,
) -> DataFrame:
    """``n`` houses with ids ``first_id ..``; owners drawn from ``persons``' distinct ids or NULL, equally likely."""
    owners = number_rows(persons.select("id").distinct(), ["id"], start=-1, out="_slot")
    k = owners.count()
    key = F.col("id")
    base = spark.range(first_id, first_id + n).select(
        *house_columns(key, seed, created_at), uniform_int(seed, "owner", key, 0, k).alias("_slot")
    )
    owned = base.where(F.col("_slot") < k).join(
        owners.select("_slot", F.col("id").alias("owner_id")), "_slot"
    )
    unowned = base.where(F.col("_slot") == k).withColumn("owner_id", F.lit(None).cast("bigint"))
    return owned.unionByName(unowned).select(*HOUSES_COLUMNS)


def generate_houses_like(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many synthetic houses as ``folder``'s houses table holds, with ids continuing after its largest,
    owned by its persons and stamped with its newest creation time."""
    stats = read_houses(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("last"), F.max("time_stamp").alias("newest")
    ).first()
    created = stats["newest"] or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return generate_houses(
        spark, read_persons(spark, folder), stats["n"], seed, (stats["last"] or 0) + 1, created
    )


def house_values_sql(seed: int, key: str, year_sql: str) -> dict[str, str]:
    """DuckDB SQL for the drawn houses columns of ``house_columns`` (all but owner and time)."""
    area = sql_uniform_int(seed, "area", key, "60", "200")
    plot = sql_uniform_int(seed, "plot_size", key, "0", "60")
    floor = sql_uniform_int(seed, "floor", key, "0", "10")
    return {
        "area": f"CAST({area} AS INTEGER)",
        "number_of_bedroom": f"CAST({sql_uniform_int(seed, 'number_of_bedroom', key, '1', '4')} AS DOUBLE)",
        "number_of_bathroom": f"CAST(1 + 0.5 * {sql_uniform_int(seed, 'number_of_bathroom', key, '0', '3')} AS DOUBLE)",
        "year": f"CAST({sql_uniform_int(seed, 'year', key, '2000', year_sql)} AS VARCHAR)",
        "plot_size": f"CAST({plot} AS INTEGER)",
        "floor": f"CAST({floor} AS INTEGER)",
        "is_plot_owned": f"CASE WHEN {plot} <> 0 AND {floor} <= 1 THEN {sql_uniform(seed, 'is_plot_owned', key)} < 0.5 ELSE false END",
        "parking_lot_owned": f"CAST({sql_uniform_int(seed, 'parking_lot_owned', key, '0', '5')} AS INTEGER)",
        "is_single_unit": f"CASE WHEN {floor} <= 1 THEN {sql_uniform(seed, 'is_single_unit', key)} < 0.5 ELSE false END",
        "house_price": sql_uniform_int(seed, "house_price", key, f"{area} * 70", f"{area} * 180"),
    }


def _generated_houses_sql(seed: int) -> str:
    values = house_values_sql(seed, "h.id", "year(timezone('UTC', h.created))")
    drawn = ",\n       ".join(f"{sql} AS {name}" for name, sql in values.items())
    return f"""
WITH p AS (SELECT count(*) AS n, max(id) AS last_id, max(time_stamp) AS created FROM houses),
owners AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS slot FROM (SELECT DISTINCT id FROM persons)),
k AS (SELECT count(*) AS k FROM owners),
h AS (SELECT p.last_id + 1 + i AS id, p.created, k.k FROM p, k, (SELECT unnest(range(0, (SELECT n FROM p))) AS i)),
d AS (SELECT h.id, {drawn},
       {sql_uniform_int(seed, "owner", "h.id", "0", "h.k")} AS slot, h.created AS time_stamp FROM h)
SELECT d.id, area, number_of_bedroom, number_of_bathroom, year, plot_size, floor, is_plot_owned,
       parking_lot_owned, is_single_unit, o.id AS owner_id, house_price, time_stamp
FROM d LEFT JOIN owners o ON o.slot = d.slot
"""


# ``generate_houses_like`` with its default seed: as many houses as the folder holds, ids after its
# largest, owners drawn from its persons, stamped with its newest creation time.
GENERATED_HOUSES_SQL = _generated_houses_sql(42)
