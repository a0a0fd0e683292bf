"""Repeatable synthetic persons: names from word lists, unique national codes, birthplaces, birthdays.

As for houses, every random value is a hash of (seed, column name, person id),
so the rows do not depend on partitioning. National codes are derived one-to-one
from the id (multiplying by a number coprime to 10^10 permutes the ten-digit
codes), so two persons never share one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.birthplace import pack_point
from sluice.schemas import PERSONS_COLUMNS
from sluice.sources.tables import read_persons
from sluice.synth.houses import sql_uniform, sql_uniform_int, uniform, uniform_int

# First names the generator draws from.
FIRST_NAMES = [
    "Ali", "Amir", "Anna", "Arash", "Ava", "Bahar", "Cyrus", "Dara", "David", "Elena",
    "Elham", "Emma", "Farid", "Hana", "Hassan", "Ida", "Iman", "James", "Jana", "Kaveh",
    "Laila", "Leo", "Mahsa", "Maria", "Mina", "Nader", "Nika", "Omid", "Parisa", "Reza",
    "Sara", "Shirin", "Sina", "Sofia", "Tara", "Tomas", "Yasmin", "Yusuf", "Zahra", "Zoe",
]

# Last names the generator draws from.
LAST_NAMES = [
    "Ahmadi", "Alavi", "Bauer", "Brown", "Danesh", "Davis", "Ebrahimi", "Farahani", "Garcia", "Ghasemi",
    "Hosseini", "Jafari", "Karimi", "Kazemi", "Khan", "Larsen", "Lopez", "Mohammadi", "Moradi", "Mousavi",
    "Nasiri", "Novak", "Rahimi", "Rezaei", "Rossi", "Sadeghi", "Salehi", "Schmidt", "Shams", "Silva",
    "Smith", "Soltani", "Tehrani", "Wagner", "Yazdani", "Yilmaz", "Zamani", "Zand", "Zare", "Zhang",
]

# Codes are ten digits; this multiplier is coprime to 10^10, so id -> code is one-to-one.
_CODE_MULTIPLIER = 7_919
_CODE_SPACE = 10**10
_FIRST_BIRTHDAY = dt.date(1950, 1, 1)
_LAST_BIRTHDAY = dt.date(2000, 12, 31)


def pick(words: list[str], seed: int, name: str, key: Column) -> Column:
    """One word of ``words`` chosen by (seed, name, key)."""
    index = uniform_int(seed, name, key, 1, len(words)).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w in words]), index)


def national_code(key: Column, seed: int) -> Column:
    """Ten-digit code, distinct for distinct ids below 10^10."""
    code = F.pmod(key * _CODE_MULTIPLIER + F.lit(seed), F.lit(_CODE_SPACE))
    return F.lpad(code.cast("string"), 10, "0")


def person_columns(
    key: Column, seed: int, created_at: dt.datetime, stamp: Column | None = None
) -> list[Column]:
    """Every persons column, drawn for the person whose id is ``key``; ``time_stamp`` is ``stamp`` or ``created_at``."""
    days = (_LAST_BIRTHDAY - _FIRST_BIRTHDAY).days
    lat = F.lit(35.6) + uniform(seed, "lat", key) * F.lit(0.2)
    lon = F.lit(51.24) + uniform(seed, "long", key) * F.lit(0.26)
    return [
        key.alias("id"),
        pick(FIRST_NAMES, seed, "f_name", key).alias("f_name"),
        pick(LAST_NAMES, seed, "l_name", key).alias("l_name"),
        national_code(key, seed).alias("national_code"),
        pack_point(lat, lon).alias("place_of_birth"),
        F.date_add(F.lit(_FIRST_BIRTHDAY), uniform_int(seed, "birthday", key, 0, days).cast("int")).alias(
            "birthday"
        ),
        (stamp if stamp is not None else F.lit(created_at).cast("timestamp")).alias("time_stamp"),
    ]


def generate_persons(
    spark: SparkSession, n: int, seed: int, first_id: int, created_at: dt.datetime
) -> DataFrame:
    """``n`` persons with ids ``first_id ..``, all created at ``created_at``."""
    return spark.range(first_id, first_id + n).select(
        *person_columns(F.col("id"), seed, created_at)
    ).select(*PERSONS_COLUMNS)


def generate_persons_like(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many synthetic persons as ``folder``'s persons table holds, ids continuing after its largest,
    stamped with its newest creation time."""
    stats = read_persons(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("last"), F.max("time_stamp").alias("newest")
    ).first()
    created = stats["newest"] or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return generate_persons(spark, stats["n"], seed, (stats["last"] or 0) + 1, created)


def _sql_words(words: list[str]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def _generated_persons_sql(seed: int) -> str:
    key = "g.id"
    days = (_LAST_BIRTHDAY - _FIRST_BIRTHDAY).days
    first = sql_uniform_int(seed, "f_name", key, "1", str(len(FIRST_NAMES)))
    last = sql_uniform_int(seed, "l_name", key, "1", str(len(LAST_NAMES)))
    lat = f"round(35.6 + {sql_uniform(seed, 'lat', key)} * 0.2, 8)"
    lon = f"round(51.24 + {sql_uniform(seed, 'long', key)} * 0.26, 8)"
    birthday = sql_uniform_int(seed, "birthday", key, "0", str(days))
    return f"""
WITH p AS (SELECT count(*) AS n, coalesce(max(id), 0) AS last_id, max(time_stamp) AS created FROM persons),
g AS (SELECT p.last_id + 1 + i AS id, p.created FROM p, (SELECT unnest(range(0, (SELECT n FROM p))) AS i))
SELECT g.id,
       list_extract({_sql_words(FIRST_NAMES)}, CAST({first} AS INTEGER)) AS f_name,
       list_extract({_sql_words(LAST_NAMES)}, CAST({last} AS INTEGER)) AS l_name,
       lpad(CAST((g.id * {_CODE_MULTIPLIER} + {seed}) % {_CODE_SPACE} AS VARCHAR), 10, '0') AS national_code,
       to_json({{'lat': {lat}, 'long': {lon}}}) AS place_of_birth,
       CAST(DATE '{_FIRST_BIRTHDAY.isoformat()}' + CAST({birthday} AS INTEGER) AS DATE) AS birthday,
       g.created AS time_stamp
FROM g
"""


# ``generate_persons_like`` with its default seed: as many persons as the folder holds, ids after its
# largest, stamped with its newest creation time.
GENERATED_PERSONS_SQL = _generated_persons_sql(42)
