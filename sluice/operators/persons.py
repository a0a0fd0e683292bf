"""Person attributes: birthplace coordinates and owner names that would load badly."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.birthplace import pack_point, parse_point
from sluice.functions.columns import broken_rules
from sluice.operators.enrich import owner_full_names
from sluice.operators.selection import ENRICH_HOUSES_SQL

# Each person's birthplace coordinates, NULL where the JSON text does not hold a number.
PARSE_BIRTHPLACE_SQL = """
SELECT DISTINCT id,
  CASE WHEN json_valid(place_of_birth) AND json_type(place_of_birth) = 'OBJECT'
            AND json_type(place_of_birth, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(place_of_birth, '$.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_valid(place_of_birth) AND json_type(place_of_birth) = 'OBJECT'
            AND json_type(place_of_birth, '$.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(place_of_birth, '$.long') AS DOUBLE) END AS long
FROM persons
"""

# Each person's coordinates written back as JSON, rounded to eight decimals, where both parse.
PACK_BIRTHPLACE_SQL = (
    "SELECT id, to_json({'lat': round(lat, 8), 'long': round(long, 8)}) AS place_of_birth FROM ("
    + PARSE_BIRTHPLACE_SQL
    + ") WHERE lat IS NOT NULL AND long IS NOT NULL"
)

# Owner-name issues of enriched houses, one row per (id, issue).
_OWNER_NAME_ISSUES_TEMPLATE = """
WITH e AS (SELECT DISTINCT id, person_id, owner_full_name FROM ({enriched}))
SELECT id, 'no_owner_row' AS issue, person_id FROM e WHERE owner_full_name IS NULL
UNION ALL SELECT id, 'empty_name', person_id FROM e WHERE owner_full_name = ''
UNION ALL SELECT id, 'padded', person_id FROM e
  WHERE regexp_matches(owner_full_name, '^[\\s\\x0B\\x{85}\\p{Z}]|[\\s\\x0B\\x{85}\\p{Z}]$')
UNION ALL SELECT id, 'not_nfc', person_id FROM e WHERE owner_full_name <> nfc_normalize(owner_full_name)
"""
OWNER_NAME_ISSUES_SQL = _OWNER_NAME_ISSUES_TEMPLATE.replace("{enriched}", ENRICH_HOUSES_SQL)


def parse_birthplace(persons: DataFrame) -> DataFrame:
    """One row per distinct persons id: ``id, lat, long`` parsed from ``place_of_birth``."""
    point = parse_point(F.col("place_of_birth"))
    return (
        persons.select("id", "place_of_birth")
        .dropDuplicates(["id"])
        .select("id", point["lat"].alias("lat"), point["long"].alias("long"))
    )


def pack_birthplace(points: DataFrame) -> DataFrame:
    """``id, place_of_birth`` as canonical JSON for the rows holding both coordinates."""
    return points.where(F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        "id", pack_point(F.col("lat"), F.col("long")).alias("place_of_birth")
    )


@F.pandas_udf(T.BooleanType())
def _differs_from_nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: s is not None and s != unicodedata.normalize("NFC", s))


def flag_not_nfc(names: DataFrame, column: str, flag: str) -> DataFrame:
    """``names`` plus ``flag``: whether ``column`` differs from its Unicode NFC form.

    ASCII text is always in NFC, so only rows with a non-ASCII character are
    sent (Arrow-batched) to the Python check; the rest are flagged on the JVM.
    """
    non_ascii = F.coalesce(F.col(column).rlike("[^\\x00-\\x7F]"), F.lit(False))
    checked = names.where(non_ascii).withColumn(flag, _differs_from_nfc(F.col(column)))
    return checked.unionByName(names.where(~non_ascii).withColumn(flag, F.lit(False)))


def owner_name_issues(clean: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per (house id, issue) over enriched houses, copies once.

    Issues: 'no_owner_row' (name NULL), 'empty_name' (''), 'padded' (leading or
    trailing white space), 'not_nfc' (differs from its NFC form). The NFC test
    runs once per person on the dimension and travels with the owner's name
    through the enrichment join.
    """
    names = flag_not_nfc(owner_full_names(persons), "full_name", "_not_nfc")
    right = names.select(
        F.col("id").alias("_owner_id"), F.col("full_name").alias("owner_full_name"), "_not_nfc"
    )
    enriched = (
        clean.select("id", "person_id")
        .distinct()
        .join(right, F.col("person_id") == F.col("_owner_id"), "left")
    )
    name = F.col("owner_full_name")
    issues = {
        "no_owner_row": name.isNull(),
        "empty_name": name == "",
        "padded": name.rlike("(?U)^\\s|\\s$"),
        "not_nfc": F.col("_not_nfc"),
    }
    return broken_rules(enriched, issues, ["id", "person_id"], name="issue").select("id", "issue", "person_id")
