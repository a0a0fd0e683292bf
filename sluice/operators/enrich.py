"""Owner names and the enrichment of facts with them.

The names side is the persons dimension reduced to one row per id (a person
delivered twice must not double a house) and projected to two columns before
the join, a left outer equi-join. The names side is broadcast only when its
measured size allows; otherwise both sides shuffle on the owner id. One owner may
hold a large share of all houses. Those are counted, and their houses are spread over
several tasks, each with its own copy of the owner's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import full_name
from sluice.operators.joins import broadcast_if_measured_small, fits_broadcast

# Houses of one owner that meet the owner's name in one task; those of larger owners are spread over more.
OWNER_ROWS = 250_000

# One row per persons id with its full name (NULL parts skipped).
OWNER_FULL_NAMES_SQL = """
SELECT id, f_name AS first_name, l_name AS last_name, concat_ws(' ', f_name, l_name) AS full_name
FROM (SELECT DISTINCT id, f_name, l_name FROM persons)
"""


def owner_full_names(persons: DataFrame) -> DataFrame:
    """One row per distinct persons id: ``id, first_name, last_name, full_name``.

    Names are kept exactly as stored (no trimming, case or Unicode change).
    Copies of a person are collapsed with a partial aggregation before the shuffle.
    """
    return (
        persons.select("id", "f_name", "l_name")
        .dropDuplicates(["id"])
        .select(
            "id",
            F.col("f_name").alias("first_name"),
            F.col("l_name").alias("last_name"),
            full_name(F.col("f_name"), F.col("l_name")).alias("full_name"),
        )
    )


def add_owner_name(
    facts: DataFrame, names: DataFrame, key: str = "person_id", names_bytes: int | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """``facts`` plus ``owner_full_name`` from ``names`` (``id, full_name``); unmatched facts get NULL.

    With ``names_bytes`` (the measured size of ``names``) the names are
    broadcast when small enough; otherwise both sides shuffle on the owner id, and
    the facts of large owners are spread. Owners are counted in ``counted``, by default
    in ``facts``; give a table that holds them all if ``facts`` are costly to compute.
    """
    right = names.select(F.col("id").alias("_owner_id"), F.col("full_name").alias("owner_full_name"))
    if names_bytes is not None and not fits_broadcast(names_bytes):
        return _join_spread(facts, right, key, facts if counted is None else counted)
    if names_bytes is not None:
        right = broadcast_if_measured_small(right, names_bytes)
    return facts.join(right, facts[key] == right["_owner_id"], "left").drop("_owner_id")


def _join_spread(facts: DataFrame, right: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """The left join of ``facts`` and owner names with each large owner's facts in several parts."""
    sizes = counted.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > OWNER_ROWS) & F.col(key).isNotNull()).collect()
    owners = [row[key] for row in sizes]
    parts = max((-(-row["n"] // OWNER_ROWS) for row in sizes), default=1)

    def part(owner: Column, of_large: Column, of_others: Column) -> Column:
        return F.when(owner.isin(owners), of_large).otherwise(of_others) if owners else of_others

    one = F.lit(0).cast("long")
    dealt = facts.withColumn("_part", part(F.col(key), F.pmod(F.xxhash64(*facts.columns), F.lit(parts)), one))
    every = F.sequence(one, F.lit(parts - 1).cast("long"))
    copied = right.withColumn("_name_part", F.explode(part(F.col("_owner_id"), every, F.array(one))))
    same = (F.col(key) == F.col("_owner_id")) & (F.col("_part") == F.col("_name_part"))
    return dealt.join(copied, same, "left").drop("_owner_id", "_part", "_name_part")


def enrich_houses(clean: DataFrame, persons: DataFrame) -> DataFrame:
    """Every clean house (copies kept) with its owner's full name, NULL when no person has that id."""
    return add_owner_name(clean, owner_full_names(persons))
