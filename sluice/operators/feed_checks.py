"""Checking a feed's cycles against its log: what each inserted, what arrived, and whose the houses are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.id_sets import bit_of
from sluice.operators.intervals import ids_in_ranges

COUNTS = ["persons_logged", "persons_found", "houses_logged", "houses_found", "ownerless", "foreign_owned"]

# Per logged cycle, and for ids that no cycle logged (cycle NULL): ids in the logged ranges, ids found, ownerless and foreign-owned houses.
RECONCILE_FEED_SQL = """
WITH log AS (SELECT DISTINCT * FROM feed_log),
p AS (SELECT DISTINCT id FROM persons),
h AS (SELECT DISTINCT id, owner_id FROM houses),
pc AS (SELECT l.cycle, p.id FROM log l JOIN p ON p.id BETWEEN l.first_person_id AND l.last_person_id),
hc AS (SELECT l.cycle, h.id, h.owner_id, coalesce(h.owner_id BETWEEN l.first_person_id AND l.last_person_id, FALSE) AS own
       FROM log l JOIN h ON h.id BETWEEN l.first_house_id AND l.last_house_id)
SELECT cycle, greatest(0, coalesce(last_person_id - first_person_id + 1, 0)) AS persons_logged,
       (SELECT count(*) FROM pc WHERE pc.cycle = log.cycle) AS persons_found,
       greatest(0, coalesce(last_house_id - first_house_id + 1, 0)) AS houses_logged,
       (SELECT count(*) FROM hc WHERE hc.cycle = log.cycle) AS houses_found,
       (SELECT count(*) FROM hc WHERE hc.cycle = log.cycle AND owner_id IS NULL) AS ownerless,
       (SELECT count(*) FROM hc WHERE hc.cycle = log.cycle AND owner_id IS NOT NULL AND NOT own) AS foreign_owned
FROM log
UNION ALL
SELECT NULL, 0, (SELECT count(*) FROM p WHERE id NOT IN (SELECT id FROM pc)), 0, count(*),
       count(*) FILTER (owner_id IS NULL), count(*) FILTER (owner_id IS NOT NULL)
FROM h WHERE id NOT IN (SELECT id FROM hc)
"""


def _span(low: str, high: str) -> Column:
    return F.greatest(F.lit(0).cast("long"), F.coalesce(F.col(high) - F.col(low) + 1, F.lit(0).cast("long")))


def _counts(rows: DataFrame, *groups: str, **counts: Column) -> DataFrame:
    """The given counts per group, and 0 for the others."""
    made = rows.groupBy(*groups).agg(*(F.coalesce(F.sum(value.cast("long")), F.lit(0)).alias(name) for name, value in counts.items()))
    return made.select(*(groups or [F.lit(None).cast("long").alias("cycle")]), *(F.col(c) if c in counts else F.lit(0).cast("long").alias(c) for c in COUNTS))


def _words(rows: DataFrame, *groups: str, **ids: Column) -> DataFrame:
    """Per group and ``_word`` of 64 neighbouring ids: which ids have a row that meets each condition, one bit an id."""
    bit = F.coalesce(bit_of("id"), F.lit(1).cast("long"))
    held = [F.coalesce(F.bit_or(F.when(met, bit)), F.lit(0).cast("long")).alias(name) for name, met in ids.items()]
    return rows.groupBy(*groups, F.shiftright("id", 6).alias("_word")).agg(*held)


def _unlogged(every: DataFrame, logged: DataFrame) -> DataFrame:
    """``found`` and ``ownerless`` ids of ``every`` without those that ``logged`` found in a cycle, as words."""
    none = F.lit(0).cast("long")
    both = every.withColumn("logged", none).unionByName(logged.select("_word", none.alias("found"), none.alias("ownerless"), F.col("found").alias("logged")))
    words = both.groupBy("_word").agg(*(F.bit_or(c).alias(c) for c in ("found", "ownerless", "logged")))
    return words.select(*(F.col(c).bitwiseAND(F.bitwise_not("logged")).alias(c) for c in ("found", "ownerless")))


def reconcile_feed(log: DataFrame, persons: DataFrame, houses: DataFrame) -> DataFrame:
    """Per cycle of ``log``: ids it logged and ids found, and the found houses without owner or with another cycle's.

    One more row, with a NULL cycle, counts the persons and houses that no cycle
    logged. Copies of a row count once; an id in the ranges of several cycles counts in each.

    Ids are gathered as bits, 64 to a word, so copies need not be removed first and
    a task holds a small part of what its ids would take.
    """
    cycles = log.dropDuplicates(["cycle"])
    people, owned = persons.select("id"), houses.select("id", "owner_id")
    one, ownerless = F.lit(True), F.col("owner_id").isNull()
    own = F.coalesce(F.col("owner_id").between(F.col("first_person_id"), F.col("last_person_id")), F.lit(False))
    inserted = _words(
        ids_in_ranges(people, cycles.select("cycle", F.col("first_person_id").alias("low"), F.col("last_person_id").alias("high"))), "cycle", found=one
    )
    built = _words(
        ids_in_ranges(owned, cycles.select("cycle", "first_person_id", "last_person_id", F.col("first_house_id").alias("low"), F.col("last_house_id").alias("high"))),
        "cycle", found=one, ownerless=ownerless, foreign=~ownerless & ~own,
    )
    no_person = _unlogged(_words(people, found=one, ownerless=~one), inserted)
    no_house = _unlogged(_words(owned, found=one, ownerless=ownerless), built)
    found, without_owner = F.bit_count("found"), F.bit_count("ownerless")
    parts = [
        cycles.select("cycle", _span("first_person_id", "last_person_id").alias(COUNTS[0]), F.lit(0).cast("long").alias(COUNTS[1]),
                      _span("first_house_id", "last_house_id").alias(COUNTS[2]), *(F.lit(0).cast("long").alias(c) for c in COUNTS[3:])),
        _counts(inserted, "cycle", persons_found=found),
        _counts(built, "cycle", houses_found=found, ownerless=without_owner, foreign_owned=F.bit_count("foreign")),
        _counts(no_person, persons_found=found),
        _counts(no_house, houses_found=found, ownerless=without_owner, foreign_owned=found - without_owner),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("cycle").agg(*(F.sum(c).alias(c) for c in COUNTS))
