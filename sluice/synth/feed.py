"""A synthetic feed: cycles of persons and the houses they own, a fixed pause apart.

Cycle ``c`` adds ``persons_per_cycle`` persons and ``houses_per_cycle`` houses,
all stamped ``start + c * pause``. Each house is owned by one of its own cycle's
persons or by nobody, each equally likely; the owner is found by arithmetic on
the cycle number, so no join and no list of ids is needed. Ids are serial per
table, continuing from the given first ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.schemas import HOUSES_COLUMNS, PERSONS_COLUMNS
from sluice.sources.tables import read_houses, read_persons
from sluice.synth.houses import house_values_sql, house_columns, sql_uniform_int, uniform_int
from sluice.synth.persons import person_columns

_MICROS = 1_000_000


def _micros(moment: dt.datetime) -> int:
    """Microseconds since the epoch, exactly (no float rounding); naive times are local times."""
    aware = moment if moment.tzinfo else moment.astimezone()
    return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _cycle_time(start: dt.datetime, cycle, pause_seconds: int):
    return F.timestamp_micros(F.lit(_micros(start)) + cycle * F.lit(pause_seconds * _MICROS))


def generate_batches(
    spark: SparkSession,
    cycles: int,
    seed: int,
    first_person_id: int,
    first_house_id: int,
    start: dt.datetime,
    pause_seconds: int = 5,
    persons_per_cycle: int = 7,
    houses_per_cycle: int = 130,
) -> tuple[DataFrame, DataFrame]:
    """``(persons, houses)`` of ``cycles`` feed cycles."""
    key = F.col("id")
    person_cycle = F.floor((key - first_person_id) / persons_per_cycle)
    persons = spark.range(first_person_id, first_person_id + cycles * persons_per_cycle).select(
        *person_columns(key, seed, start, stamp=_cycle_time(start, person_cycle, pause_seconds))
    )
    cycle = F.floor((key - first_house_id) / houses_per_cycle)
    slot = uniform_int(seed, "owner", key, 0, persons_per_cycle)
    houses = spark.range(first_house_id, first_house_id + cycles * houses_per_cycle).select(
        *house_columns(key, seed, start, stamp=_cycle_time(start, cycle, pause_seconds)),
        F.when(slot < persons_per_cycle, F.lit(first_person_id) + cycle * persons_per_cycle + slot)
        .cast("bigint")
        .alias("owner_id"),
    )
    return persons.select(*PERSONS_COLUMNS), houses.select(*HOUSES_COLUMNS)


def generate_batches_like(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The houses of a feed continuing ``folder``'s tables: as many cycles as its houses fill,
    ids after its largest ones, starting after its newest house."""
    houses = read_houses(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("last"), F.max("time_stamp").alias("newest")
    ).first()
    last_person = read_persons(spark, folder).agg(F.max("id")).first()[0] or 0
    newest = houses["newest"] or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    cycles = max(1, -(-houses["n"] // 130))
    _, generated = generate_batches(
        spark, cycles, seed, last_person + 1, (houses["last"] or 0) + 1, newest + dt.timedelta(seconds=5)
    )
    return generated


def feed_streams(
    spark: SparkSession,
    seed: int,
    first_person_id: int,
    first_house_id: int,
    start: dt.datetime,
    pause_seconds: int = 5,
    persons_per_cycle: int = 7,
    houses_per_cycle: int = 130,
) -> tuple[DataFrame, DataFrame]:
    """``(persons, houses)`` of the same feed as streams: each micro-batch adds one cycle to each.

    Both come from Spark's ``rate-micro-batch`` source, whose counter stands in
    for the serial ids, so the streamed rows equal those of ``generate_batches``.
    """

    def counter(rows_per_batch: int) -> DataFrame:
        return (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .option("startTimestamp", int(start.timestamp() * 1000))
            .load()
        )

    person_key = F.col("value") + F.lit(first_person_id)
    person_cycle = F.floor(F.col("value") / persons_per_cycle)
    persons = counter(persons_per_cycle).select(
        *person_columns(person_key, seed, start, stamp=_cycle_time(start, person_cycle, pause_seconds))
    )
    house_key = F.col("value") + F.lit(first_house_id)
    cycle = F.floor(F.col("value") / houses_per_cycle)
    slot = uniform_int(seed, "owner", house_key, 0, persons_per_cycle)
    houses = counter(houses_per_cycle).select(
        *house_columns(house_key, seed, start, stamp=_cycle_time(start, cycle, pause_seconds)),
        F.when(slot < persons_per_cycle, F.lit(first_person_id) + cycle * persons_per_cycle + slot)
        .cast("bigint")
        .alias("owner_id"),
    )
    return persons.select(*PERSONS_COLUMNS), houses.select(*HOUSES_COLUMNS)


def _feed_houses_sql(seed: int, persons_per_cycle: int = 7, houses_per_cycle: int = 130, pause_seconds: int = 5) -> str:
    values = house_values_sql(seed, "h.id", "year(timezone('UTC', h.start))")
    drawn = ",\n       ".join(f"{sql} AS {name}" for name, sql in values.items())
    slot = sql_uniform_int(seed, "owner", "h.id", "0", str(persons_per_cycle))
    return f"""
WITH p AS (SELECT count(*) AS n, coalesce(max(id), 0) AS last_id, max(time_stamp) AS newest FROM houses),
q AS (SELECT coalesce(max(id), 0) AS last_person FROM persons),
g AS (SELECT greatest(1, CAST(ceil(n / {houses_per_cycle}.0) AS BIGINT)) AS cycles, last_id,
             newest + INTERVAL {pause_seconds} SECOND AS start FROM p),
h AS (SELECT g.last_id + 1 + i AS id, i // {houses_per_cycle} AS cycle, g.start, q.last_person
      FROM g, q, (SELECT unnest(range(0, (SELECT cycles * {houses_per_cycle} FROM g))) AS i)),
d AS (SELECT h.id, h.cycle, h.start, h.last_person, {drawn}, {slot} AS slot FROM h)
SELECT id, area, number_of_bedroom, number_of_bathroom, year, plot_size, floor, is_plot_owned,
       parking_lot_owned, is_single_unit,
       CASE WHEN slot < {persons_per_cycle} THEN last_person + 1 + cycle * {persons_per_cycle} + slot END
         AS owner_id,
       house_price, start + to_microseconds(cycle * {pause_seconds * _MICROS}) AS time_stamp
FROM d
"""


# ``generate_batches_like`` with its default seed: the houses of the feed cycles that continue the
# folder's tables.
FEED_HOUSES_SQL = _feed_houses_sql(42)
