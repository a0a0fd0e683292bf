"""Generated tables pass the library's own checks and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import multiset
from sluice.operators.checks import (
    dangling_references,
    duplicate_keys,
    house_domain_violations,
    person_domain_violations,
    shared_values,
)
from sluice.synth.feed import generate_batches
from sluice.synth.houses import generate_houses
from sluice.synth.persons import generate_persons

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_generated_persons_are_clean_and_unique(spark):
    persons = generate_persons(spark, 3000, 7, 1, START)
    assert person_domain_violations(persons).count() == 0
    assert duplicate_keys(persons).count() == 0
    assert shared_values(persons, "national_code", "id", "ids").count() == 0
    again = generate_persons(spark, 3000, 7, 1, START).repartition(5)
    assert multiset(persons.collect()) == multiset(again.collect())


def test_feed_cycles_own_their_houses(spark):
    persons, houses = generate_batches(spark, 20, 3, 100, 5000, START)
    assert persons.count() == 20 * 7 and houses.count() == 20 * 130
    assert house_domain_violations(houses).count() == 0
    assert dangling_references(houses, persons, "owner_id").count() == 0
    owners = houses.select(
        F.floor((F.col("id") - 5000) / 130).alias("cycle"),
        F.floor((F.col("owner_id") - 100) / 7).alias("owner_cycle"),
        "time_stamp",
    )
    assert owners.where(F.col("owner_cycle") != F.col("cycle")).count() == 0
    stamps = owners.groupBy("cycle").agg(F.min("time_stamp").alias("t")).orderBy("cycle").collect()
    gaps = {(b["t"] - a["t"]).total_seconds() for a, b in zip(stamps, stamps[1:])}
    assert gaps == {5.0}
    missing = houses.where(F.col("owner_id").isNull()).count() / houses.count()
    assert 0.05 < missing < 0.20  # one in eight owner picks is "nobody"


def test_generated_houses_pass_domain_checks(spark):
    persons = generate_persons(spark, 50, 1, 1, START)
    houses = generate_houses(spark, persons, 2000, 9, 1, START)
    assert house_domain_violations(houses).count() == 0
    assert dangling_references(houses, persons, "owner_id").count() == 0


def test_streamed_feed_equals_the_batch_feed(spark):
    from sluice.session import new_run_folder
    from sluice.synth.feed import feed_streams

    run = new_run_folder(spark, "test-feed-stream")
    _, houses_stream = feed_streams(spark, 3, 100, 5000, START)
    for _ in range(2):  # each run adds the next cycle
        query = (
            houses_stream.writeStream.format("parquet")
            .option("path", f"{run}/houses")
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    streamed = spark.read.parquet(f"{run}/houses")
    _, batch = generate_batches(spark, 2, 3, 100, 5000, START)
    assert multiset(streamed.collect()) == multiset(batch.collect())


def test_streamed_persons_equal_the_batch_feed(spark):
    from sluice.session import new_run_folder
    from sluice.synth.feed import feed_streams

    run = new_run_folder(spark, "test-feed-persons")
    persons_stream, _ = feed_streams(spark, 3, 100, 5000, START)
    for _ in range(3):  # each run adds the next cycle
        (
            persons_stream.writeStream.format("parquet")
            .option("path", f"{run}/persons")
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    batch, _ = generate_batches(spark, 3, 3, 100, 5000, START)
    assert multiset(spark.read.parquet(f"{run}/persons").collect()) == multiset(batch.collect())
