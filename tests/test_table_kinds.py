"""Row digests, and a load between database tables, whose reads and writes go to Parquet here as no database runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.columns import row_digest
from sluice.operators.drift import differing_ids
from sluice.operators.metrics import table_counts
from sluice.plans.load import IncrementalLoad, quarantine_table
from sluice.session import new_run_folder
from sluice.sources import jdbc

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def house(id, price=9_000):
    return (id, 90, 2.0, 1.0, "2001", 0, 1, False, 0, False, 1, price, DAY)


def test_digests_tell_apart_where_a_null_stands(spark):
    rows = [(1.0, None), (None, 1.0), (None, None), (None, None), (float("nan"), 0.0), (float("nan"), -0.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    assert df.select(row_digest(["x", "y"]).alias("d")).distinct().count() == 4
    assert table_counts(df, "t").first() == ("t", 6, 4, 3)
    assert table_counts(df.limit(0), "t").first() == ("t", 0, 0, 0)


def test_drift_sees_a_value_in_the_wrong_column(spark):
    target = spark.createDataFrame([(1, 90, None, 2.0, "2001", 0, 1, False, 0, False, 5, 1, "A", DAY)], schemas.TARGET)
    expected = target.withColumns({"number_of_bedroom": F.col("number_of_bathroom"), "number_of_bathroom": F.col("number_of_bedroom")})
    assert [tuple(r) for r in differing_ids(target, expected).collect()] == [(1, "changed")]


def test_load_between_database_tables(spark, monkeypatch):
    folder = new_run_folder(spark, "database-test")

    def scan(spark, url, table, properties, schema=None, *split):
        if table.startswith("(SELECT MIN"):
            return spark.read.parquet(f"{folder}/target").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
        return spark.read.schema(schema).parquet(f"{folder}/{table}")

    def append(df, url, table, properties, schema, num_partitions=None, mode="append"):
        df.select(*schema.fieldNames()).write.mode(mode).parquet(f"{folder}/{table}")

    monkeypatch.setattr(jdbc, "jdbc_scan", scan)
    monkeypatch.setattr(jdbc, "jdbc_append", append)
    target = jdbc.JdbcTable("jdbc:none", "target", schemas.TARGET, key="id")
    audit = jdbc.JdbcTable("jdbc:none", "audit", schemas.AUDIT)
    persons = spark.createDataFrame([(1, "Ada", "L", None, None, None, DAY)], schemas.PERSONS)
    counts = []
    for n, ids in enumerate(([1, 1, 2], [2, 3])):
        load = IncrementalLoad(spark, target, audit, quarantine_table(folder), f"{folder}/work{n}", dedupe=True)
        done = load.run(spark.createDataFrame([house(i) for i in ids], schemas.HOUSES), persons)
        counts.append((done.total, done.new, done.old))
    assert counts == [(2, 2, 0), (2, 1, 1)]
    assert sorted(r.id for r in target.read(spark).collect()) == [1, 2, 3]
    assert audit.read(spark).count() == 2
