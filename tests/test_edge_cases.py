"""Small hand-built inputs for the load's edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.columns import full_name
from sluice.operators.cleaning import clean_houses, quarantine_houses
from sluice.operators.conform import conform_to_target, misfits
from sluice.operators.keys import new_records
from sluice.plans.load import IncrementalLoad, quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable, SchemaMismatch, read_declared

T0 = dt.datetime(2026, 5, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def house(id_, owner=1, bathroom=1.5, year="2010", price=10_000, ts=T0, bedroom=2.0):
    return (id_, 100, bedroom, bathroom, year, 10, 1, False, 1, True, owner, price, ts)


def houses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.HOUSES)


def persons_df(spark, rows):
    full = [(i, f, l, "0123456789", '{"lat": 35.7, "long": 51.3}', dt.date(1980, 1, 1), T0) for i, f, l in rows]
    return spark.createDataFrame(full, schemas.PERSONS)


def test_full_name_skips_missing_parts(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("", "b")], "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == ["a", "", " b"]


def test_cleaning_drops_null_and_nan_only(spark):
    rows = [
        house(1, owner=None),
        house(2, bathroom=float("nan")),
        house(3, year=""),
        house(4, bathroom=float("inf")),
        house(5, bedroom=None),
    ]
    kept = sorted(r["id"] for r in clean_houses(houses_df(spark, rows)).collect())
    assert kept == [3, 4]
    reasons = {r["id"]: r["reasons"] for r in quarantine_houses(houses_df(spark, rows)).collect()}
    assert reasons == {1: ["owner_id"], 2: ["number_of_bathroom"], 5: ["number_of_bedroom"]}


def test_new_records_keep_copies_and_null_keys(spark):
    source = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    target = spark.createDataFrame([(1,), (None,)], "id bigint")
    got = sorted((r[0] for r in new_records(source, target).collect()), key=lambda v: (v is None, v))
    assert got == [2, 2, None]


def test_price_beyond_32_bits_is_set_aside_not_cast(spark):
    enriched = clean_houses(houses_df(spark, [house(1, price=3_000_000_000), house(2)])).withColumn(
        "owner_full_name", F.lit(None).cast("string")
    )
    fitted = conform_to_target(enriched).collect()
    assert [r["id"] for r in fitted] == [2]
    assert fitted[0]["owner_full_name"] == ""
    assert [r["reason"] for r in misfits(enriched).collect()] == ["house_price out of range"]


def test_conform_cuts_to_whole_seconds_and_keeps_infinity(spark):
    enriched = clean_houses(houses_df(spark, [house(1, bathroom=float("inf"))])).withColumn(
        "owner_full_name", F.lit("a b")
    )
    row = conform_to_target(enriched).select(
        F.unix_micros("time_stamp").alias("us"), "number_of_bathroom"
    ).first()
    assert row["us"] % 1_000_000 == 0
    assert math.isinf(row["number_of_bathroom"])


def _load(spark, run, dedupe=False):
    return IncrementalLoad(
        spark,
        target=ParquetTable(f"{run}/target", schemas.TARGET),
        audit=ParquetTable(f"{run}/audit", schemas.AUDIT),
        quarantine=quarantine_table(run),
        work_folder=f"{run}/work-{dt.datetime.now().timestamp()}",
        dedupe=dedupe,
    )


def test_second_load_adds_nothing_and_audits_after_write(spark):
    run = new_run_folder(spark, "test-rerun")
    houses = houses_df(spark, [house(1), house(1), house(2, owner=9), house(3, owner=None)])
    persons = persons_df(spark, [(1, "a", None), (1, "a", None)])
    first = _load(spark, run).run(houses, persons)
    assert (first.total, first.new, first.old, first.existing) == (3, 3, 0, 0)
    names = sorted((r["id"], r["owner_full_name"]) for r in first.rows.collect())
    assert names == [(1, "a"), (1, "a"), (2, None)]
    second = _load(spark, run).run(houses, persons)
    assert (second.total, second.new, second.old, second.existing) == (3, 0, 3, 2)
    target = ParquetTable(f"{run}/target", schemas.TARGET).read(spark)
    assert target.count() == 3
    audit = ParquetTable(f"{run}/audit", schemas.AUDIT).read(spark)
    assert sorted(r["new_rows_to_insert"] for r in audit.collect()) == [0, 3]


def test_dedupe_load_appends_each_id_once(spark):
    run = new_run_folder(spark, "test-dedupe")
    houses = houses_df(spark, [house(1), house(1), house(2)])
    result = _load(spark, run, dedupe=True).run(houses, persons_df(spark, [(1, "a", "b")]))
    assert (result.total, result.new, result.old) == (2, 2, 0)


def test_append_matches_columns_by_name(spark):
    run = new_run_folder(spark, "test-append")
    table = ParquetTable(f"{run}/target", schemas.TARGET)
    row = clean_houses(houses_df(spark, [house(7)])).withColumn("owner_full_name", F.lit("x"))
    reversed_cols = conform_to_target(row).select(*reversed(schemas.TARGET_COLUMNS))
    table.append(reversed_cols)
    stored = table.read(spark).first()
    assert stored["id"] == 7 and stored["owner_full_name"] == "x" and stored["house_price"] == 10_000


def test_append_rejects_missing_columns(spark):
    run = new_run_folder(spark, "test-append-missing")
    table = ParquetTable(f"{run}/target", schemas.TARGET)
    with pytest.raises(SchemaMismatch):
        table.append(spark.createDataFrame([(1,)], "id bigint"))


def test_scan_fails_on_schema_mismatch(spark):
    run = new_run_folder(spark, "test-scan")
    spark.createDataFrame([(1, "x")], "id int, f_name string").write.parquet(f"{run}/persons")
    with pytest.raises(SchemaMismatch, match="id is int, declared bigint"):
        read_declared(spark, f"{run}/persons", schemas.PERSONS)


def test_ensure_creates_absent_and_keeps_existing(spark):
    run = new_run_folder(spark, "test-ensure")
    table = ParquetTable(f"{run}/target", schemas.TARGET)
    assert table.ensure(spark) is True
    created = table.read(spark)
    assert created.count() == 0 and created.schema.simpleString() == schemas.TARGET.simpleString()
    row = clean_houses(houses_df(spark, [house(1)])).withColumn("owner_full_name", F.lit("x"))
    table.append(conform_to_target(row))
    assert table.ensure(spark) is False
    assert table.read(spark).count() == 1


def test_broken_target_is_not_taken_for_absent(spark):
    run = new_run_folder(spark, "test-broken")
    spark.createDataFrame([("not a target",)], "text string").write.text(f"{run}/target")
    table = ParquetTable(f"{run}/target", schemas.TARGET)
    with pytest.raises(Exception) as failure:
        table.ensure(spark)
    assert not isinstance(failure.value, LookupError)


def test_rerun_does_not_reselect_rows_set_aside(spark):
    run = new_run_folder(spark, "test-rerun-misfit")
    houses = houses_df(spark, [house(1, price=3_000_000_000), house(2)])
    persons = persons_df(spark, [(1, "a", "b")])
    first = _load(spark, run).run(houses, persons)
    assert (first.new, first.quarantined) == (2, 1)
    second = _load(spark, run).run(houses, persons)
    assert (second.new, second.old, second.total) == (0, 2, 2)
    assert second.rows.count() == 0
    assert quarantine_table(run).read(spark).count() == 1


def test_sorted_write_gives_files_with_disjoint_id_ranges(spark, data_dir):
    import glob

    import pyarrow.parquet as pq

    from sluice.sources.sinks import write_sorted
    from sluice.sources.tables import read_target

    run = new_run_folder(spark, "test-sorted")
    target = read_target(spark, str(data_dir / "odd"))
    # A third of the rows share one id, so the id's rows must spread over files.
    copies = F.explode(F.sequence(F.lit(1), F.lit(target.count() // 2)))
    hot = target.limit(1).withColumn("_copy", copies).drop("_copy")
    rows = target.unionByName(hot).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data, many files
    try:
        write_sorted(rows, f"{run}/sorted", schemas.TARGET)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for path in sorted(glob.glob(f"{run.removeprefix('file:')}/sorted/*.parquet")):
        ids = pq.read_table(path, columns=["id"]).column("id").to_pylist()
        if ids:
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (_, high), (low, _) in zip(ranges, ranges[1:]):
        assert high <= low
    assert len(ranges) > 1
    assert ParquetTable(f"{run}/sorted", schemas.TARGET).read(spark).count() == rows.count()


def test_repeated_persons_fail_or_are_set_aside_as_chosen(spark):
    from sluice.operators.checks import ConstraintViolation

    houses = houses_df(spark, [house(1, owner=1), house(2, owner=2)])
    persons = persons_df(spark, [(1, "a", "b"), (1, "a", "b"), (2, "c", None)])
    with pytest.raises(ConstraintViolation):
        run = new_run_folder(spark, "test-persons-fail")
        load = _load(spark, run)
        load.repeated_persons = "fail"
        load.run(houses, persons)
    assert ParquetTable(f"{run}/target", schemas.TARGET).read_or_none(spark) is None  # nothing written
    run = new_run_folder(spark, "test-persons-aside")
    load = _load(spark, run)
    load.repeated_persons = "set_aside"
    result = load.run(houses, persons)
    names = dict((r["id"], r["owner_full_name"]) for r in result.rows.collect())
    assert names == {1: None, 2: "c"}
    assert spark.read.parquet(f"{load.work_folder}/persons_set_aside").count() == 2


def test_load_can_set_incomplete_houses_aside(spark):
    run = new_run_folder(spark, "test-incomplete")
    load = _load(spark, run)
    load.incomplete = ParquetTable(f"{run}/incomplete", schemas.HOUSES_QUARANTINE)
    houses = houses_df(spark, [house(1), house(2, owner=None), house(3, bathroom=float("nan"))])
    result = load.run(houses, persons_df(spark, [(1, "a", "b")]))
    assert result.total == 1
    aside = {r["id"]: r["reasons"] for r in load.incomplete.read(spark).collect()}
    assert aside == {2: ["owner_id"], 3: ["number_of_bathroom"]}


def test_compaction_publishes_a_new_version(spark):
    from sluice.sources.sinks import compact

    run = new_run_folder(spark, "test-compact")
    rows = clean_houses(houses_df(spark, [house(2), house(1), house(1)])).withColumn("owner_full_name", F.lit("x"))
    first = compact(spark, conform_to_target(rows), f"{run}/v1", schemas.TARGET, table_name="compacted_target")
    assert sorted(r["id"] for r in first.collect()) == [1, 2]
    extra = conform_to_target(clean_houses(houses_df(spark, [house(3)])).withColumn("owner_full_name", F.lit("y")))
    compact(spark, first.unionByName(extra), f"{run}/v2", schemas.TARGET, table_name="compacted_target")
    assert sorted(r["id"] for r in spark.table("compacted_target").collect()) == [1, 2, 3]
    spark.sql("DROP TABLE compacted_target")


def test_composite_keys_test_new_rows_and_duplicates(spark):
    from sluice.operators.checks import duplicate_keys, orphan_keys
    from sluice.operators.keys import flag_loaded

    schema = "region string, id bigint, v string"
    source = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y"), ("a", 2, "z"), (None, 3, "n")], schema
    )
    target = spark.createDataFrame([("a", 1, "x"), (None, 3, "n"), ("c", 9, "q")], schema)
    key = ["region", "id"]
    got = sorted((r["region"] or "", r["id"]) for r in new_records(source, target, key).collect())
    assert got == [("", 3), ("a", 2), ("b", 1)]  # a NULL part never matches
    flagged = {(r["region"], r["id"], r["_loaded"]) for r in flag_loaded(source, target, key, key_count=3).collect()}
    assert ("a", 1, True) in flagged and ("b", 1, False) in flagged
    assert [(r["region"], r["id"], r["row_count"]) for r in duplicate_keys(source, key).collect()] == [("a", 1, 2)]
    orphans = sorted((r["region"] or "", r["id"]) for r in orphan_keys(target, source, key).collect())
    assert orphans == [("", 3), ("c", 9)]
