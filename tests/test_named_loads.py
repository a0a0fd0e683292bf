"""The id index against plain sets, and named loads that are stopped and started again."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import duck
from rows import assert_same_rows, multiset
from sluice import schemas
from sluice.operators import id_bitmaps
from sluice.operators.conform import conform_to_target
from sluice.operators.selection import NEW_HOUSES_SQL, select_new_houses
from sluice.plans import named_load
from sluice.plans.load import quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable
from sluice.sources.tables import continued_audit, continued_target, read_houses, read_persons, read_target


def test_bitmaps_hold_exactly_the_given_ids(spark):
    rng = random.Random(3)
    edges = [0, 1, -1, 32767, 32768, 32769, -32767, -32768, -32769, 2**63 - 1, -(2**63) + 1, 9_000_000_000_000]
    near = [e + d for e in edges[:-3] for d in (-1, 1)]
    held = {e for e in edges if e != 1} | {rng.randint(-100_000, 100_000) for _ in range(5_000)}
    probes = sorted({*edges, *near, *held, *range(-200, 200)})
    frame = spark.createDataFrame([(i,) for i in [*held, *list(held)[:50], None]], "id long")
    # In two overlapping parts.
    parts = id_bitmaps.bitmaps(frame.where("id IS NULL OR id % 3 = 0")).unionByName(id_bitmaps.bitmaps(frame))
    found = id_bitmaps.flag_held(spark.createDataFrame([(p,) for p in [*probes, None]], "id long"), parts).collect()
    assert {r.id for r in found if r._loaded} == held
    assert len(found) == len(probes) + 1
    assert id_bitmaps.id_count(parts) == len(held)
    assert id_bitmaps.id_count(parts.limit(0)) == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_indexed_load_equals_the_plain_selection(spark, data_dir, size):
    assert_same_rows(named_load.indexed_load(spark, str(data_dir / size)), NEW_HOUSES_SQL, duck(data_dir / size))


@pytest.mark.parametrize("stopped_at", range(5))
def test_stopped_load_is_finished_by_the_next(spark, data_dir, monkeypatch, stopped_at):
    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "named-load-test")
    houses, persons = read_houses(spark, folder), read_persons(spark, folder)
    # Every new house arrives three times, so that an append cut short leaves some copies of an id out.
    often = houses.where("id % 5 = 0").unionByName(houses.where("id % 5 = 0")).unionByName(houses)

    def loads() -> named_load.NamedLoads:
        return named_load.NamedLoads(spark, continued_target(folder, run), continued_audit(folder, run), quarantine_table(run), f"{run}/loads")

    calls = []

    def stopping(table, part, df, write=ParquetTable.replace_part):
        if part == "monday" and not table.path.endswith("/plans"):
            calls.append(table.path)
            if len(calls) == stopped_at + 1:
                # Half of the rows get through.
                write(table, part, df.where(F.rand(1) < 0.5))
                raise KeyboardInterrupt
        write(table, part, df)

    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "replace_part", stopping)
        with pytest.raises(KeyboardInterrupt):
            loads().run("monday", often, persons)
    want = select_new_houses(often, persons, read_target(spark, folder))
    # A later load finishes the stopped one and finds nothing else to do.
    assert loads().run("tuesday", often, persons).count() == 0
    appended = ParquetTable(f"{run}/loaded_houses", schemas.TARGET).read(spark)
    assert multiset(appended.collect()) == multiset(conform_to_target(want).collect())
    monday = loads().run("monday", often, persons)
    assert multiset(monday.collect()) == multiset(want.collect())
    audit = ParquetTable(f"{run}/monitoring_metrics", schemas.AUDIT).read(spark).orderBy("timestamp").collect()
    assert [r.new_rows_to_insert for r in audit] == [want.count(), 0]
    assert audit[1].existing_rows_in_clickhouse == read_target(spark, folder).select("id").union(appended.select("id")).distinct().count()
