"""Sets of ids as bits against plain sets, and jobs that use them at sizes where plain ids are too many."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sluice.operators import id_bitmaps, id_sets, joins
from sluice.operators.keys import distinct_by_key
from sluice.operators.reports import freshness
from sluice.operators.selection import select_new_houses
from sluice.plans.warehouse import prepare_load
from sluice.sources.tables import read_houses, read_persons, read_target


def test_id_blocks_hold_exactly_the_given_ids(spark):
    rng = random.Random(5)
    edges = [0, 1, -1, 63, 64, 1023, 1024, -1024, -1025, 2**63 - 1, -(2**63)]
    held = {*edges[1:], *(rng.randint(-5_000, 5_000) for _ in range(2_000))}
    probes = [*held, 0, *range(-3_000, 3_000, 7), 2**40, None]
    ids = spark.createDataFrame([(i,) for i in [*held, *list(held)[:9], None]], "id long")
    blocks = id_sets.id_blocks(ids)
    found = id_sets.flag_in_blocks(spark.createDataFrame([(p,) for p in probes], "id long"), blocks, "held").collect()
    assert len(found) == len(probes)
    assert {r.id for r in found if r.held} == held & set(probes)
    assert blocks.agg(id_sets.held_ids()).first()[0] == len(held)


@pytest.mark.parametrize("limit", [10**6, 1_000, 0])
def test_rows_are_picked_alike_whatever_is_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rows = spark.range(3_000).selectExpr("nullif(id, 7) AS id", "id AS other")
    ids = spark.range(0, 3_000, 3)
    picked = id_sets.pick_ids(rows, ids, 1_000)
    assert {r.other for r in picked.collect()} == set(range(0, 3_000, 3))
    assert {r.other for r in id_sets.pick_ids(rows, ids, 1_000, "left_anti").collect()} == set(range(3_000)) - set(range(0, 3_000, 3))
    # Three blocks of ids fit where a thousand ids don't, so no row has to be sorted by its id.
    assert ("SortMergeJoin" in picked._jdf.queryExecution().toString()) == (limit == 0)


def test_new_rows_are_found_without_shuffling_houses(spark, data_dir, monkeypatch):
    # Too little for the new ids one by one, enough for all ids of the target as bits.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 4_000)
    folder = str(data_dir / "sf0.001")
    new = prepare_load(spark, folder, "id-sets-test")[0].new_candidates(read_houses(spark, folder))
    assert "SortMergeJoin" not in new._jdf.queryExecution().toString()
    assert new.count() == select_new_houses(*(read(spark, folder) for read in (read_houses, read_persons, read_target))).count()


def test_bitmaps_of_an_index_can_be_broadcast(spark):
    parts = id_bitmaps.bitmaps(spark.range(0, 100_000, 3))
    assert id_bitmaps.fit_broadcast(parts)
    flagged = id_bitmaps.flag_held(spark.range(100_000), parts, broadcast=True)
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().toString()
    assert flagged.where("_loaded AND id % 3 = 0").count() == flagged.where("_loaded").count() == 33_334


def test_pending_ids_are_counted_without_shuffling_them(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, day), (1, day), (-70_000, day), (None, day)], "id long, time_stamp timestamp")
    found = freshness(rows, rows, rows)
    assert "count(distinct" not in found._jdf.queryExecution().sparkPlan().toString()
    assert (found.first().pending_rows, found.first().pending_ids) == (4, 2)


def test_houses_are_dealt_before_they_are_made_distinct(spark):
    rows = spark.range(50).selectExpr("nullif(id % 9, 8) AS id", "double('NaN') AS x", "id % 2 AS y")
    found = distinct_by_key(rows)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))
