"""Refreshing and comparing the target, the feed's reconciliation, replayed loads and gauges, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import multiset
from sluice import schemas
from sluice.operators.feed_checks import reconcile_feed
from sluice.operators.history import replay_loads
from sluice.operators.intervals import ids_in_ranges
from sluice.operators.reports import price_trends
from sluice.plans import backfill, upkeep, warehouse
from sluice.session import new_run_folder
from sluice.sources import gauges
from sluice.sources.files import table_path


def at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, 0, 0, micros, tzinfo=dt.timezone.utc)


def house(id, owner=1, price=9_000, area=90, when=None, bedrooms=2.0, year="2001"):
    return (id, area, bedrooms, 1.0, year, 0, 1, False, 0, False, owner, price, when or at(1, micros=5))


def stored(id, name="Ada L", owner=1, price=9_000, area=90, when=None, bedrooms=2.0, year="2001"):
    return (id, area, bedrooms, 1.0, year, 0, 1, False, 0, False, price, owner, name, when or at(1))


def write_tables(spark, houses, persons, target) -> str:
    folder = new_run_folder(spark, "upkeep-test")
    for name, rows, schema in (("houses", houses, schemas.HOUSES), ("persons", persons, schemas.PERSONS), ("loaded_houses", target, schemas.TARGET)):
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder


PERSONS = [(1, "Ada", "L", None, None, None, at(1)), (2, "Bo", None, None, None, None, at(1))]


@pytest.fixture
def registry(spark) -> str:
    houses = [
        house(1), house(1),  # right, delivered twice
        house(2, price=8_000, year="2002"),  # corrected since it was loaded
        house(3, owner=2),  # the owner's name changed
        house(4, owner=99),  # the owner is gone
        house(5),  # not loaded yet
        house(6, price=3_000_000_000),  # no longer fits the target
        house(7, year=None),  # no longer complete
        house(8), house(-8),
    ]
    target = [stored(1), stored(2), stored(3, name="Bob", owner=2), stored(4, name="", owner=99), stored(6), stored(7), stored(8), stored(8), stored(900, name="Elsewhere"), stored(-8, area=1)]
    return write_tables(spark, houses, PERSONS, target)


def test_drift_names_the_columns_that_differ(spark, registry):
    found = {r.id: r.differing for r in upkeep.target_drift(spark, registry).collect()}
    assert found == {2: ["year", "house_price"], 3: ["owner_full_name"], -8: ["area"]}


def test_refresh_corrects_adds_and_drops_copies(spark, registry):
    refreshed = upkeep.refresh_target(spark, registry)
    want = [stored(1), stored(2, price=8_000, year="2002"), stored(3, name="Bo", owner=2), stored(4, name="", owner=99), stored(5), stored(6), stored(7), stored(8), stored(900, name="Elsewhere"), stored(-8)]
    assert multiset(refreshed.collect()) == multiset(spark.createDataFrame(want, schemas.TARGET).collect())
    # Right after a refresh nothing differs, a load appends nothing, and another refresh changes nothing.
    again = new_run_folder(spark, "refreshed")
    refreshed.write.parquet(table_path(again, "loaded_houses"))
    for name in ("houses", "persons"):
        spark.read.parquet(table_path(registry, name)).write.parquet(table_path(again, name))
    assert upkeep.target_drift(spark, again).count() == 0
    appended = warehouse.incremental_load(spark, again)
    assert appended.count() == 0
    assert multiset(upkeep.refresh_target(spark, again).collect()) == multiset(refreshed.collect())


def test_failed_refresh_leaves_the_old_version(spark, registry, monkeypatch):
    name = "refreshed_houses"
    first = upkeep.refresh_target(spark, registry, table_name=name)
    assert spark.table(name).count() == first.count()

    def broken(*args):
        # Fails while the new version is being written.
        return first.withColumn("area", F.raise_error(F.lit("made up for the test")).cast("int"))

    with monkeypatch.context() as patch:
        patch.setattr(upkeep.drift, "refreshed_rows", broken)
        with pytest.raises(Exception, match="made up for the test"):
            upkeep.refresh_target(spark, registry, table_name=name)
    assert multiset(spark.table(name).collect()) == multiset(first.collect())
    spark.sql(f"DROP TABLE {name}")


def test_feed_is_reconciled_with_overlaps_empty_ranges_and_unlogged_ids(spark):
    log = [
        (1, at(1), 1, 3, 10, 14), (1, at(1), 1, 3, 10, 14),  # delivered twice
        (2, at(1), None, None, 14, 20),  # persons insert failed; house 14 is in two cycles
        (3, at(1), 9, 8, 30, 29),  # ends the wrong way round
        (4, at(1), 5, 5, 1_000, 90_000_000_000),
    ]
    persons = [(i, *[None] * 5, at(1)) for i in (1, 2, 2, 5, 77)]
    houses = [house(10, owner=1), house(10, owner=1), house(12, owner=None), house(13, owner=5), house(14, owner=3), house(30, owner=1), house(31, owner=None), house(80_000_000_000, owner=5), house(-5, owner=2)]
    found = reconcile_feed(*(spark.createDataFrame(rows, schema) for rows, schema in ((log, schemas.FEED_LOG), (persons, schemas.PERSONS), (houses, schemas.HOUSES))))
    assert {tuple(r) for r in found.collect()} == {
        (1, 3, 2, 5, 4, 1, 1),
        (2, 0, 0, 7, 1, 0, 1),
        (3, 0, 0, 0, 0, 0, 0),
        (4, 1, 1, 89_999_999_001, 1, 0, 0),
        (None, 0, 1, 0, 3, 1, 2),
    }


def test_feed_check_compares_no_list_of_ids_with_another(spark):
    empty = (spark.createDataFrame([], schema) for schema in (schemas.FEED_LOG, schemas.PERSONS, schemas.HOUSES))
    assert "LeftAnti" not in reconcile_feed(*empty)._jdf.queryExecution().toString()


def test_ranges_of_all_lengths_find_their_ids(spark):
    edges = [-(2**63), -1000, -8, -1, 0, 7, 8, 63, 64, 5000, 2**40, 2**63 - 1]
    ranges = [(a, b) for a in edges for b in edges]
    found = ids_in_ranges(spark.createDataFrame([(i,) for i in edges], "id long"), spark.createDataFrame(ranges, "low long, high long"))
    assert multiset(found.select("id", "low", "high").collect()) == multiset((i, a, b) for a, b in ranges for i in edges if a <= i <= b)


def test_loads_are_replayed_from_creation_times(spark):
    audit = [(at(2), 0, 2, 0, 2), (at(2), 0, 2, 0, 2), (at(2), None, 2, 0, 2), (at(3, 5), 3, 1, 2, 3), (at(9), 4, 0, 4, 4)]
    target = [stored(1, when=at(1)), stored(1, when=at(1)), stored(2, when=at(2)), stored(3, when=at(3)), stored(900, when=at(8))]
    houses = [house(1, when=at(1)), house(2, when=at(2, micros=7)), house(3, when=at(3)), house(4, when=at(3, 4)), house(5, when=at(3, 4), year=None)]
    found = replay_loads(spark.createDataFrame(audit, schemas.AUDIT_STORED), spark.createDataFrame(target, schemas.TARGET), spark.createDataFrame(houses, schemas.HOUSES))
    # existing, new, old, total
    day_2, day_3, day_9 = (1, 2, 0, 2), (3, 1, 3, 4), (4, 0, 4, 4)
    assert multiset(r[1:] for r in found.collect()) == multiset([(0, 2, 0, 2, *day_2), (None, 2, 0, 2, *day_2), (3, 1, 2, 3, *day_3), (4, 0, 4, 4, *day_9)])


def test_backfill_appends_an_id_on_its_first_day_only(spark):
    houses = [house(1, when=at(2)), house(1, when=at(2)), house(1, when=at(3)), house(2, when=at(3)), house(3, price=3_000_000_000, when=at(3)), house(4)]
    ledger = backfill.chunked_backfill(spark, write_tables(spark, houses, PERSONS, [stored(4)]))
    assert {(r.load_date.day, *r[1:]) for r in ledger.collect()} == {(1, 1, 0, 1), (2, 2, 2, 2), (3, 3, 2, 4)}


def test_median_prices_are_exact(spark):
    prices = [100, 100, 100, 7, 250, 9_000, 1, 33, 100, 4]
    rows = [stored(i, price=p, area=3) for i, p in enumerate(prices)] + [stored(50, price=5, area=0), stored(60, price=10, area=4, bedrooms=1.0), stored(60, price=10, area=4, bedrooms=1.0)]
    found = {r.number_of_bedroom: (r.houses, r.median_price) for r in price_trends(spark.createDataFrame(rows, schemas.TARGET)).collect()}
    assert found == {2.0: (10, 100 / 3), 1.0: (1, 2.5)}
    even = [stored(i, price=p, area=1) for i, p in enumerate([-50, -3, 8, 1_000])]
    assert price_trends(spark.createDataFrame(even, schemas.TARGET)).first().median_price == 2.5


def test_gauges_are_replaced_as_a_whole(spark, registry, monkeypatch, tmp_path):
    place = str(tmp_path / "gauges" / "load.prom")
    first = {r.metric: r.value for r in warehouse.publish_gauges(spark, registry, place).collect()}
    assert first["Spark__existing_rows_in_clickhouse"] == 10 and len(first) == 4
    text = (tmp_path / "gauges" / "load.prom").read_text()
    assert text.count("# TYPE") == 4 and "\nSpark__total_rows_in_postgres 9\n" in text
    gauges.replace_text(spark, place, gauges.exposition([("one", "made up", 5)]))
    assert [tuple(r) for r in gauges.read_gauges(spark, place).collect()] == [("one", "made up", 5)]
    with pytest.raises(Exception):
        gauges.replace_text(spark, place, None)
    assert gauges.read_gauges(spark, place).count() == 1


def test_drift_joins_owner_names_once(spark, data_dir):
    # What differs is named from the stored rows, not by joining all houses with their owners again.
    read = upkeep.target_drift(spark, str(data_dir / "sf0.001")).inputFiles()
    assert read and not any("/houses.parquet" in file for file in read)
