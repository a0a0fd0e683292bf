"""Laws that hold for any input: counts add up, loading in pieces equals loading once, round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import multiset
from sluice import schemas
from sluice.functions.birthplace import pack_point, parse_point
from sluice.operators.metrics import approx_key_count, distinct_key_count
from sluice.plans.load import IncrementalLoad, quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable
from sluice.sources.tables import read_target
from sluice.synth.houses import generate_houses

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

house_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # id: small range, so copies and loaded ids are common
        st.sampled_from([None, 1.0, 2.0, float("nan")]),  # bathroom: NULL and NaN are defects
        st.sampled_from([None, 1, 2, 3, 99]),  # owner: NULL is a defect, 99 has no person
    ),
    max_size=40,
)


def _houses(spark, rows):
    full = [(i, 100, 2.0, b, "2010", 10, 1, False, 1, True, o, 10_000 + i, T0) for i, b, o in rows]
    # Rows equal in id are copies: keep the first variant of each id.
    first = {}
    for row in full:
        first.setdefault(row[0], row)
    return spark.createDataFrame([first[r[0]] for r in full], schemas.HOUSES)


def _persons(spark):
    rows = [(i, f"n{i}", None, "0123456789", "{}", dt.date(1980, 1, 1), T0) for i in (1, 2, 3)]
    return spark.createDataFrame(rows, schemas.PERSONS)


@SLOW
@given(house_rows)
def test_loading_in_pieces_equals_loading_once(spark, rows):
    houses, persons = _houses(spark, rows), _persons(spark)

    def load(run, piece):
        return IncrementalLoad(
            spark,
            target=ParquetTable(f"{run}/target", schemas.TARGET),
            audit=ParquetTable(f"{run}/audit", schemas.AUDIT),
            quarantine=quarantine_table(run),
            work_folder=new_run_folder(spark, "work"),
        ).run(piece, persons)

    once, pieces = new_run_folder(spark, "once"), new_run_folder(spark, "pieces")
    load(once, houses)
    load(pieces, houses.where(F.col("id") % 2 == 0))
    load(pieces, houses)

    def stored(run):
        return multiset(ParquetTable(f"{run}/target", schemas.TARGET).read(spark).collect())

    assert stored(once) == stored(pieces)


@SLOW
@given(st.integers(1, 300), st.integers(0, 2**31), st.integers(1, 10**9))
def test_generated_houses_are_repeatable_and_in_domain(spark, n, seed, first_id):
    persons = _persons(spark)
    a = generate_houses(spark, persons, n, seed, first_id, T0)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate_houses(spark, persons, n, seed, first_id, T0)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = a.collect()
    assert multiset(rows) == multiset(b.collect())
    assert sorted(r["id"] for r in rows) == list(range(first_id, first_id + n))
    for r in rows:
        assert 60 <= r["area"] <= 200 and r["number_of_bedroom"] in (1, 2, 3, 4)
        assert r["number_of_bathroom"] in (1, 1.5, 2, 2.5) and 2000 <= int(r["year"]) <= 2026
        assert 0 <= r["plot_size"] <= 60 and 0 <= r["floor"] <= 10 and 0 <= r["parking_lot_owned"] <= 5
        assert not r["is_plot_owned"] or (r["plot_size"] != 0 and r["floor"] <= 1)
        assert not r["is_single_unit"] or r["floor"] <= 1
        assert 70 * r["area"] <= r["house_price"] <= 180 * r["area"]
        assert r["owner_id"] in (None, 1, 2, 3)


@SLOW
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=20))
def test_birthplace_pack_then_parse_gives_rounded_numbers(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    packed = df.select("lat", "lon", pack_point(F.col("lat"), F.col("lon")).alias("text"))
    back = packed.select(
        F.round("lat", 8).alias("want_lat"),
        F.round("lon", 8).alias("want_lon"),
        parse_point(F.col("text")).alias("p"),
    ).collect()
    for row in back:
        assert row["p"]["lat"] == row["want_lat"] and row["p"]["long"] == row["want_lon"]


def test_approximate_key_count_within_five_percent(spark, data_dir):
    for name in ("sf0.001", "sf0.01", "odd"):
        target = read_target(spark, str(data_dir / name))
        exact = distinct_key_count(target).first()[0]
        estimate = approx_key_count(target).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact
        doubled = approx_key_count(target.unionByName(target)).first()[0]
        assert abs(doubled - exact) <= 0.05 * exact


def test_packed_birthplaces_parse_back_to_rounded_coordinates(spark, data_dir):
    from sluice.plans import sources

    for name in ("sf0.001", "odd"):
        folder = str(data_dir / name)
        parsed = sources.parse_birthplace(spark, folder)
        packed = sources.pack_birthplace(spark, folder)
        both = parsed.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
        assert packed.count() == both.count()
        again = packed.select("id", parse_point(F.col("place_of_birth")).alias("p")).join(both, "id")
        mismatched = again.where(
            (F.col("p.lat") != F.round("lat", 8)) | (F.col("p.long") != F.round("long", 8))
        )
        assert mismatched.count() == 0
        text = packed.first()["place_of_birth"]
        assert text.startswith('{"lat":') and '"long":' in text
