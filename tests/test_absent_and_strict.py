"""Loads into a folder without target tables, and birthplace texts that are not quite JSON."""

from __future__ import annotations

import os

import pytest

from sluice.functions.birthplace import parse_point
from sluice.plans import warehouse
from sluice.sources.files import SchemaMismatch
from sluice.sources.tables import read_houses


def test_only_whole_json_objects_are_parsed(spark):
    # Made-up texts, some deliberately broken.
    texts = {
        '{"lat": 35.7, "long": 51.3}': (35.7, 51.3),
        ' {"long":51.3,"x":[1,2],"lat":35} ': (35.0, 51.3),
        "{'lat': 35.7, 'long': 51.3}": None,
        '{"lat": 35.7, "long": 51.3} and more': None,
        '{"lat": 35.7, "long": 51.3}, {"lat": 1, "long": 2}': None,
        '{"lat": 35.7, "lo': None,
        '{"lat": "35.7", "long": 51.3}': (None, 51.3),
        "{}": None,
        "": None,
    }
    frame = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    found = {r.t: (r.lat, r.long) for r in frame.select("t", parse_point(frame.t).alias("p")).select("t", "p.*").collect()}
    assert found == {t: p or (None, None) for t, p in texts.items()} | {None: (None, None)}


def test_load_creates_absent_target_and_audit_tables(spark, data_dir, tmp_path):
    for name in ("persons", "houses"):
        os.symlink(data_dir / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    rows = warehouse.incremental_load(spark, str(tmp_path)).count()
    assert rows > warehouse.incremental_load(spark, str(data_dir / "sf0.001")).count()
    audit = warehouse.audit_append(spark, str(tmp_path)).collect()
    assert [r.existing_rows_in_clickhouse for r in audit] == [0]


@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_a_single_file_without_a_column_fails_the_read(spark, data_dir, tmp_path, names):
    houses = read_houses(spark, str(data_dir / "sf0.001"))
    # Spark takes a table's schema from one of its files; file names decide from which.
    whole, lacking = (tmp_path / "houses.parquet" / f"part={name}" for name in names)
    flat = tmp_path / "flat" / "houses.parquet"
    flat.mkdir(parents=True)
    houses.where("id % 2 = 0").coalesce(1).write.parquet(str(whole))
    houses.where("id % 2 = 1").drop("area").coalesce(1).write.parquet(str(lacking))
    for folder, name in zip((whole, lacking), names):
        (file,) = folder.glob("*.parquet")
        (flat / f"{name} +%.parquet").write_bytes(file.read_bytes())
    with pytest.raises(SchemaMismatch, match="missing column area"):
        read_houses(spark, str(tmp_path / "flat"))
