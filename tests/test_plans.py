"""Physical plans: filters reach the scan, columns are pruned, no Python or cross joins in the load."""

from __future__ import annotations

import contextlib
import io

import pytest

from sluice.operators import joins
from sluice.operators.cleaning import clean_houses
from sluice.operators.enrich import add_owner_name, owner_full_names
from sluice.operators.keys import flag_loaded
from sluice.operators.reports import reconcile
from sluice.operators.selection import select_new_houses
from sluice.plans import checks as check_jobs
from sluice.sources.tables import read_houses, read_persons, read_target


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_completeness_filters_are_pushed_to_the_scan(spark, folder):
    plan = plan_text(clean_houses(read_houses(spark, folder)))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(area)" in plan
    assert "IsNotNull(owner_id)" in plan and "IsNotNull(time_stamp)" in plan


def test_enrichment_reads_only_the_name_columns_of_persons(spark, folder):
    new = select_new_houses(read_houses(spark, folder), read_persons(spark, folder), read_target(spark, folder))
    plan = plan_text(new)
    assert "ReadSchema: struct<id:bigint,f_name:string,l_name:string>" in plan
    assert "ReadSchema: struct<id:bigint>\n" in plan  # the target contributes its ids only


def test_load_runs_without_python_or_cross_joins(spark, folder):
    new = select_new_houses(read_houses(spark, folder), read_persons(spark, folder), read_target(spark, folder))
    plan = plan_text(new)
    for forbidden in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "job",
    [
        check_jobs.check_references,
        check_jobs.check_target_orphans,
    ],
)
def test_reports_use_no_cross_joins(spark, folder, job):
    plan = plan_text(job(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_broadcast_only_after_measuring(spark, folder):
    houses, target = clean_houses(read_houses(spark, folder)), read_target(spark, folder)
    assert "Broadcast" not in plan_text(flag_loaded(houses, target))  # no estimate-based broadcast
    assert "BroadcastExchange" in plan_text(flag_loaded(houses, target, key_count=1000))
    assert "Broadcast" not in plan_text(flag_loaded(houses, target, key_count=joins.BROADCAST_LIMIT_BYTES))


def test_names_broadcast_depends_on_measured_size(spark, folder):
    houses = clean_houses(read_houses(spark, folder))
    names = owner_full_names(read_persons(spark, folder))
    small = add_owner_name(houses, names, names_bytes=10_000)
    big = add_owner_name(houses, names, names_bytes=joins.BROADCAST_LIMIT_BYTES + 1)
    assert "BroadcastExchange" in plan_text(small)
    assert "Broadcast" not in plan_text(big)


SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def final_plan(df) -> str:
    df.collect()  # runs df's own query, so explain shows the adaptive plan it settled on
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_jobs_split_a_hot_owner_across_tasks(spark, skew_settings, folder, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from sluice.plans import sources as source_jobs

    # A third of the houses belong to one owner, who is in persons for one job and absent for the other.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    hot = F.xxhash64("id") % 3 == 0
    for name, owner in (("known", 1), ("absent", -5)):
        houses = read_houses(spark, folder).withColumn("owner_id", F.when(hot, F.lit(owner)).otherwise(F.col("owner_id")).cast("long"))
        # Several files, as Spark splits a hot partition by the tasks that read them.
        houses.repartition(8).write.parquet(f"{tmp_path}/{name}/houses.parquet")
        read_persons(spark, folder).write.parquet(f"{tmp_path}/{name}/persons.parquet")
    assert "SortMergeJoin(skew=true)" in final_plan(source_jobs.enrich_houses(spark, f"{tmp_path}/known"))
    assert "SortMergeJoin(skew=true)" in final_plan(check_jobs.check_references(spark, f"{tmp_path}/absent"))


def test_hot_owner_and_hot_id_are_split_across_tasks(spark, skew_settings):
    from pyspark.sql import functions as F

    from sluice.operators.keys import new_records

    # A third of the facts share owner 1 and id 0: one huge owner, one id delivered many times.
    # Their payload differs, so the shuffle cannot compress the hot partition away.
    facts = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 3000 + 2).alias("person_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    names = spark.range(0, 3000).select("id", F.concat(F.lit("n"), F.col("id")).alias("full_name"))
    assert "SortMergeJoin(skew=true)" in final_plan(add_owner_name(facts, names))
    target = spark.range(1, 30000, 7).select("id")
    assert "SortMergeJoin(skew=true)" in final_plan(new_records(facts, target))


def test_large_owner_meets_its_name_in_several_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from sluice.operators import enrich

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(enrich, "OWNER_ROWS", 500, raising=False)
    owner = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 900 + 2)
    facts = spark.range(9000).withColumn("person_id", owner.cast("long"))
    names = spark.range(800).select("id", F.concat(F.lit("n"), F.col("id")).alias("full_name"))
    monkeypatch.setattr(enrich, "broadcast_if_measured_small", lambda df, size: df)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = add_owner_name(facts, names, names_bytes=1)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert joined.columns == ["id", "person_id", "owner_full_name"]
    assert len({r.task for r in rows if r.person_id == 1}) > 1
    expected = {(r.id, r.person_id, f"n{r.person_id}" if r.person_id is not None and r.person_id < 800 else None) for r in facts.collect()}
    assert len(rows) == 9000 and {(r.id, r.person_id, r.owner_full_name) for r in rows} == expected


def test_reconciliation_holds_each_id_once(spark):
    # Made-up ids: 1 is on both sides, 2 waits (one of its rows is complete), 3 is incomplete, 4 only in the target.
    source = spark.createDataFrame([(1, 5), (1, 5), (2, None), (2, 7), (3, None)], "id long, area int")
    target = spark.createDataFrame([(1, 5), (4, 6), (4, 6)], "id long, area int")
    found = reconcile(source, target)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, "loaded"), (2, 2, 0, "pending"), (3, 1, 0, "rejected"), (4, 0, 2, "target_only")]
    assert "Join" not in plan_text(found)
