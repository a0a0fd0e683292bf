"""Streaming, backfills and serial ids: each checked against the batch load over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import multiset
from sluice import schemas
from sluice.operators.ids import number_rows
from sluice.operators.selection import select_new_houses
from sluice.plans import backfill
from sluice.plans.load import quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable, table_path
from sluice.sources.tables import continued_target, read_houses, read_persons, read_target
from sluice.streaming import load as streaming
from sluice.streaming.load import StreamingLoad, run_to_end


def _expected_distinct_new(spark, folder):
    return select_new_houses(
        read_houses(spark, folder), read_persons(spark, folder), read_target(spark, folder), dedupe=True
    )


def test_streaming_equals_dedup_load_whatever_the_batch_sizes(spark, data_dir):
    folder = str(data_dir / "odd")
    run = new_run_folder(spark, "test-stream")
    # Split the houses into files so the stream sees several micro-batches,
    # with copies of rows landing in different batches.
    houses = read_houses(spark, folder)
    houses.repartition(5).write.parquet(f"{run}/houses_in")
    houses.where(F.col("id") % 7 == 0).repartition(2).write.mode("append").parquet(f"{run}/houses_in")
    load = StreamingLoad(spark, continued_target(folder, run), run)
    got = run_to_end(load, f"{run}/houses_in", read_persons(spark, folder), max_files_per_trigger=2)
    assert multiset(got.collect()) == multiset(_expected_distinct_new(spark, folder).collect())
    assert load.audit().select("batch_id").distinct().count() > 1
    assert got.groupBy("id").count().where("count > 1").count() == 0


def test_late_micro_batches_read_no_more_than_early_ones(spark, data_dir, monkeypatch):
    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "test-stream-ids")
    monkeypatch.setattr(streaming, "MERGED_BATCHES", 3)
    load = StreamingLoad(spark, continued_target(folder, run), run)
    load.prepare(read_persons(spark, folder))
    houses = read_houses(spark, folder)
    read = []
    for batch_id in range(8):
        # Ids of the two batches before arrive again.
        load.process(houses.where(F.pmod("id", F.lit(8)).between(batch_id - 2, batch_id)), batch_id)
        read.append(len({path.split("/")[-2] for path in load._taken_before(batch_id).inputFiles()}))
    assert read == [1, 2, 3, 1, 2, 3, 1, 2]
    assert multiset(load.appended().collect()) == multiset(_expected_distinct_new(spark, folder).collect())
    audit = load.audit().orderBy("batch_id").collect()
    target = load.target.read(spark)
    assert audit[-1].existing_rows_in_clickhouse == target.where(F.pmod("id", F.lit(8)) != 7).select("id").unionByName(read_target(spark, folder).select("id")).distinct().count()


def test_streaming_restart_repeats_nothing(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "test-stream-restart")
    houses = read_houses(spark, folder)
    houses.where(F.col("id") % 2 == 0).write.parquet(f"{run}/houses_in")
    persons = read_persons(spark, folder)

    def stream():
        load = StreamingLoad(spark, continued_target(folder, run), run)
        return run_to_end(load, f"{run}/houses_in", persons)

    first = stream().count()
    houses.where(F.col("id") % 2 == 1).write.mode("append").parquet(f"{run}/houses_in")
    both = stream()
    assert both.count() > first
    assert multiset(both.collect()) == multiset(_expected_distinct_new(spark, folder).collect())
    target = ParquetTable(f"{run}/loaded_houses", schemas.TARGET).read(spark)
    assert target.groupBy("id").count().where("count > 1").count() == 0


def test_replayed_micro_batch_appends_nothing_twice(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "test-stream-replay")
    load = StreamingLoad(spark, continued_target(folder, run), run)
    load.prepare(read_persons(spark, folder))
    batch = read_houses(spark, folder)
    load.process(batch, 0)
    load.process(batch, 0)
    target = ParquetTable(f"{run}/loaded_houses", schemas.TARGET).read(spark)
    assert target.groupBy("id").count().where("count > 1").count() == 0
    assert load.audit().count() == 1


def test_backfills_append_what_one_load_appends(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    new_rows = select_new_houses(read_houses(spark, folder), read_persons(spark, folder), read_target(spark, folder))
    keys_before = read_target(spark, folder).select("id").distinct().count()
    expected_keys = keys_before + new_rows.select("id").distinct().count()
    for job in (backfill.chunked_backfill, backfill.keyrange_backfill):
        ledger = job(spark, folder).collect()
        assert sum(r["appended"] for r in ledger) == new_rows.count()
        after = [r["target_keys_after"] for r in sorted(ledger, key=lambda r: r[0])]
        assert after == sorted(after) and after[-1] == expected_keys


def test_backfill_restart_resumes_after_last_committed_chunk(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "test-backfill-restart")
    houses = read_houses(spark, folder)

    def job(rows):
        return backfill.ChunkedBackfill(
            spark,
            target=continued_target(folder, run),
            audit=ParquetTable(f"{run}/audit", schemas.AUDIT),
            quarantine=quarantine_table(run),
            ledger=backfill._ledger(run, "range_start", "bigint"),
            work_folder=f"{run}/work",
            chunk_of=backfill.range_start(2000),
            chunk_name="range_start",
        ).run(rows, read_persons(spark, folder))

    # A first run that stopped early: it only saw the first range's rows.
    job(houses.where(F.col("id") <= 2000))
    ledger = job(houses).collect()
    assert sorted(r["range_start"] for r in ledger) == sorted({r["range_start"] for r in ledger})
    audits = ParquetTable(f"{run}/audit", schemas.AUDIT).read(spark).count()
    assert audits == len(ledger)
    target = ParquetTable(f"{run}/loaded_houses", schemas.TARGET).read(spark)
    new_ids = select_new_houses(houses, read_persons(spark, folder), read_target(spark, folder)).select("id").distinct()
    assert target.select("id").distinct().count() == new_ids.count()


class Stopped(Exception):
    """Stands for a job that ends right after a write."""


class StoppingTable(ParquetTable):
    def append(self, df):
        super().append(df)
        raise Stopped


def test_backfill_stopped_after_any_write_ends_like_an_unbroken_one(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    # The target cannot store a price beyond 32 bits.
    price = F.when(F.col("id") % 50 == 0, F.lit(2**40)).otherwise(F.col("house_price"))
    houses = read_houses(spark, folder).withColumn("house_price", price)

    def backfill_in(run, stop=None, width=2000):
        tables = {
            "target": continued_target(folder, run),
            "audit": ParquetTable(f"{run}/audit", schemas.AUDIT),
            "quarantine": quarantine_table(run),
            "ledger": backfill._ledger(run, "range_start", "bigint"),
        }
        if stop:
            table = tables[stop]
            tables[stop] = StoppingTable(table.path, table.schema, table.earlier)
        job = backfill.ChunkedBackfill(
            spark, **tables, work_folder=f"{run}/work", chunk_of=backfill.range_start(width), chunk_name="range_start", chunk_rule=str(width)
        )
        job.run(houses, read_persons(spark, folder))
        return {k: sorted(map(str, t.read(spark).drop("timestamp").collect())) for k, t in tables.items()}

    unbroken = backfill_in(new_run_folder(spark, "test-unbroken"))
    assert unbroken["quarantine"]
    for table in ("target", "quarantine", "audit", "ledger"):
        run = new_run_folder(spark, f"test-stopped-{table}")
        with pytest.raises(Stopped):
            backfill_in(run, stop=table)
        with pytest.raises(ValueError, match="started with chunks"):
            backfill_in(run, width=500)
        assert backfill_in(run) == unbroken


def test_serial_numbers_are_consecutive_and_ordered(spark):
    rows = [(i % 5, i) for i in range(200)] + [(0, 0)] * 50  # many equal keys
    df = spark.createDataFrame(rows, "ts long, id long").repartition(7)
    numbered = number_rows(df, ["ts", "id"], start=100, out="n").collect()
    numbers = sorted(r["n"] for r in numbered)
    assert numbers == list(range(101, 101 + len(rows)))
    by_number = sorted(numbered, key=lambda r: r["n"])
    keys = [(r["ts"], r["id"]) for r in by_number]
    assert keys == sorted(keys)


def test_serial_numbers_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "ts long, id long")
    one = {(r["ts"], r["id"]): r["n"] for r in number_rows(df.coalesce(1), ["ts", "id"], out="n").collect()}
    many = {(r["ts"], r["id"]): r["n"] for r in number_rows(df.repartition(9), ["ts", "id"], out="n").collect()}
    assert one == many


def test_stream_path_glob_reads_one_file(spark, data_dir):
    from sluice.streaming.load import stream_path

    path = table_path(str(data_dir / "sf0.001"), "houses")
    assert spark.read.parquet(stream_path(path)).count() == spark.read.parquet(path).count()


def test_load_without_broadcasts_gives_the_same_rows_and_counts(spark, data_dir, monkeypatch):
    from sluice.operators import joins
    from sluice.plans.warehouse import load_folder

    folder = str(data_dir / "odd")
    with_broadcasts = load_folder(spark, folder, "test-broadcast")[0]
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    shuffled = load_folder(spark, folder, "test-shuffled")[0]
    def counts(result):
        return (result.existing, result.new, result.old, result.total, result.quarantined)

    assert counts(with_broadcasts) == counts(shuffled)
    assert multiset(with_broadcasts.rows.collect()) == multiset(shuffled.rows.collect())


def test_stream_audit_counts_ids_the_target_holds(spark, data_dir):
    folder = str(data_dir / "odd")
    run = new_run_folder(spark, "test-stream-audit")
    houses = read_houses(spark, folder)
    for part in range(3):
        houses.where(F.col("id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{run}/houses_in")
    load = StreamingLoad(spark, continued_target(folder, run), run)
    run_to_end(load, f"{run}/houses_in", read_persons(spark, folder), max_files_per_trigger=1)
    target = continued_target(folder, run).read(spark)
    audits = load.audit().orderBy("batch_id").collect()
    assert len(audits) > 1
    last = audits[-1]
    stored_before_last = target.select("id").distinct().count() - (
        last["new_rows_to_insert"] - spark.read.parquet(f"{run}/quarantine").where(f"batch_id = {last['batch_id']}").count()
    )
    assert last["existing_rows_in_clickhouse"] == stored_before_last


def test_backfill_and_load_of_no_houses_write_nothing_but_their_records(spark, data_dir):
    from sluice.plans.load import IncrementalLoad

    folder = str(data_dir / "sf0.001")
    run = new_run_folder(spark, "test-empty")
    empty = read_houses(spark, folder).limit(0)
    ledger = backfill.ChunkedBackfill(
        spark,
        target=continued_target(folder, run),
        audit=ParquetTable(f"{run}/audit", schemas.AUDIT),
        quarantine=quarantine_table(run),
        ledger=backfill._ledger(run, "load_date", "date"),
        work_folder=f"{run}/work",
        chunk_of=backfill.utc_date(F.col("time_stamp")),
        chunk_name="load_date",
    ).run(empty, read_persons(spark, folder))
    assert ledger.count() == 0
    assert continued_target(folder, run).read(spark).count() == read_target(spark, folder).count()
    load = IncrementalLoad(
        spark,
        target=ParquetTable(f"{run}/fresh_target", schemas.TARGET),
        audit=ParquetTable(f"{run}/fresh_audit", schemas.AUDIT),
        quarantine=quarantine_table(run),
        work_folder=f"{run}/load-work",
    )
    result = load.run(empty, read_persons(spark, folder))
    assert (result.total, result.new, result.old, result.existing) == (0, 0, 0, 0)
    assert result.rows.count() == 0
    assert ParquetTable(f"{run}/fresh_audit", schemas.AUDIT).read(spark).count() == 1


def test_backfill_takes_no_more_spark_jobs_for_more_chunks(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    try:
        spark.sparkContext.setJobGroup("many-chunks", "backfill")
        ledger = backfill.keyrange_backfill(spark, folder, width=40)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-chunks"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < ledger.count()
