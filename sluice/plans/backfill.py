"""Backfills: load houses chunk by chunk (per UTC day, or per id range), in ascending chunk order.

Each chunk is loaded against the target as the earlier chunks left it and is
committed on its own: its rows are appended to the target, then one audit row,
then one ledger row.

What a run is going to write is decided and stored before its first write: the
rows, and a plan with every chunk's counts. A restart with the same folders
finishes the stored plan, and looks at what the interrupted chunk already wrote,
so nothing is stored or counted twice. Then it loads chunks that arrived since.

The heavy work runs once, not once per chunk. All candidates are tested
against the target's ids in one join; a new id is appended in the first chunk
that holds it (its copies with it), which is exactly what testing each chunk
against the target the earlier chunks left would give. Those rows are enriched
and staged once, partitioned by chunk. One more job writes what every chunk will
add to each table into a folder of its own, so that a chunk's commit only moves
these folders, one table after another, and takes no Spark job. Only one summary row
per chunk reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.columns import utc_date
from sluice.operators.audit import COUNT_COLUMNS, audit_row
from sluice.operators.cleaning import clean_houses
from sluice.operators.conform import conform_to_target, fits_target, misfits, to_target_types
from sluice.operators.enrich import add_owner_name, owner_full_names
from sluice.operators.id_sets import bit_of, flag_in_blocks, stored_blocks
from sluice.operators.joins import broadcast_if_measured_small, key_set_bytes, keyed_text_bytes, text_size
from sluice.operators.keys import LOADED_FLAG, new_records
from sluice.operators.metrics import distinct_key_count
from sluice.operators.selection import NEW_HOUSES_CTE
from sluice.plans.load import quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable, StagedFiles
from sluice.sources.tables import continued_audit, continued_target, read_houses, read_persons

CHUNK = "_chunk"

_CHUNKED_TEMPLATE = NEW_HOUSES_CTE + """,
cand AS (SELECT *, {chunk} AS chunk FROM enriched),
newc AS (SELECT *, {chunk} AS chunk FROM new_houses),
firsts AS (SELECT id, min(chunk) AS first_chunk FROM newc GROUP BY id),
app AS (SELECT n.* FROM newc n JOIN firsts f ON n.id = f.id AND n.chunk = f.first_chunk),
per AS (SELECT chunk, count(*) AS candidates FROM cand GROUP BY chunk),
appd AS (SELECT chunk, count(*) AS appended, count(DISTINCT id) AS new_ids FROM app GROUP BY chunk),
k0 AS (SELECT count(DISTINCT id) AS k FROM loaded_houses)
SELECT per.chunk AS {name}, per.candidates, coalesce(appd.appended, 0) AS appended,
       CAST(k0.k + sum(coalesce(appd.new_ids, 0)) OVER (ORDER BY per.chunk) AS BIGINT)
         AS target_keys_after
FROM per LEFT JOIN appd ON per.chunk = appd.chunk, k0
"""

# Per UTC day of the candidates: candidates, rows appended and distinct target ids afterwards.
CHUNKED_BACKFILL_SQL = _CHUNKED_TEMPLATE.replace(
    "{chunk}", "CAST(timezone('UTC', time_stamp) AS DATE)"
).replace("{name}", "load_date")

# Ids per range of a key range backfill.
RANGE_WIDTH = 50_000

# The same per id range of RANGE_WIDTH ids.
KEYRANGE_BACKFILL_SQL = _CHUNKED_TEMPLATE.replace(
    "{chunk}", f"CAST(floor((id - 1) / {RANGE_WIDTH}) * {RANGE_WIDTH} + 1 AS BIGINT)"
).replace("{name}", "range_start")


# What a plan stores of each chunk, beside the chunk itself.
PLAN = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("candidates", "appended", "misfits", "existing", "target_keys_after")]
    + [T.StructField("read_at", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in ("folder", "chunk_rule")]
)


@dataclass
class ChunkedBackfill:
    """Backfill ``target`` chunk by chunk; ``chunk_of`` maps a clean houses row to its chunk key.

    ``work_folder`` and the tables identify the backfill: give the same ones to
    resume it. ``chunk_rule`` describes how chunks are cut; a restart with
    another rule is refused, as its chunks would not match the ledger's.
    """

    spark: SparkSession
    target: ParquetTable
    audit: ParquetTable
    quarantine: ParquetTable
    ledger: ParquetTable
    work_folder: str
    chunk_of: Column
    chunk_name: str
    chunk_rule: str = ""

    @property
    def plan(self) -> ParquetTable:
        """Every chunk's counts, audit time and folder of staged rows, stored before the chunk is written."""
        chunk = T.StructField(CHUNK, self.ledger.schema[self.chunk_name].dataType)
        return ParquetTable(f"{self.work_folder}/plan", T.StructType([chunk, *PLAN.fields]))

    def _committed(self) -> dict:
        """Chunks the ledger holds, each with the distinct target ids after it."""
        done = self.ledger.read(self.spark).select(self.chunk_name, "target_keys_after")
        return {r[0]: r[1] for r in done.collect()}

    def _handled(self, target_rows: DataFrame) -> DataFrame:
        """Ids in the target and ids set aside because the target cannot store them."""
        set_aside = self.quarantine.read_or_none(self.spark)
        ids = target_rows.select("id")
        return ids if set_aside is None else ids.unionByName(set_aside.select("id"))

    def _stage(self, candidates: DataFrame, persons: DataFrame, target_rows: DataFrame, folder: str) -> DataFrame:
        """Write the new, enriched rows partitioned by chunk.

        The target's ids are broadcast as bits for the id test. Copies of a row share its
        chunk, so few ids lie in several chunks; only these are joined to keep the first.
        They and the owner names are stored before they are joined, so that rows sharing
        one id or owner can be split across tasks.
        """
        handled = self._handled(target_rows)
        held = stored_blocks(handled, f"{folder}/held_ids")
        new = new_records(candidates, handled) if held is None else flag_in_blocks(candidates, held, LOADED_FLAG).where(~F.col(LOADED_FLAG)).drop(LOADED_FLAG)
        chunks = new.groupBy("id").agg(F.min(CHUNK).alias("_first"), F.max(CHUNK).alias("_last"))
        chunks.where("_first < _last").drop("_last").write.parquet(f"{folder}/spread_ids")
        owner_full_names(persons).select("id", "full_name").write.parquet(f"{folder}/owner_names")
        spread = self.spark.read.parquet(f"{folder}/spread_ids")
        spread = broadcast_if_measured_small(spread, 2 * key_set_bytes(spread.count()))
        appended = new.join(spread, "id", "left").where(F.col("_first").isNull() | (F.col(CHUNK) == F.col("_first"))).drop("_first")
        names = self.spark.read.parquet(f"{folder}/owner_names")
        names_bytes = keyed_text_bytes(*names.agg(F.count(F.lit(1)), text_size("full_name")).first())
        enriched = add_owner_name(appended, names, names_bytes=names_bytes, counted=candidates).select(*schemas.ENRICHED_COLUMNS, CHUNK)
        # A few files per chunk; a large chunk is split over several tasks.
        enriched.hint("rebalance", CHUNK).write.partitionBy(CHUNK).parquet(f"{folder}/appended")
        return self._staged(folder)

    def _staged(self, folder: str) -> DataFrame:
        chunk = T.StructField(CHUNK, self.ledger.schema[self.chunk_name].dataType)
        return self.spark.read.schema(T.StructType([*schemas.ENRICHED.fields, chunk])).parquet(f"{folder}/appended")

    def _make_plan(self, houses: DataFrame, persons: DataFrame, done: dict) -> list[Row]:
        """Stage the rows of all chunks not committed yet and store what each chunk will write."""
        read_at = dt.datetime.now(dt.timezone.utc)
        candidates = clean_houses(houses).withColumn(CHUNK, self.chunk_of)
        counts = {r[CHUNK]: r["n"] for r in candidates.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("n")).collect()}
        chunks = sorted(c for c in counts if c not in done)
        if not chunks:
            return []
        if done:
            candidates = candidates.where(~F.col(CHUNK).isin(list(done)))
        target_rows = self.target.read(self.spark)
        folder = f"{self.work_folder}/attempt-{uuid.uuid4().hex[:8]}"
        # The id count and the staging are independent jobs; submitted together, their tasks run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            keys_job = pool.submit(lambda: distinct_key_count(target_rows).first()[0])
            staged = pool.submit(self._stage, candidates, persons, target_rows, folder).result()
            stored = keys_job.result()
        # Ids are counted as bits, 64 to a word, so a chunk's ids need not be shuffled one by one.
        words = staged.groupBy(CHUNK, F.shiftright("id", 6)).agg(
            F.count(F.lit(1)).alias("appended"),
            F.bit_or(bit_of("id")).alias("new"),
            F.count_if(~fits_target()).alias("misfits"),
            F.coalesce(F.bit_or(F.when(fits_target(), bit_of("id"))), F.lit(0).cast("long")).alias("stored"),
        )
        summaries = words.groupBy(CHUNK).agg(F.sum("appended"), F.sum(F.bit_count("new")), F.sum("misfits"), F.sum(F.bit_count("stored")))
        found = {r[CHUNK]: r for r in summaries.collect()}
        # The ledger's key count includes ids the target could not store, so it goes on from its last value.
        keys, rows = max([stored, *done.values()]), []
        for place, chunk in enumerate(chunks):
            appended, new_ids, misfit_n, stored_ids = found[chunk][1:] if chunk in found else (0, 0, 0, 0)
            keys += new_ids
            at = read_at + dt.timedelta(microseconds=place)
            rows.append((chunk, counts[chunk], appended, misfit_n, stored, keys, at, folder, self.chunk_rule))
            stored += stored_ids
        self.plan.append(self.spark.createDataFrame(rows, self.plan.schema).coalesce(1))
        return self._open_plan(done)

    def _open_plan(self, done: dict) -> list[Row]:
        """Planned chunks the ledger lacks, in order; one row per chunk reaches the driver."""
        planned = self.plan.read_or_none(self.spark)
        rows = planned.collect() if planned is not None else []
        if any(r["chunk_rule"] != self.chunk_rule for r in rows):
            raise ValueError(f"this backfill was started with chunks of {rows[0]['chunk_rule']!r}, not {self.chunk_rule!r}")
        return sorted((r for r in rows if r[CHUNK] not in done), key=lambda r: r[CHUNK])

    def _resume(self, step: Row) -> None:
        """Write what an interrupted run did not write of the planned chunk it stopped in.

        The audit row carries the time the houses were read, which also identifies it.
        """
        rows = self._staged(step["folder"]).where(F.col(CHUNK) == F.lit(step[CHUNK])).drop(CHUNK)
        fitting = new_records(conform_to_target(rows), self.target.read(self.spark))
        set_aside = self.quarantine.read_or_none(self.spark)
        others = misfits(rows) if set_aside is None else new_records(misfits(rows), set_aside)
        earlier = self.audit.read(self.spark).where(F.col("timestamp") == F.lit(step["read_at"]))
        audited = not earlier.isEmpty()
        if step["appended"] > step["misfits"]:
            self.target.append(fitting)
        if step["misfits"]:
            self.quarantine.append(others)
        if not audited:
            old = step["candidates"] - step["appended"]
            self.audit.append(
                audit_row(self.spark, step["existing"], step["appended"], old, step["candidates"], at=step["read_at"])
            )
        record = (step[CHUNK], step["candidates"], step["appended"], step["target_keys_after"])
        self.ledger.append(self.spark.createDataFrame([record], self.ledger.schema))

    def _write_additions(self, steps: list[Row], folder: str) -> None:
        """Write what the planned chunks ``steps`` add to each table to ``folder``, in one folder per table and chunk."""

        def write(rows: DataFrame, name: str, schema: T.StructType) -> None:
            typed = [F.col(f.name).cast(f.dataType) for f in schema.fields]
            rows.select(*typed, F.col(CHUNK)).write.mode("append").partitionBy(CHUNK).parquet(f"{folder}/{name}")

        for staged in sorted({s["folder"] for s in steps}):
            # Chunks are committed in order, so those still open follow one another.
            chunks = [s[CHUNK] for s in steps if s["folder"] == staged]
            rows = self._staged(staged).where(F.col(CHUNK).between(F.lit(chunks[0]), F.lit(chunks[-1])))
            write(to_target_types(rows.where(fits_target()), CHUNK), "target", self.target.schema)
            if any(s["misfits"] for s in steps):
                write(misfits(rows), "quarantine", self.quarantine.schema)
        chunk = self.ledger.schema[self.chunk_name].dataType
        planned = self.spark.createDataFrame(steps, self.plan.schema).withColumn(self.chunk_name, F.col(CHUNK).cast(chunk))
        write(planned, "ledger", self.ledger.schema)
        counts = [F.col("existing"), F.col("appended"), F.col("candidates") - F.col("appended"), F.col("candidates")]
        audits = planned.select(CHUNK, F.col("read_at").alias("timestamp"), *(n.alias(c) for n, c in zip(counts, COUNT_COLUMNS)))
        write(audits, "audit", self.audit.schema)

    def _commit(self, steps: list[Row]) -> None:
        """Write planned chunks, each as a whole before the next: its rows, its audit row, then its ledger row."""
        if not steps:
            return
        name = uuid.uuid4().hex[:8]
        folder = f"{self.work_folder}/additions-{name}"
        self._write_additions(steps, folder)
        for step in steps:

            def files(table: str) -> StagedFiles:
                return StagedFiles(self.spark, f"{folder}/{table}/{CHUNK}={step[CHUNK]}", f"{step[CHUNK]}-{name}")

            if step["appended"] > step["misfits"]:
                self.target.append(files("target"))
            if step["misfits"]:
                self.quarantine.append(files("quarantine"))
            self.audit.append(files("audit"))
            self.ledger.append(files("ledger"))

    def run(self, houses: DataFrame, persons: DataFrame) -> DataFrame:
        for table in (self.target, self.audit, self.ledger):
            table.ensure(self.spark)
        # Chunks are committed in order, so only the first open one can be half written.
        planned = self._open_plan(self._committed())
        if planned:
            self._resume(planned[0])
            self._commit(planned[1:])
        self._commit(self._make_plan(houses, persons, self._committed()))
        return self.ledger.read(self.spark)


def _ledger(run: str, chunk_name: str, chunk_type: str) -> ParquetTable:
    spec = [(chunk_name, chunk_type), ("candidates", "bigint"), ("appended", "bigint"), ("target_keys_after", "bigint")]
    types = {"date": T.DateType(), "bigint": T.LongType()}
    return ParquetTable(
        f"{run}/backfill_ledger", T.StructType([T.StructField(n, types[t]) for n, t in spec])
    )


def _backfill(spark: SparkSession, folder: str, label: str, chunk_of: Column, chunk_name: str, chunk_type: str, rule: str, run: str | None) -> DataFrame:
    run = run or new_run_folder(spark, label)
    job = ChunkedBackfill(
        spark,
        target=continued_target(folder, run),
        audit=continued_audit(folder, run),
        quarantine=quarantine_table(run),
        ledger=_ledger(run, chunk_name, chunk_type),
        work_folder=f"{run}/work",
        chunk_of=chunk_of,
        chunk_name=chunk_name,
        chunk_rule=rule,
    )
    return job.run(read_houses(spark, folder), read_persons(spark, folder))


def chunked_backfill(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Load houses one UTC day of ``time_stamp`` at a time, in date order; one ledger row per day.

    Name the ``run`` folder of an interrupted backfill to resume it.
    """
    return _backfill(spark, folder, "chunked_backfill", utc_date(F.col("time_stamp")), "load_date", "date", "UTC days", run)


def range_start(width: int) -> Column:
    """First id of the width-``width`` range holding the row's id: ranges are r*w+1 .. (r+1)*w."""
    r = F.floor((F.col("id") - 1) / F.lit(width))
    return (r * width + 1).cast("bigint")


def keyrange_backfill(spark: SparkSession, folder: str, width: int = RANGE_WIDTH, run: str | None = None) -> DataFrame:
    """Load houses in consecutive ranges of ``width`` ids, one range after another; one ledger row per range.

    The width is fixed, so the ranges stay where they are as the table grows.
    Name the ``run`` folder of an interrupted backfill to resume it.
    """
    return _backfill(spark, folder, "keyrange_backfill", range_start(width), "range_start", "bigint", f"{width} ids", run)
