"""Incremental loads that can be repeated under their name, and that test ids against an index.

A load first decides what it will append and stores that, with its counts, as its
plan. Everything after that only writes what the plan says, each time into the
load's own part of a table, replacing what an earlier attempt left there. A load
that was stopped anywhere is therefore finished by running it, or the next one, again:
no row is lost or doubled, not even copies of one id of which only some were stored.

The ids that the target and the quarantine hold are kept as bitmaps, which each
load extends by its own. The target's rows are read once, when the index is made.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators import id_bitmaps
from sluice.operators.audit import audit_row
from sluice.operators.conform import conform_to_target, fits_target, misfits
from sluice.plans.load import IncrementalLoad, quarantine_table
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable, read_declared
from sluice.sources.tables import continued_audit, continued_target, read_houses, read_persons

INDEX = schemas.table("bucket bigint, stored boolean, bitmap binary")
PLANS = schemas.table("load string, staged string, existing bigint, new bigint, old bigint, total bigint, planned_at timestamp")
FINISHED = schemas.table("load string")


@dataclass
class NamedLoads:
    """Loads into ``target``, one after another, each with a name of its own.

    ``folder`` keeps the plans and the index; it has to be the same for all loads
    into one target, and on storage that every executor reaches. With ``dedupe``
    repeated deliveries of a row are appended once.
    """

    spark: SparkSession
    target: ParquetTable
    audit: ParquetTable
    quarantine: ParquetTable
    folder: str
    dedupe: bool = False

    def __post_init__(self) -> None:
        self.index = ParquetTable(f"{self.folder}/index", INDEX)
        self.plans = ParquetTable(f"{self.folder}/plans", PLANS)
        self.finished = ParquetTable(f"{self.folder}/finished", FINISHED)

    def _index_part(self, rows: DataFrame) -> DataFrame:
        """Bitmaps of the ids of ``rows``, apart for those ``stored`` and those set aside."""
        parts = [id_bitmaps.bitmaps(rows.where(F.col("stored") == kind)).withColumn("stored", F.lit(kind)) for kind in (True, False)]
        return parts[0].unionByName(parts[1])

    def loaded_ids(self) -> DataFrame:
        """The index of ids that need no loading, made from the target and the quarantine if there is none yet."""
        found = self.index.read_or_none(self.spark)
        if found is not None:
            return found
        rows = self.target.open(self.spark).select("id", F.lit(True).alias("stored"))
        aside = self.quarantine.read_or_none(self.spark)
        if aside is not None:
            rows = rows.unionByName(aside.select("id", F.lit(False).alias("stored")))
        self.index.replace_part("before", self._index_part(rows))
        return self.index.read(self.spark)

    def _plan(self, name: str, houses: DataFrame, persons: DataFrame) -> None:
        """Store the rows that load ``name`` will append, and its counts."""
        index = self.loaded_ids()
        existing = id_bitmaps.id_count(index.where("stored"))
        # A plan that was not finished is made anew elsewhere; only finished ones are listed.
        load = IncrementalLoad(
            self.spark, self.target, self.audit, self.quarantine, f"{self.folder}/work/{name}-{uuid.uuid4().hex[:12]}", dedupe=self.dedupe, loaded_ids=index
        )
        staged, seen, written = load.stage_new_rows(houses, load.stage_owner_names(persons), None)
        counts = (existing, written["new"], seen["old"], seen["total"])
        row = self.spark.range(1).select(
            F.lit(name).alias("load"), F.lit(f"{load.work_folder}/new_rows").alias("staged"),
            *(F.lit(n).cast("bigint").alias(c) for n, c in zip(counts, PLANS.fieldNames()[2:])), F.current_timestamp().alias("planned_at"),
        )
        self.plans.replace_part(name, row)

    def _carry_out(self, plan) -> None:
        staged = read_declared(self.spark, plan.staged, schemas.ENRICHED)
        self.target.replace_part(plan.load, conform_to_target(staged))
        self.quarantine.replace_part(plan.load, misfits(staged))
        self.index.replace_part(plan.load, self._index_part(staged.select("id", fits_target().alias("stored"))))
        self.audit.replace_part(plan.load, audit_row(self.spark, plan.existing, plan.new, plan.old, plan.total, plan.planned_at))
        self.finished.replace_part(plan.load, self.spark.range(1).select(F.lit(plan.load).alias("load")))

    def finish(self) -> dict[str, object]:
        """Carry out every plan that was not finished; return all plans by load."""
        plans = {row.load: row for row in self.plans.open(self.spark).collect()}
        done = {row.load for row in self.finished.open(self.spark).collect()}
        for name in sorted(plans.keys() - done, key=lambda n: plans[n].planned_at):
            self._carry_out(plans[name])
        return plans

    def run(self, name: str, houses: DataFrame, persons: DataFrame) -> DataFrame:
        """Append what the target lacks as load ``name`` and return it (source types and owner name).

        Loads that were stopped are finished first. A load that was already finished
        under this name appends nothing more and returns its rows again.
        """
        plans = self.finish()
        if name not in plans:
            self._plan(name, houses, persons)
            plans = self.finish()
        return read_declared(self.spark, plans[name].staged, schemas.ENRICHED)


def indexed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental load of ``folder``'s houses as two named loads: older houses first, then all.

    The second tests ids against the index that the first extended. Returns the rows of both.
    """
    run = new_run_folder(spark, "indexed_load")
    loads = NamedLoads(spark, continued_target(folder, run), continued_audit(folder, run), quarantine_table(run), f"{run}/loads")
    houses, persons = read_houses(spark, folder), read_persons(spark, folder)
    middle = houses.agg(F.percentile_approx("id", 0.5)).first()[0]
    first = loads.run("older", houses.where(F.col("id") <= F.lit(middle)), persons)
    return first.unionByName(loads.run("all", houses, persons))
