"""The incremental load: clean, test ids against the target, enrich, append, audit.

One run:

1. make sure the target and audit tables exist (created empty when absent; a
   read error is never taken for absence);
2. count the target's distinct ids (the audit's "existing" figure);
3. find the complete houses rows whose ids the target lacks, by a broadcast set
   of the target's ids (or, if that is too large, by shuffling ids only), enrich
   them with the owner's name and stage them as Parquet in the run's work folder;
4. append the staged rows that fit the target's types, by column name, and put
   the others in a quarantine table;
5. only then append one audit row.

Ids set aside by an earlier run count as handled, so rows the target cannot
hold are quarantined once rather than on every run.

Staging the new rows cuts their lineage to the target: re-reading the target
after the append would otherwise make them vanish. A stopped run can simply be
started again; the id test makes it append only what is still missing. One
writer per target is assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.columns import row_digest
from sluice.operators.audit import audit_row
from sluice.operators.checks import duplicate_keys, raise_if_any, split_duplicate_keys
from sluice.operators.cleaning import clean_houses, with_reasons
from sluice.operators.conform import conform_to_target, fits_target, misfits
from sluice.operators.enrich import add_owner_name, owner_full_names
from sluice.operators.id_bitmaps import fit_broadcast, flag_held
from sluice.operators.id_sets import flag_in_blocks, pick_ids, stored_blocks
from sluice.operators.joins import keyed_text_bytes, text_size
from sluice.operators.keys import LOADED_FLAG, flag_loaded
from sluice.operators.metrics import distinct_key_count
from sluice.sources.files import ParquetTable, read_declared
from sluice.sources.jdbc import JdbcTable

QUARANTINE = T.StructType(
    schemas.ENRICHED.fields + [T.StructField("reason", T.StringType())]
)


@dataclass
class LoadResult:
    """What one load did. ``rows`` are the new rows as staged (source types plus owner name)."""

    rows: DataFrame
    audit_row: DataFrame
    existing: int
    new: int
    old: int
    total: int
    quarantined: int


@dataclass
class IncrementalLoad:
    """An incremental load of houses into ``target``, audited in ``audit``.

    Both may be Parquet folders or database tables.

    ``work_folder`` must be unique to the run and on storage every executor
    reaches; the staged rows stay there. With ``dedupe`` repeated deliveries of
    a row are appended once and counted once.

    With ``incomplete`` the houses rows that cleaning drops are written there
    with their reasons (an extra pass over the houses) before the load goes on
    with the rest.

    ``repeated_persons`` says what to do with persons ids that occur in more
    than one row: ``"collapse"`` keeps one row per id (a person delivered twice
    must not double a house), ``"fail"`` raises ``ConstraintViolation`` before
    anything is written, ``"set_aside"`` writes those persons rows to the work
    folder and enriches without them.

    With ``loaded_ids`` (bitmaps of all ids that need no loading) the id test reads
    those instead of the target.
    """

    spark: SparkSession
    target: ParquetTable | JdbcTable
    audit: ParquetTable | JdbcTable
    quarantine: ParquetTable
    work_folder: str
    dedupe: bool = False
    repeated_persons: str = "collapse"
    incomplete: ParquetTable | None = None
    loaded_ids: DataFrame | None = None

    def handled_keys(self, target_rows: DataFrame) -> DataFrame:
        """Ids a load must not append again: those in the target and those an earlier load set aside.

        Rows whose values the target cannot hold never reach it; counting their
        ids as handled keeps a rerun from selecting them again.
        """
        keys = target_rows.select("id")
        set_aside = self.quarantine.read_or_none(self.spark)
        return keys if set_aside is None else keys.unionByName(set_aside.select("id"))

    def usable_persons(self, persons: DataFrame) -> DataFrame:
        """Persons after applying the ``repeated_persons`` policy."""
        if self.repeated_persons == "collapse":
            return persons
        if self.repeated_persons == "fail":
            raise_if_any(duplicate_keys(persons), "persons ids occur in more than one row")
            return persons
        if self.repeated_persons == "set_aside":
            kept, set_aside = split_duplicate_keys(persons)
            set_aside.write.mode("errorifexists").parquet(f"{self.work_folder}/persons_set_aside")
            return kept
        raise ValueError(f"unknown repeated_persons policy {self.repeated_persons!r}")

    def stage_owner_names(self, persons: DataFrame) -> tuple[DataFrame, int]:
        """Owner names (one row per person id) staged in the work folder, with their measured size."""
        path = f"{self.work_folder}/owner_names"
        measured = Observation("owner_names")
        owner_full_names(persons).select("id", "full_name").observe(
            measured, F.count(F.lit(1)).alias("rows"), text_size("full_name").alias("text")
        ).write.mode("errorifexists").parquet(path)
        size = keyed_text_bytes(measured.get["rows"], measured.get["text"])
        return self.spark.read.parquet(path), size

    def find_new_ids(
        self, candidates: DataFrame, target_rows: DataFrame | None, handled_count: int | None = None
    ) -> tuple[DataFrame, dict]:
        """Write the ids of candidates the target lacks to the work folder; return them and the counts.

        Only ids cross the network: candidates are reduced map-side to one row
        per id with its row count, and those rows meet the handled ids (broadcast
        when their measured count allows). ``total`` and ``old`` count rows,
        copies included; ``new_ids`` counts ids. With ``dedupe`` copies of a row
        count once, told apart by digests instead of whole rows.
        """
        if self.dedupe:
            candidates = candidates.select("id", row_digest(candidates.columns).alias("_row")).distinct()
        per_id = candidates.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
        seen = Observation("candidates")
        if self.loaded_ids is not None:
            tested = flag_held(per_id, self.loaded_ids)
        else:
            tested = flag_loaded(per_id, self.handled_keys(target_rows), key_count=handled_count)
        flagged = tested.observe(
            seen,
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(F.col(LOADED_FLAG), F.col("_rows"))), F.lit(0)).alias("old"),
            F.count_if(~F.col(LOADED_FLAG)).alias("new_ids"),
        )
        path = f"{self.work_folder}/new_ids"
        flagged.where(~F.col(LOADED_FLAG)).select("id").write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path), seen.get

    def find_new_rows(
        self, candidates: DataFrame, target_rows: DataFrame | None, handled_count: int | None = None
    ) -> tuple[DataFrame, dict]:
        """The candidates whose id the target lacks, copies kept, and the counts ``total`` and ``old``.

        The ids to test against are broadcast as bits, so candidates are neither shuffled
        nor grouped. Where they are too many for that, or copies have to be told apart
        for the counts, the new ids are found first (``find_new_ids``).
        """
        flagged = None
        if self.dedupe:
            pass
        elif self.loaded_ids is not None:
            if fit_broadcast(self.loaded_ids):
                flagged = flag_held(candidates, self.loaded_ids, broadcast=True)
        else:
            held = stored_blocks(self.handled_keys(target_rows), f"{self.work_folder}/held_ids")
            if held is not None:
                flagged = flag_in_blocks(candidates, held, LOADED_FLAG)
        if flagged is None:
            new_ids, seen = self.find_new_ids(candidates, target_rows, handled_count)
            return pick_ids(candidates, new_ids, seen["new_ids"]), seen
        seen = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(LOADED_FLAG).alias("old")).first().asDict()
        return flagged.where(~F.col(LOADED_FLAG)).drop(LOADED_FLAG), seen

    def stage_new_rows(
        self,
        houses: DataFrame,
        names: tuple[DataFrame, int],
        target_rows: DataFrame | None,
        handled_count: int | None = None,
    ):
        """Write the new, enriched rows to the work folder; return them with the observed counts.

        Two passes over the houses, so that the full rows never shuffle for the
        id test: the first counts, the second keeps the new rows. ``names`` are the staged
        owner names with their measured size; they are broadcast when it allows.
        ``handled_count`` bounds the number of handled ids.

        Counts are observed only in a job's final stage: Spark applies metric
        updates of a re-executed shuffle-map task again, but those of a final
        stage once per partition, so a lost executor cannot inflate them.
        """
        candidates = clean_houses(houses)
        names, names_bytes = names
        new, seen = self.find_new_rows(candidates, target_rows, handled_count)
        if self.dedupe:
            new = new.distinct()
        enriched = add_owner_name(new, names, names_bytes=names_bytes, counted=candidates).select(*schemas.ENRICHED_COLUMNS)
        staged_path = f"{self.work_folder}/new_rows"
        written = Observation("new_rows")
        enriched.observe(
            written,
            F.count(F.lit(1)).alias("new"),
            F.count_if(~fits_target()).alias("misfits"),
        ).write.mode("errorifexists").parquet(staged_path)
        staged = read_declared(self.spark, staged_path, schemas.ENRICHED)
        return staged, seen, written.get

    def new_candidates(self, houses: DataFrame) -> DataFrame:
        """Complete houses whose id the target lacks, copies kept, without owner names.

        Only the ids are stored in the work folder; nothing is appended or audited.
        """
        return self.find_new_rows(clean_houses(houses), self.target.read(self.spark))[0]

    def new_rows(self, houses: DataFrame, persons: DataFrame) -> DataFrame:
        """The rows a run would append, staged in the work folder; nothing is appended or audited."""
        return self.stage_new_rows(houses, self.stage_owner_names(persons), self.target.read(self.spark))[0]

    def run(self, houses: DataFrame, persons: DataFrame) -> LoadResult:
        persons = self.usable_persons(persons)
        if self.incomplete is not None:
            self.incomplete.append(with_reasons(houses))
        target_rows = self.target.open(self.spark)
        self.audit.ensure(self.spark)
        set_aside = self.quarantine.read_or_none(self.spark)
        # Three independent jobs; submitted together, Spark runs their tasks side by side.
        with ThreadPoolExecutor(max_workers=3) as pool:
            existing_job = pool.submit(lambda: distinct_key_count(target_rows).first()[0])
            aside_job = pool.submit(lambda: set_aside.count() if set_aside is not None else 0)
            names_job = pool.submit(self.stage_owner_names, persons)
            existing, names = existing_job.result(), names_job.result()
            handled = existing + aside_job.result()
        staged, seen, written = self.stage_new_rows(houses, names, target_rows, handled)
        new, quarantined = written["new"], written["misfits"]
        if new - quarantined > 0:
            self.target.append(conform_to_target(staged))
        if quarantined > 0:
            self.quarantine.append(misfits(staged))
        written_row = audit_row(self.spark, existing, new, seen["old"], seen["total"])
        self.audit.append(written_row)
        return LoadResult(
            rows=staged,
            audit_row=written_row,
            existing=existing,
            new=new,
            old=seen["old"],
            total=seen["total"],
            quarantined=quarantined,
        )


def quarantine_table(run_folder: str) -> ParquetTable:
    return ParquetTable(f"{run_folder}/quarantine", QUARANTINE)
