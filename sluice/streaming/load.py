"""Streaming incremental load: keep the target current while houses arrive.

Houses are read as a file stream with the declared schema; persons and the
target as they stand. Each micro-batch is cleaned, made distinct (copies in one
batch count once), tested against the ids already taken and enriched, then:

1. staged under ``appended/batch_id=<n>`` (the stream's record of what it added);
2. written to the target in its types, as a part of its own;
3. entered into the taken ids, and audited with one row under ``audit/batch_id=<n>``.

The ids taken, those of the target at start included, are kept as bitmaps: one
small part per micro-batch, merged every ``MERGED_BATCHES`` batches. A batch reads
the bitmaps of its own id range, so the thousandth batch costs what the second
does. No watermark is needed and late rows load like any other. A replayed
micro-batch (after a stop between the sink and the offset commit) writes the same
parts again, so nothing is lost or repeated. Progress lives in the checkpoint
folder; ``available_now`` processes what is there and stops.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.operators.audit import audit_row
from sluice.operators.cleaning import clean_houses
from sluice.operators.conform import conform_to_target, fits_target, misfits
from sluice.operators.enrich import add_owner_name, owner_full_names
from sluice.operators.id_bitmaps import bitmaps, flag_held, id_count, merged
from sluice.operators.keys import LOADED_FLAG
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable, is_path_missing, read_declared, table_path
from sluice.sources.tables import continued_target, read_persons

# Micro-batches whose taken ids are merged into one set of bitmaps.
MERGED_BATCHES = 64


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source lists a glob's matches, file or folder.

    A path that already is a glob is returned unchanged.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as exc:
        if is_path_missing(exc):
            return False
        raise


@dataclass
class StreamingLoad:
    """Micro-batch handler appending new houses to ``target``; state and records live in ``run_folder``.

    Rows the target cannot hold go to ``quarantine/batch_id=<n>``.
    """

    spark: SparkSession
    target: ParquetTable
    run_folder: str

    @property
    def appended_path(self) -> str:
        return f"{self.run_folder}/appended"

    @property
    def audit_path(self) -> str:
        return f"{self.run_folder}/audit"

    @property
    def quarantine_path(self) -> str:
        return f"{self.run_folder}/quarantine"

    def prepare(self, persons: DataFrame) -> None:
        """Create the target if absent; store the owner names and the ids the target holds at start, once."""
        self.target.ensure(self.spark)
        names_path = f"{self.run_folder}/owner_names"
        if not _completed(self.spark, names_path):
            owner_full_names(persons).select("id", "full_name").write.mode("overwrite").parquet(names_path)
        self.names = self.spark.read.parquet(names_path)
        if not _completed(self.spark, self._ids_path(0)):
            self._write_ids(bitmaps(self.target.read(self.spark)), self._ids_path(0))
        if not _completed(self.spark, self._keys_path(-1)):
            self._write_keys(id_count(self.spark.read.parquet(self._ids_path(0))), -1)

    def _ids_path(self, merged_before: int) -> str:
        """Bitmaps of all ids taken before a micro-batch, the target's at start included."""
        return f"{self.run_folder}/ids/before-{merged_before}"

    def _batch_ids_path(self, batch_id: int) -> str:
        return f"{self.run_folder}/ids/batch-{batch_id}"

    def _keys_path(self, batch_id: int) -> str:
        return f"{self.run_folder}/target_keys/batch-{batch_id}"

    def _write_ids(self, taken: DataFrame, path: str) -> None:
        taken.sort("bucket").write.mode("overwrite").parquet(path)

    def _write_keys(self, count: int, batch_id: int) -> None:
        """Note how many distinct ids the target holds after a micro-batch."""
        self.spark.range(1).select(F.lit(count).cast("long").alias("keys")).write.mode("overwrite").parquet(self._keys_path(batch_id))

    def _taken_before(self, batch_id: int) -> DataFrame:
        """Bitmaps of the ids that the target held at start or that earlier micro-batches took."""
        base = batch_id - batch_id % MERGED_BATCHES
        if base and not _completed(self.spark, self._ids_path(base)):
            self._write_ids(merged(self._taken_before(base - 1).unionByName(self.spark.read.parquet(self._batch_ids_path(base - 1)))), self._ids_path(base))
        return self.spark.read.parquet(self._ids_path(base), *(self._batch_ids_path(b) for b in range(base, batch_id)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged_path = f"{self.appended_path}/batch_id={batch_id}"
        candidates = clean_houses(batch).distinct()
        buckets = F.bitmap_bucket_number("id")
        counts = candidates.agg(F.count(F.lit(1)).alias("n"), F.min(buckets).alias("low"), F.max(buckets).alias("high")).first()
        if not _completed(self.spark, staged_path):
            taken = self._taken_before(batch_id).where(F.col("bucket").between(counts["low"], counts["high"]))
            new = flag_held(candidates, taken).where(~F.col(LOADED_FLAG))
            add_owner_name(new, self.names).select(*schemas.ENRICHED_COLUMNS).write.mode("overwrite").parquet(staged_path)
        staged = read_declared(self.spark, staged_path, schemas.ENRICHED)
        new_n, aside = staged.agg(F.count(F.lit(1)), F.count_if(~fits_target())).first()
        # Streams into one target keep their parts apart.
        self.target.replace_part(f"stream-{zlib.crc32(self.run_folder.encode())}-{batch_id}", conform_to_target(staged))
        misfits(staged).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        self._write_ids(bitmaps(staged), self._batch_ids_path(batch_id))
        existing = self.spark.read.parquet(self._keys_path(batch_id - 1)).first()[0]
        self._write_keys(existing + new_n - aside, batch_id)
        if counts["n"]:
            row = audit_row(self.spark, existing, new_n, counts["n"] - new_n, counts["n"])
            row.write.mode("overwrite").parquet(f"{self.audit_path}/batch_id={batch_id}")

    def start(
        self,
        houses_path: str,
        persons: DataFrame,
        available_now: bool = True,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        self.prepare(persons)
        reader = self.spark.readStream.schema(schemas.HOUSES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(stream_path(houses_path))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.run_folder}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def appended(self) -> DataFrame:
        """Every row the stream appended, in source types plus ``owner_full_name``, one per new id."""
        try:
            rows = self.spark.read.parquet(self.appended_path)
        except AnalysisException as exc:
            if is_path_missing(exc):
                return self.spark.createDataFrame([], schemas.ENRICHED)
            raise
        return rows.select(*schemas.ENRICHED_COLUMNS)

    def audit(self) -> DataFrame:
        """One audit row per micro-batch, with its ``batch_id``."""
        return self.spark.read.parquet(self.audit_path)


def run_to_end(load: StreamingLoad, houses_path: str, persons: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every houses file there is, stop, and return the appended rows."""
    query = load.start(houses_path, persons, available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return load.appended()


def streaming_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``folder``'s houses into its target (continued in a new run folder) and return what was appended."""
    run = new_run_folder(spark, "streaming_load")
    load = StreamingLoad(spark, continued_target(folder, run), run)
    return run_to_end(load, table_path(folder, "houses"), read_persons(spark, folder))
