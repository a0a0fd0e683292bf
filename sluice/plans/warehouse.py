"""Jobs that load into the warehouse target, over a folder of ``<name>.parquet`` tables.

Each job reads ``persons``, ``houses``, ``loaded_houses`` and
``monitoring_metrics`` from the folder. Jobs that write leave the folder's files
untouched: the target and audit tables are continued in a fresh run folder
under the cluster's shared folder (``spark.checkpoint.dir``), read together with
the folder's files, so a job can run against a read-only snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.operators.conform import conform_to_target as conform_rows
from sluice.operators.conform import misfits
from sluice.operators.ids import number_rows
from sluice.operators.metrics import load_gauges as gauges_of
from sluice.operators.selection import NEW_HOUSES_CTE
from sluice.plans.load import QUARANTINE, IncrementalLoad, LoadResult, quarantine_table
from sluice.session import new_run_folder, shared_folder
from sluice.sources.files import ParquetTable, read_declared
from sluice.sources.gauges import LOAD_GAUGES, exposition, read_gauges, replace_text
from sluice.sources.sinks import compact, write_sorted
from sluice.sources.tables import (
    audit_table,
    continued_audit,
    continued_target,
    read_houses,
    read_persons,
    target_table,
)

# Serial target ids for the load's new rows, continuing after the target's largest id.
APPEND_WITH_IDS_SQL = NEW_HOUSES_CTE + """, m AS (SELECT coalesce(max(id), 0) AS m FROM loaded_houses)
SELECT m.m + row_number() OVER (ORDER BY time_stamp, id) AS target_id, id, time_stamp
FROM new_houses, m
"""


# Rows set aside after they were given a target id.
NUMBERED_QUARANTINE = T.StructType([T.StructField("target_id", T.LongType()), *QUARANTINE.fields])


def prepare_load(spark: SparkSession, folder: str, label: str, dedupe: bool = False) -> tuple[IncrementalLoad, str]:
    """A load into ``folder``'s target, continued in a new run folder, and that run folder; nothing runs yet."""
    run = new_run_folder(spark, label)
    load = IncrementalLoad(
        spark,
        target=continued_target(folder, run),
        audit=continued_audit(folder, run),
        quarantine=quarantine_table(run),
        work_folder=f"{run}/work",
        dedupe=dedupe,
    )
    return load, run


def load_folder(spark: SparkSession, folder: str, label: str, dedupe: bool = False) -> tuple[LoadResult, IncrementalLoad, str]:
    """Run one incremental load of ``folder``'s houses into its target, continued in a new run folder."""
    load, run = prepare_load(spark, folder, label, dedupe)
    result = load.run(read_houses(spark, folder), read_persons(spark, folder))
    return result, load, run


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append every complete, owner-enriched house whose id the target lacks; audit the run.

    Returns the appended rows in their source types plus ``owner_full_name``
    (copies of a house row all appear, since only the id is tested).
    """
    return load_folder(spark, folder, "incremental_load")[0].rows


def dedup_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``incremental_load``, but repeated deliveries of a row are appended and counted once."""
    return load_folder(spark, folder, "dedup_incremental_load", dedupe=True)[0].rows


def target_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target after one load: the rows it held plus the new rows in its types."""
    _, load, _ = load_folder(spark, folder, "target_after_load")
    return load.target.read(spark)


def sorted_target_write(spark: SparkSession, folder: str) -> DataFrame:
    """The target after one load, stored as files sorted by id (per-file id ranges), read back."""
    _, load, run = load_folder(spark, folder, "sorted_target_write")
    path = f"{run}/loaded_houses_sorted"
    write_sorted(load.target.read(spark), path, schemas.TARGET)
    return read_declared(spark, path, schemas.TARGET)


def audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run one load and return the single audit row it appended (counts widened to 64 bits)."""
    return load_folder(spark, folder, "audit_append")[0].audit_row


def load_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """The load's four last-value gauges, kept as a one-row table that stays readable after the run."""
    run = new_run_folder(spark, "load_gauges")
    # Enrichment keeps one row per candidate, so the counts need no persons join.
    gauges_of(read_houses(spark, folder), target_table(folder).read(spark)).write.parquet(f"{run}/gauges")
    return spark.read.parquet(f"{run}/gauges")


def publish_gauges(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the load's four gauges to the text file ``path`` and return them as read back from it.

    The file is replaced as a whole and stays in its place, so a scraper always
    finds the latest values there. By default it lies in the shared folder.
    """
    path = path or f"{shared_folder(spark)}/gauges/load.prom"
    counts = gauges_of(read_houses(spark, folder), target_table(folder).read(spark)).first()
    replace_text(spark, path, exposition([(*LOAD_GAUGES[name], counts[name]) for name in LOAD_GAUGES]))
    return read_gauges(spark, path)


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """The load's new rows in the target's order and types; rows that can't be stored go to quarantine."""
    load, _ = prepare_load(spark, folder, "conform_to_target")
    staged = load.new_rows(read_houses(spark, folder), read_persons(spark, folder))
    load.quarantine.append(misfits(staged))
    return conform_rows(staged)


def append_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number the load's new rows after the target's largest id, append them, return the ids given.

    Ranks follow ascending ``time_stamp``, ties by ascending source id; rows that
    are exact copies take consecutive ranks. The stored rows carry the new id; rows
    the target can't hold go to quarantine with the id they were given.
    """
    load, run = prepare_load(spark, folder, "append_with_ids")
    largest = load.target.read(spark).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = load.new_rows(read_houses(spark, folder), read_persons(spark, folder))
    numbered = number_rows(new, ["time_stamp", "id"], start=largest, out="target_id")
    load.target.append(conform_rows(numbered.withColumn("id", F.col("target_id")).drop("target_id")))
    ParquetTable(f"{run}/numbered_quarantine", NUMBERED_QUARANTINE).append(misfits(numbered))
    return numbered.select("target_id", "id", "time_stamp")


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the target and audit tables when absent (never touching existing ones); return the target's rows."""
    target, audit = target_table(folder), audit_table(folder)
    target.ensure(spark)
    audit.ensure(spark)
    return target.read(spark)


def dedupe_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the target so each id is stored once, sorted by id, as a new version of the table.

    The compacted rows go to a fresh folder; readers move to it in one step
    (see ``sluice.sources.sinks.publish``), so none sees a partly replaced target.
    """
    run = new_run_folder(spark, "dedupe_target")
    compact(spark, target_table(folder).read(spark), f"{run}/loaded_houses", schemas.TARGET)
    return ParquetTable(f"{run}/loaded_houses", schemas.TARGET).read(spark)
