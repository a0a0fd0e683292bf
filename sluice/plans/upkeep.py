"""Keeping a loaded target right: comparing it with the source, and refreshing it as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas
from sluice.operators import drift
from sluice.operators.cleaning import clean_houses
from sluice.operators.conform import fits_target, misfits
from sluice.operators.enrich import add_owner_name
from sluice.plans.warehouse import prepare_load
from sluice.sources.files import ParquetTable
from sluice.sources.sinks import publish
from sluice.sources.tables import read_houses, read_persons, read_target


def _compared(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, DataFrame, DataFrame, int, tuple[DataFrame, int], str]:
    """The target, the rows it should hold, the ids that differ (stored, with their number), owner names and the run folder."""
    load, run = prepare_load(spark, folder, label)
    names = load.stage_owner_names(read_persons(spark, folder))
    target = read_target(spark, folder)
    # Stored once, as they are read again for the ids that differ: houses meet their owners' names only here.
    drift.expected_rows(read_houses(spark, folder), *names).write.parquet(f"{run}/expected")
    expected = spark.read.schema(schemas.TARGET).parquet(f"{run}/expected")
    drift.differing_ids(target, expected).write.parquet(f"{run}/differing_ids")
    differing = spark.read.parquet(f"{run}/differing_ids")
    return target, expected, differing, differing.count(), names, run


def target_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded houses whose stored values differ from what a load would store today, with the differing columns."""
    target, expected, differing, count, _, _ = _compared(spark, folder, "target_drift")
    return drift.name_differences(target, expected, differing, count)


def refresh_target(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Bring the target in line with the source and return it: wrong rows corrected, missing ones added, copies dropped.

    The refreshed target is a new version of the table in a folder of its own. With
    ``table_name`` the catalog table moves to it in one step once it is complete, so
    readers see the old or the new version, and a refresh that fails leaves the old
    one. Source rows that the target can't hold are set aside in the run folder;
    whatever the target holds under their ids stays.
    """
    target, expected, differing, count, names, run = _compared(spark, folder, "refresh_target")
    too_large = clean_houses(read_houses(spark, folder)).where(~fits_target()).distinct()
    aside = misfits(add_owner_name(too_large, names[0], names_bytes=names[1]))
    aside.select(*schemas.ENRICHED_COLUMNS, "reason").write.parquet(f"{run}/quarantine")
    version = ParquetTable(f"{run}/loaded_houses", schemas.TARGET)
    version.append(drift.refreshed_rows(target, expected, differing, count))
    if table_name is not None:
        publish(spark, table_name, version.path)
    return version.read(spark)
