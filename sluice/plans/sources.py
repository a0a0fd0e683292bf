"""Jobs that read, clean, dedupe and reshape the source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas
from sluice.operators import persons as person_ops
from sluice.operators.cleaning import clean_houses as clean_rows
from sluice.operators.cleaning import with_reasons
from sluice.operators.enrich import add_owner_name
from sluice.operators.enrich import owner_full_names as names_of
from sluice.operators.keys import distinct_by_key
from sluice.plans.warehouse import prepare_load
from sluice.session import new_run_folder
from sluice.sources.files import ParquetTable
from sluice.sources.tables import read_houses, read_persons



def scan_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Every houses row unchanged, after checking the stored schema against the declared one."""
    return read_houses(spark, folder)


def scan_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Every persons row unchanged, after checking the stored schema against the declared one."""
    return read_persons(spark, folder)


def clean_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Complete houses rows (no NULL, no NaN), ``owner_id`` renamed ``person_id``."""
    return clean_rows(read_houses(spark, folder))


def quarantine_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the houses rows cleaning drops, with their reasons, to a quarantine table; return ``id, reasons``."""
    run = new_run_folder(spark, "quarantine_houses")
    table = ParquetTable(f"{run}/houses_quarantine", schemas.HOUSES_QUARANTINE)
    table.append(with_reasons(read_houses(spark, folder)))
    return table.read(spark).select("id", "reasons")


def owner_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person id with the full name built from the two name parts."""
    return names_of(read_persons(spark, folder))


def enrich_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete house with its owner's full name (NULL when no person has that id).

    The names are stored and measured first, so that they are broadcast if small and
    Spark can split the houses of a large owner if not.
    """
    load, _ = prepare_load(spark, folder, "enrich_houses")
    names, names_bytes = load.stage_owner_names(read_persons(spark, folder))
    return add_owner_name(clean_rows(read_houses(spark, folder)), names, names_bytes=names_bytes)


def dedupe_houses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of equal houses rows (NULL = NULL, NaN = NaN)."""
    return distinct_by_key(read_houses(spark, folder))


def dedupe_persons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of equal persons rows; text is compared exactly."""
    return read_persons(spark, folder).distinct()


def parse_birthplace(spark: SparkSession, folder: str) -> DataFrame:
    """Per person id, latitude and longitude parsed from the birthplace JSON (NULL where absent)."""
    return person_ops.parse_birthplace(read_persons(spark, folder))


def pack_birthplace(spark: SparkSession, folder: str) -> DataFrame:
    """Per person id with both coordinates, the canonical birthplace JSON rounded to eight decimals."""
    return person_ops.pack_birthplace(person_ops.parse_birthplace(read_persons(spark, folder)))


def owner_name_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Owner names of enriched houses that would load badly: missing, empty, padded or not NFC."""
    return person_ops.owner_name_issues(clean_rows(read_houses(spark, folder)), read_persons(spark, folder))
