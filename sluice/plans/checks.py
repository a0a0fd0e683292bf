"""Constraint checks over a folder's tables; each returns the offending keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import checks
from sluice.operators.joins import broadcast_if_measured_small, key_set_bytes
from sluice.session import new_run_folder
from sluice.sources.tables import read_houses, read_persons, read_target


def check_unique_person_id(spark: SparkSession, folder: str) -> DataFrame:
    """Persons ids carried by two or more rows (primary key), with ``row_count``."""
    return checks.duplicate_keys(read_persons(spark, folder))


def check_unique_house_id(spark: SparkSession, folder: str) -> DataFrame:
    """Houses ids carried by two or more rows, such as rows delivered twice, with ``row_count``."""
    return checks.duplicate_keys(read_houses(spark, folder))


def check_target_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Target ids stored more than once, as retried or concurrent writes leave them."""
    return checks.duplicate_keys(read_target(spark, folder))


def check_unique_national_code(spark: SparkSession, folder: str) -> DataFrame:
    """National codes held by two or more distinct persons, with their ids ascending; NULLs may repeat."""
    return checks.shared_values(read_persons(spark, folder), "national_code", "id", "person_ids")


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Houses whose non-NULL owner id names no person (foreign key), one row per house id.

    Owner ids are tested once each and the absent ones stored; only then are their houses looked up.
    """
    houses, persons = read_houses(spark, folder), read_persons(spark, folder)
    path = f"{new_run_folder(spark, 'check_references')}/absent_owners"
    checks.absent_references(houses, persons, "owner_id").write.parquet(path)
    absent = spark.read.parquet(path)
    absent = broadcast_if_measured_small(absent, key_set_bytes(absent.count()))
    return checks.dangling_references(houses, persons, "owner_id", absent=absent)


def check_target_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Target ids no houses row carries, with how many target rows hold them."""
    return checks.orphan_keys(read_target(spark, folder), read_houses(spark, folder))


def check_domains_houses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (houses id, rule) for values outside their domains or breaking column dependencies."""
    return checks.house_domain_violations(read_houses(spark, folder))


def check_domains_persons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (persons id, rule) for names, codes, birthplaces and birthdays outside their domains."""
    return checks.person_domain_violations(read_persons(spark, folder))
