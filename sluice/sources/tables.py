"""The tables of one property registry, read from a folder of ``<name>.parquet`` tables.

``persons`` and ``houses`` are the sources, ``loaded_houses`` the warehouse
target and ``monitoring_metrics`` the audit history. Sources are read with their
declared schemas; a mismatch fails before any row is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas
from sluice.sources.files import ParquetTable, read_declared, table_path


def read_houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "houses"), schemas.HOUSES)


def read_persons(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "persons"), schemas.PERSONS)


def read_feed_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "feed_log"), schemas.FEED_LOG)


def target_table(folder: str) -> ParquetTable:
    """The warehouse target as it stands in ``folder``."""
    return ParquetTable(table_path(folder, "loaded_houses"), schemas.TARGET)


def audit_table(folder: str) -> ParquetTable:
    """The audit history as it stands in ``folder``; counts are widened to 64 bits on read."""
    return ParquetTable(table_path(folder, "monitoring_metrics"), schemas.AUDIT)


def read_target(spark: SparkSession, folder: str) -> DataFrame:
    return target_table(folder).read(spark)


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit history in its stored types (32-bit counts)."""
    return read_declared(spark, table_path(folder, "monitoring_metrics"), schemas.AUDIT_STORED)


def continued_target(folder: str, run_folder: str) -> ParquetTable:
    """The target of ``folder`` read as it stands, with this run's appends going to ``run_folder``.

    The existing files stay untouched, which lets a load run against a read-only
    snapshot of the warehouse.
    """
    return ParquetTable(
        f"{run_folder}/loaded_houses", schemas.TARGET, earlier=(table_path(folder, "loaded_houses"),)
    )


def continued_audit(folder: str, run_folder: str) -> ParquetTable:
    """The audit history of ``folder`` with this run's rows going to ``run_folder``."""
    return ParquetTable(
        f"{run_folder}/monitoring_metrics",
        schemas.AUDIT,
        earlier=(table_path(folder, "monitoring_metrics"),),
    )
