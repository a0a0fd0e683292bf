"""Writes that shape the stored data: key-sorted files and versioned replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import shared_folder
from sluice.sources.files import require_columns


def sort_by_key(df: DataFrame, key: str = "id", seed: int = 11) -> DataFrame:
    """Rows range-partitioned and sorted on ``key`` so each output file covers one key range.

    A random tie-breaker in the partitioning lets a key carried by a large share
    of the rows spread over neighbouring partitions; file key ranges then overlap
    only at their end values. Within a partition rows are ordered by the key and
    then every other column, so equal rows are stored next to each other. The rows
    are pinned first, so that a task running again draws the same tie-breakers.
    """
    shared_folder(df.sparkSession)  # the checkpoint below needs the shared folder
    others = [c for c in df.columns if c != key]
    return (
        df.checkpoint(eager=True)
        .repartitionByRange(F.col(key), F.rand(seed))
        .sortWithinPartitions(key, *others)
    )


def write_sorted(
    df: DataFrame, path: str, schema: T.StructType | None = None, key: str = "id", mode: str = "errorifexists"
) -> None:
    """Write ``df`` to ``path`` as Parquet files sorted by ``key``; Parquet min/max stats then prune key ranges."""
    if schema is not None:
        require_columns(df, schema)
        df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    sort_by_key(df, key).write.mode(mode).parquet(path)


def publish(spark: SparkSession, table_name: str, path: str) -> None:
    """Point catalog table ``table_name`` at the Parquet folder ``path``.

    A new version of a table is written to a fresh folder first; switching the
    catalog location afterwards is one metadata update, so readers that resolve
    the table by name see either the old or the new version, never a mix.
    """
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(table_name, path=path, source="parquet")


def compact(
    spark: SparkSession, rows: DataFrame, new_path: str, schema: T.StructType, table_name: str | None = None
) -> DataFrame:
    """Write ``rows`` made distinct and sorted by id as a new version at ``new_path``; return it.

    The old version is left in place until readers move: with ``table_name`` the
    catalog table is pointed at the new version in one metadata update.
    """
    write_sorted(rows.distinct(), new_path, schema)
    if table_name is not None:
        publish(spark, table_name, new_path)
    return spark.read.schema(schema).parquet(new_path)
