"""JDBC tables: parallel range-partitioned scans and batched appends by column name.

A plain JDBC read is one query on one connection, one partition. With a
numeric ``partition_column`` and its bounds the scan is split into
``num_partitions`` range queries that executors run in parallel; the bounds
only decide the split, rows outside them are still read. Writes go through
Spark's JDBC writer, which matches DataFrame columns to table columns by name.
Credentials are passed in, never read from globals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.files import SchemaMismatch, require_columns, schema_differences


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table; with ``schema`` the columns must match it exactly (names and types)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", fetch_size
    )
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if schema is None:
        return df
    problems = schema_differences(df.schema, schema, allow_widening=True)
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest ``key`` of a table, computed by the database, for ``jdbc_scan``'s split."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = jdbc_scan(spark, url, query, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    mode: str = "append",
) -> None:
    """Append rows by column name in the table's declared types; ``num_partitions`` caps open connections.

    An absent table is created. With ``mode="ignore"`` an existing one is left as it is.
    """
    require_columns(df, schema)
    rows = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    if num_partitions is not None:
        rows = rows.coalesce(num_partitions)
    writer = rows.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option(
        "batchsize", batch_size
    )
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


@dataclass(frozen=True)
class JdbcTable:
    """A database table that a load reads and appends to, as it does with a ``ParquetTable``.

    With ``key`` (a whole-number column) reads are split into ``connections`` ranges
    of it; appends use as many connections at most. Each connection commits its own
    rows, so a stopped append can leave some of them behind: run the load again, and
    its id test adds the others.
    """

    url: str
    name: str
    schema: T.StructType
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    key: str | None = None
    connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows in its declared types; fails if its columns differ."""
        if self.key is None:
            return jdbc_scan(spark, self.url, self.name, self.properties, self.schema)
        low, high = key_bounds(spark, self.url, self.name, self.key, self.properties)
        return jdbc_scan(spark, self.url, self.name, self.properties, self.schema, self.key, low, high + 1, self.connections)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table empty if the database lacks it."""
        jdbc_append(spark.createDataFrame([], self.schema), self.url, self.name, self.properties, self.schema, num_partitions=1, mode="ignore")

    def open(self, spark: SparkSession) -> DataFrame:
        self.ensure(spark)
        return self.read(spark)

    def append(self, df: DataFrame) -> None:
        jdbc_append(df, self.url, self.name, self.properties, self.schema, num_partitions=self.connections)
