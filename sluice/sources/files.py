"""Parquet tables: declared-schema reads, absent-versus-broken detection, appends by name.

A table here is a Parquet folder that receives appends, optionally read together
with earlier read-only parts (for instance an export of the warehouse as it
stood). Every part is checked against the declared schema before any row is
used; a part whose path does not exist counts as absent, any other read error
propagates, so a broken or unreadable table is never mistaken for an empty one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


class TableAbsent(LookupError):
    """No part of a table exists yet."""


# Stored types that may be read as a wider declared type without loss.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
}


# File footers read side by side when a table's schema is checked.
FOOTERS_AT_ONCE = 32


def is_path_missing(exc: Exception) -> bool:
    """True when a read failed only because its path does not exist."""
    if not isinstance(exc, AnalysisException):
        return False
    condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def schema_differences(
    found: T.StructType, declared: T.StructType, allow_widening: bool = False
) -> list[str]:
    """Human-readable differences between a stored and a declared schema (names are case-sensitive)."""
    problems = []
    found_types = {f.name: f.dataType for f in found.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name, dtype in declared_types.items():
        if name not in found_types:
            problems.append(f"missing column {name} {dtype.simpleString()}")
        elif found_types[name] != dtype and not (
            allow_widening and (found_types[name], dtype) in _WIDENINGS
        ):
            problems.append(
                f"column {name} is {found_types[name].simpleString()}, declared {dtype.simpleString()}"
            )
    for name in found_types:
        if name not in declared_types:
            problems.append(f"undeclared column {name}")
    return problems


def stored_schemas(df: DataFrame) -> dict[str, str]:
    """The different Parquet schemas among the files behind ``df``, each with one file that has it.

    Only footers are read, many at a time. Spark itself consults a single file's and
    fills columns that others lack with NULL.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()

    def columns(uri: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files = sorted(df.inputFiles())
    with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
        return {schema: uri for uri, schema in zip(files, pool.map(columns, files))}


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, allow_widening: bool = False
) -> DataFrame:
    """Read a Parquet path and fail unless the columns of every file are exactly the declared ones.

    Only the file footers are consulted for the check, so it runs before any row
    is read. The result has the declared column order and types.
    """
    # A table's parts lie in folders of their own.
    df = spark.read.option("recursiveFileLookup", "true").parquet(path)
    found = {path: df.schema}
    different = stored_schemas(df)
    if len(different) > 1:
        found = {uri: spark.read.parquet(unquote(uri)).schema for uri in different.values()}
    for place, columns in found.items():
        problems = schema_differences(columns, schema, allow_widening)
        if problems:
            raise SchemaMismatch(f"{place}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_columns(df: DataFrame, schema: T.StructType) -> None:
    """Fail unless ``df`` has exactly the schema's column names, so a by-name write can't fill gaps with NULL."""
    missing = [c for c in schema.fieldNames() if c not in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if missing or extra:
        raise SchemaMismatch(f"columns missing {missing}, undeclared {extra}")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass(frozen=True)
class StagedFiles:
    """A folder of Parquet files that a job wrote in a table's columns and types, to be appended as they are.

    Appending only renames the folder, which takes no Spark job and shows readers all of its rows or none.
    """

    spark: SparkSession
    path: str
    name: str

    def move_into(self, table_path: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        table = hadoop.Path(table_path)
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(table)
        if not files.rename(hadoop.Path(self.path), hadoop.Path(table, self.name)):
            raise OSError(f"could not move {self.path} into {table_path}")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table: ``path`` receives appends; ``earlier`` parts are read with it but never written."""

    path: str
    schema: T.StructType
    earlier: tuple[str, ...] = ()

    def _read_part(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return read_declared(spark, part, self.schema, allow_widening=True)
        except AnalysisException as exc:
            if is_path_missing(exc):
                return None
            raise

    def read_or_none(self, spark: SparkSession) -> DataFrame | None:
        """All parts read together, or None when no part exists. Other read errors propagate."""
        frames = []
        for part in (*self.earlier, self.path):
            frame = self._read_part(spark, part)
            if frame is not None:
                frames.append(frame)
        return union_all(frames) if frames else None

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.read_or_none(spark)
        if df is None:
            raise TableAbsent(self.path)
        return df

    def exists(self, spark: SparkSession) -> bool:
        return self.read_or_none(spark) is not None

    def ensure(self, spark: SparkSession) -> bool:
        """Create the table empty with its schema when no part exists; return True if created.

        An existing table is never changed. ``mode("ignore")`` also keeps a
        concurrent creator's table intact.
        """
        if self.exists(spark):
            return False
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path)
        return True

    def open(self, spark: SparkSession) -> DataFrame:
        """The table's rows, creating it empty first when no part exists (``ensure`` and ``read`` in one)."""
        df = self.read_or_none(spark)
        if df is not None:
            return df
        self.ensure(spark)
        return self.read(spark)

    def append(self, df: DataFrame | StagedFiles) -> None:
        """Append rows matched to the table's columns by name, in its types, or files that hold such rows."""
        if isinstance(df, StagedFiles):
            df.move_into(self.path)
            return
        require_columns(df, self.schema)
        df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "append"
        ).parquet(self.path)

    def replace_part(self, part: str, df: DataFrame) -> None:
        """Write rows as the table's part ``part``, in place of what an earlier attempt at it wrote."""
        require_columns(df, self.schema)
        df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/{part}")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
