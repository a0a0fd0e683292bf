"""Last-value gauges in a text file that a metrics scraper reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The load's gauges: the count each shows, its name and its help text. Dashboards know them by these.
LOAD_GAUGES = {
    "existing_rows": ("Spark__existing_rows_in_clickhouse", "Number of existing rows in ClickHouse houses table"),
    "new_rows": ("Spark__new_rows_to_insert", "Number of new rows to insert into ClickHouse"),
    "old_rows": ("Spark__existing_rows_in_postgres", "Number of rows already existing in ClickHouse"),
    "total_rows": ("Spark__total_rows_in_postgres", "Total number of rows in PostgreSQL houses table"),
}


def exposition(gauges: list[tuple[str, str, int]]) -> str:
    """``(name, help, value)`` gauges in the Prometheus text format."""
    return "".join(f"# HELP {name} {said}\n# TYPE {name} gauge\n{name} {value}\n" for name, said, value in gauges)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` into the file ``path`` on any storage Spark reaches, replacing what it held as a whole.

    The text is written beside the file and then renamed over it, so a reader finds
    the old or the new text, and a write that fails leaves the old one.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    beside = hadoop.Path(place.getParent(), f"_{place.getName()}.{uuid.uuid4().hex}")
    files = place.getFileSystem(conf)
    try:
        out = files.create(beside, True)
        out.write(bytearray(text.encode()))
        out.close()
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(beside), files.makeQualified(place), options)
    except Exception:
        files.delete(beside, False)
        raise


def read_gauges(spark: SparkSession, path: str) -> DataFrame:
    """The gauges of a file in the text format: ``metric``, ``help``, ``value``."""
    whole = spark.read.text(path, wholetext=True)
    pattern = r"# HELP (\S+) ([^\n]*)\n# TYPE \S+ gauge\n\S+ (\S+)\n"
    found = F.explode(F.arrays_zip(*(F.regexp_extract_all("value", F.lit(pattern), F.lit(i)).alias(n) for i, n in enumerate(("metric", "help", "number"), 1))))
    return whole.select(found.alias("gauge")).select("gauge.metric", "gauge.help", F.col("gauge.number").cast("long").alias("value"))
