"""Comparing the warehouse target with what a load would store today, by row digests.

A digest of 128 bits stands for a row's values, so only ``(id, digest)`` pairs
are shuffled to find the ids that differ. Whole rows are read again for those ids
alone: to name the differing columns, or to put the target right. Their ids are
broadcast as bits, so rows that only pass through are not shuffled. Copies of a row
count once on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import row_digest
from sluice.operators.cleaning import clean_houses
from sluice.operators.conform import fits_target, to_target_types
from sluice.operators.enrich import add_owner_name
from sluice.operators.id_sets import pick_ids
from sluice.operators.selection import ENRICH_HOUSES_SQL
from sluice.schemas import TARGET_COLUMNS

CHANGED, MISSING, REPEATED, COPIED = "changed", "missing", "repeated", "copied"

_EXPECTED_CTE = f"""
WITH expected AS (
  SELECT DISTINCT id, area, CAST(number_of_bedroom AS FLOAT) AS number_of_bedroom,
         CAST(number_of_bathroom AS FLOAT) AS number_of_bathroom, year, plot_size, floor, is_plot_owned,
         parking_lot_owned, is_single_unit, CAST(house_price AS INTEGER) AS house_price, person_id,
         coalesce(owner_full_name, '') AS owner_full_name, date_trunc('second', time_stamp) AS time_stamp
  FROM ({ENRICH_HOUSES_SQL}) WHERE house_price BETWEEN -2147483648 AND 2147483647
), stored AS (SELECT DISTINCT * FROM loaded_houses)
"""

# The target after a refresh: source rows where there are any, stored rows elsewhere.
REFRESHED_TARGET_SQL = _EXPECTED_CTE + """
SELECT * FROM expected UNION ALL SELECT * FROM stored WHERE id NOT IN (SELECT id FROM expected)
"""

# Loaded ids whose stored values differ from the source's, with the names of the differing columns.
TARGET_DRIFT_SQL = (
    _EXPECTED_CTE
    + "SELECT * FROM (SELECT s.id, list_filter(["
    + ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in TARGET_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS differing FROM stored s JOIN expected e ON s.id = e.id) WHERE len(differing) > 0"
)


def expected_rows(houses: DataFrame, names: DataFrame, names_bytes: int | None = None) -> DataFrame:
    """The rows the target should hold: complete houses that fit it, with owner names, in its types. Copies stay."""
    fitting = clean_houses(houses).where(fits_target())
    return to_target_types(add_owner_name(fitting, names, names_bytes=names_bytes))


def _digests(rows: DataFrame, stored: bool) -> DataFrame:
    digest = row_digest([c for c in TARGET_COLUMNS if c != "id"])
    return rows.select("id", F.lit(stored).alias("stored"), digest["a"].alias("a"), digest["b"].alias("b"))


def differing_ids(target: DataFrame, expected: DataFrame) -> DataFrame:
    """``id`` and ``state`` of the ids the target doesn't hold as it should.

    ``changed``: the stored values differ; ``missing``: not stored; ``repeated``: not
    stored, and expected in several copies; ``copied``: right, but stored more than
    once. An id that only the target has counts as right.
    Rows that share an id are taken for copies; where they are not, the id is changed.
    """
    both = _digests(target, True).unionByName(_digests(expected, False))
    per_id = both.groupBy("id").agg(
        F.count_if("stored").alias("stored"),
        F.count_if(~F.col("stored")).alias("expected"),
        ((F.min("a") != F.max("a")) | (F.min("b") != F.max("b"))).alias("differ"),
    )
    state = (
        F.when(F.col("stored") == 0, F.when(F.col("expected") > 1, REPEATED).otherwise(MISSING))
        .when((F.col("expected") > 0) & F.col("differ"), CHANGED)
        .when(F.col("stored") > 1, COPIED)
    )
    return per_id.select("id", state.alias("state")).where("state IS NOT NULL")


def _of(rows: DataFrame, differing: DataFrame, count: int, how: str, *states: str) -> DataFrame:
    ids = differing.where(F.col("state").isin(*states)).select("id")
    return pick_ids(rows, ids, count, how)


def name_differences(target: DataFrame, expected: DataFrame, differing: DataFrame, count: int) -> DataFrame:
    """Per changed id of ``differing`` (``count`` rows, stored): the names of the columns that differ, in table order."""
    stored = _of(target, differing, count, "left_semi", CHANGED).dropDuplicates(["id"])
    wanted = _of(expected, differing, count, "left_semi", CHANGED).dropDuplicates(["id"])

    def named(column: str) -> Column:
        return F.when(~F.col(f"s.{column}").eqNullSafe(F.col(f"e.{column}")), F.lit(column))

    differences = F.array_compact(F.array(*(named(c) for c in TARGET_COLUMNS if c != "id")))
    return stored.alias("s").join(wanted.alias("e"), "id").select("id", differences.alias("differing")).where(F.size("differing") > 0)


def refreshed_rows(target: DataFrame, expected: DataFrame, differing: DataFrame, count: int) -> DataFrame:
    """The whole target put right, one row per id: rows that are right pass through, only the others are replaced."""
    kept = _of(target, differing, count, "left_anti", CHANGED, COPIED)
    single = _of(target, differing, count, "left_semi", COPIED).dropDuplicates(["id"])
    added = _of(expected, differing, count, "left_semi", MISSING)
    replaced = _of(expected, differing, count, "left_semi", CHANGED, REPEATED).dropDuplicates(["id"])
    return kept.unionByName(single).unionByName(added).unionByName(replaced).select(*TARGET_COLUMNS)
