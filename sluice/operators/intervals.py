"""Which ids fall into which ranges, without comparing every id with every range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Range lengths are rounded up to powers of 2 ** STEP.
STEP = 3


def ids_in_ranges(ids: DataFrame, ranges: DataFrame, key: str = "id", low: str = "low", high: str = "high") -> DataFrame:
    """Every pair of an id and a range that holds it (both ends included), with all columns of both sides.

    The number line is cut into cells about as long as a range, so each range lies
    in two cells at most and each id meets only the ranges of its own cell. Ranges of
    very different lengths use cells of different sizes; there are 21 sizes at most.
    Ranges may overlap. A range with a NULL end, or with its ends the wrong way round, is empty.
    """
    # Cells of 2 ** bits ids; the length can exceed 64 bits' range only for nonsensical ends.
    length = F.col(high).cast("double") - F.col(low).cast("double") + 1
    bits = F.least(F.lit(63), F.ceil(F.log2(length) / STEP) * STEP).cast("int")
    sized = ranges.where(F.col(low) <= F.col(high)).withColumn("_bits", bits)
    sizes = [row[0] for row in sized.select("_bits").distinct().collect()]
    cells = sized.withColumn("_cell", F.explode(F.array_distinct(F.array(F.call_function("shiftright", low, "_bits"), F.call_function("shiftright", high, "_bits")))))
    placed = ids.withColumn("_bits", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).withColumn("_cell", F.call_function("shiftright", key, "_bits"))
    return placed.join(cells, ["_bits", "_cell"]).where(F.col(key).between(F.col(low), F.col(high))).drop("_bits", "_cell")
