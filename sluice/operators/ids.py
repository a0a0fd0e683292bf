"""Consecutive serial numbers in a global order, computed in parallel.

A window ``row_number()`` without ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the sort key (plus a random
tie-breaker, so a large group of identical keys is split across tasks), sorted
within partitions and pinned with a reliable checkpoint. Each row's number is
then the count of rows in earlier partitions plus its position in its own
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import shared_folder

_SALT = "_tie"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(
    df: DataFrame, order_by: list[str], start: int = 0, out: str = "row_number", seed: int = 7
) -> DataFrame:
    """``df`` plus ``out``: ``start + 1, start + 2, ...`` in ascending ``order_by`` order.

    Rows equal in ``order_by`` get consecutive numbers in an arbitrary order.
    The numbering does not depend on how the input is split across machines.

    The input is pinned before the tie-breaker is drawn: a task that runs again
    after a lost executor then draws the same values for the same rows, so no row
    changes partition and gets lost or doubled.
    """
    shared_folder(df.sparkSession)  # the checkpoints below need the shared folder
    keys = [F.col(c) for c in order_by]
    ordered = (
        df.checkpoint(eager=True)
        .withColumn(_SALT, F.rand(seed))
        .repartitionByRange(*keys, F.col(_SALT))
        .sortWithinPartitions(*keys, F.col(_SALT))
    )
    pinned = ordered.checkpoint(eager=True)
    partitions = pinned.rdd.getNumPartitions()
    sizes = dict(
        pinned.groupBy(F.spark_partition_id().alias("p")).count().select("p", "count").collect()
    )
    offsets = [0, *accumulate(sizes.get(p, 0) for p in range(partitions))][:partitions] or [0]
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _POSITION_BITS)
    offset = F.element_at(F.array([F.lit(o).cast("long") for o in offsets]), part + 1)
    return pinned.withColumn(out, F.lit(start).cast("long") + offset + position + 1).drop(_SALT)
