"""Fitting a load's rows to the warehouse target's column order and narrower types.

Rows whose ``house_price`` does not fit a 32-bit integer cannot be stored and
are set aside with a reason instead of being cast to NULL or failing the load.
Floating-point counts narrow to 32 bits (nearest value, infinity stays
infinity), timestamps are cut to the whole second and a missing owner name
becomes ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import fits_int32, whole_second
from sluice.operators.selection import NEW_HOUSES_CTE
from sluice.schemas import TARGET

PRICE_OUT_OF_RANGE = "house_price out of range"

# New rows of the load, in the target's order and types, that the target can hold.
CONFORM_TO_TARGET_SQL = NEW_HOUSES_CTE + """
SELECT id, area, CAST(number_of_bedroom AS FLOAT) AS number_of_bedroom,
       CAST(number_of_bathroom AS FLOAT) AS number_of_bathroom, year, plot_size, floor,
       is_plot_owned, parking_lot_owned, is_single_unit, CAST(house_price AS INTEGER) AS house_price,
       person_id, coalesce(owner_full_name, '') AS owner_full_name,
       date_trunc('second', time_stamp) AS time_stamp
FROM new_houses
WHERE house_price BETWEEN -2147483648 AND 2147483647
"""


def fits_target() -> Column:
    """True when a row's values can be stored in the target's types."""
    return fits_int32(F.col("house_price"))


def to_target_types(rows: DataFrame, *kept: str) -> DataFrame:
    """Rows that fit, in the target's column order and types (by name, whatever order they carry), then columns ``kept`` as they are."""
    converted = {
        "number_of_bedroom": F.col("number_of_bedroom").cast("float"),
        "number_of_bathroom": F.col("number_of_bathroom").cast("float"),
        "house_price": F.col("house_price").cast("int"),
        "owner_full_name": F.coalesce(F.col("owner_full_name"), F.lit("")),
        "time_stamp": whole_second(F.col("time_stamp")),
    }
    return rows.select(
        [
            converted.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in TARGET.fields
        ]
        + [F.col(name) for name in kept]
    )


def conform_to_target(rows: DataFrame) -> DataFrame:
    """The rows the target can hold, converted to its types; copies stay copies."""
    return to_target_types(rows.where(fits_target()))


def misfits(rows: DataFrame) -> DataFrame:
    """The rows the target cannot hold, unchanged, with ``reason``."""
    return rows.where(~fits_target()).withColumn("reason", F.lit(PRICE_OUT_OF_RANGE))

# The whole target after one load: its rows plus the new rows that fit, in its types.
TARGET_AFTER_LOAD_SQL = CONFORM_TO_TARGET_SQL.replace(
    "\nSELECT id, area, CAST", "\nSELECT * FROM loaded_houses UNION ALL\nSELECT id, area, CAST", 1
)
