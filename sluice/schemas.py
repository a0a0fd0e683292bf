"""Declared schemas of the tables a load touches.

The source tables are read with these schemas and a file that does not match
fails the job before any row is used; the target and audit tables are created
with them when absent.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def table(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` with the flat types above (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Source fact table: one row per house, as extracted from the row store.
HOUSES = table(
    "id bigint, area int, number_of_bedroom double, number_of_bathroom double, year string, "
    "plot_size int, floor int, is_plot_owned boolean, parking_lot_owned int, "
    "is_single_unit boolean, owner_id bigint, house_price bigint, time_stamp timestamp"
)

# Source dimension table: one row per person.
PERSONS = table(
    "id bigint, f_name string, l_name string, national_code string, place_of_birth string, "
    "birthday date, time_stamp timestamp"
)

# Warehouse target: cleaned, enriched houses in the warehouse's narrower types.
TARGET = table(
    "id bigint, area int, number_of_bedroom float, number_of_bathroom float, year string, "
    "plot_size int, floor int, is_plot_owned boolean, parking_lot_owned int, "
    "is_single_unit boolean, house_price int, person_id bigint, owner_full_name string, "
    "time_stamp timestamp"
)

# Audit history as stored by earlier runs (32-bit counts).
AUDIT_STORED = table(
    "timestamp timestamp, existing_rows_in_clickhouse int, new_rows_to_insert int, "
    "old_rows_in_clickhouse int, total_rows_in_postgres int"
)

# Audit rows as this library writes and reads them: counts widened to 64 bits.
AUDIT = table(
    "timestamp timestamp, existing_rows_in_clickhouse bigint, new_rows_to_insert bigint, "
    "old_rows_in_clickhouse bigint, total_rows_in_postgres bigint"
)

# The feed's own log: the id ranges each cycle inserted.
FEED_LOG = table(
    "cycle bigint, logged_at timestamp, first_person_id bigint, last_person_id bigint, "
    "first_house_id bigint, last_house_id bigint"
)

# A load's candidate rows: clean houses with the owner key renamed, plus the owner's name.
ENRICHED = table(
    "id bigint, area int, number_of_bedroom double, number_of_bathroom double, year string, "
    "plot_size int, floor int, is_plot_owned boolean, parking_lot_owned int, "
    "is_single_unit boolean, person_id bigint, house_price bigint, time_stamp timestamp, "
    "owner_full_name string"
)

HOUSES_COLUMNS = HOUSES.fieldNames()
PERSONS_COLUMNS = PERSONS.fieldNames()
TARGET_COLUMNS = TARGET.fieldNames()
ENRICHED_COLUMNS = ENRICHED.fieldNames()
AUDIT_COLUMNS = AUDIT.fieldNames()

# Houses rows set aside by cleaning, with the columns that made them incomplete.
HOUSES_QUARANTINE = T.StructType(HOUSES.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
