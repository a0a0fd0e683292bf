"""The selection at the heart of an incremental load: complete, owner-enriched houses whose id is new.

The anti join runs before the enrichment join, so in the steady state, where
most candidates are already loaded, only the new rows are shuffled to meet the
persons dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.operators.cleaning import clean_houses
from sluice.operators.enrich import add_owner_name, owner_full_names
from sluice.operators.keys import new_records
from sluice.schemas import ENRICHED_COLUMNS

_CANDIDATES_SQL = """
WITH names AS (
  SELECT id, concat_ws(' ', f_name, l_name) AS full_name
  FROM (SELECT DISTINCT id, f_name, l_name FROM persons)
), candidates AS (
  SELECT id, area, number_of_bedroom, number_of_bathroom, year, plot_size, floor, is_plot_owned,
         parking_lot_owned, is_single_unit, owner_id AS person_id, house_price, time_stamp
  FROM houses
  WHERE id IS NOT NULL AND area IS NOT NULL AND number_of_bedroom IS NOT NULL
    AND number_of_bathroom IS NOT NULL AND year IS NOT NULL AND plot_size IS NOT NULL
    AND floor IS NOT NULL AND is_plot_owned IS NOT NULL AND parking_lot_owned IS NOT NULL
    AND is_single_unit IS NOT NULL AND owner_id IS NOT NULL AND house_price IS NOT NULL
    AND time_stamp IS NOT NULL AND NOT isnan(number_of_bedroom) AND NOT isnan(number_of_bathroom)
), enriched AS (
  SELECT c.*, n.full_name AS owner_full_name
  FROM candidates c LEFT JOIN names n ON c.person_id = n.id
)
"""

# Every clean house with its owner's full name (NULL without a persons row).
ENRICH_HOUSES_SQL = _CANDIDATES_SQL + "SELECT * FROM enriched"

# Common table expressions ending in ``new_houses``: the rows an incremental load appends.
NEW_HOUSES_CTE = (
    _CANDIDATES_SQL
    + ", new_houses AS (SELECT * FROM enriched e "
    "WHERE NOT EXISTS (SELECT 1 FROM loaded_houses t WHERE t.id = e.id))\n"
)

# The rows an incremental load appends: enriched candidates whose id the target lacks, copies kept.
NEW_HOUSES_SQL = NEW_HOUSES_CTE + "SELECT * FROM new_houses"

# The same rows with repeated deliveries collapsed.
DISTINCT_NEW_HOUSES_SQL = NEW_HOUSES_CTE + "SELECT DISTINCT * FROM new_houses"


def select_new_houses(
    houses: DataFrame, persons: DataFrame, target: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Complete houses whose id ``target`` lacks, with ``owner_full_name``; columns as the load emits them.

    With ``dedupe`` repeated deliveries of a row count once (they share an id),
    collapsed map-side before any shuffle.
    """
    new = new_records(clean_houses(houses), target)
    if dedupe:
        new = new.distinct()
    return add_owner_name(new, owner_full_names(persons)).select(*ENRICHED_COLUMNS)
