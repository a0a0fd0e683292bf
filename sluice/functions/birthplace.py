"""Birthplace coordinates stored as JSON text ``{"lat": .., "long": ..}``.

Parsing keeps a key only when its value is a JSON number; NULL text, ``{}``,
truncated text, text that goes on after the object, quoted numbers and non-object values give NULL, separately for
each key. Key order, spacing and extra keys don't matter; names are
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON has no NaN or Infinity literals and no single quotes; refuse them instead of reading them.
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def parse_point(text: Column) -> Column:
    """Struct ``lat, long`` of doubles parsed from JSON text.

    The text is parsed as the only element of an array, so that text followed by
    anything else is not valid.
    """
    points = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<lat:double,long:double>>", _STRICT_JSON)
    return F.when(F.size(points) == 1, F.get(points, F.lit(0)))


def pack_point(lat: Column, lon: Column, places: int = 8) -> Column:
    """Canonical JSON text with keys ``lat`` then ``long``, rounded half away from zero."""
    return F.to_json(
        F.struct(F.round(lat, places).alias("lat"), F.round(lon, places).alias("long"))
    )
