"""Row comparison helpers: multisets of normalised values, so engines and row orders may differ."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(value):
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.6g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        # Naive values are local wall-clock times of this process (as PySpark returns them).
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, con) -> None:
    result = con.execute(sql)
    want_columns = [d[0] for d in result.description]
    assert spark_df.columns == want_columns
    got, want = multiset(spark_df.collect()), multiset(result.fetchall())
    assert got == want, f"extra {list((got - want).items())[:3]} missing {list((want - got).items())[:3]}"
