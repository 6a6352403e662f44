"""Plain pandas versions of the jobs, written for clarity over speed, to test against."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from streamlake.functions.names import canonicalize

DAY_US = 24 * 3600 * 1_000_000


def to_pandas(df) -> pd.DataFrame:
    """Spark DataFrame → pandas with timestamps as integer microseconds and dates as text."""
    table = df.toArrow()
    cols = {}
    for name in table.column_names:
        col = table.column(name)
        if pa.types.is_timestamp(col.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(col.type):
            col = col.cast(pa.string())
        cols[name] = col.to_pandas(integer_object_nulls=True)
    return pd.DataFrame(cols)


def days_of(us: pd.Series) -> pd.Series:
    """UTC dates of integer-microsecond timestamps, as the same text Arrow gives dates."""
    days = [None if pd.isna(v) else int(v) // DAY_US for v in us]
    return pd.Series(pa.array(days, pa.int32()).cast(pa.date32()).cast(pa.string()).to_pylist(), index=us.index)


def canon(name):
    return None if name is None else canonicalize(name)


def event_order(recs: pd.DataFrame) -> pd.DataFrame:
    return recs.sort_values(["timestamp", "modified_at", "file_id", "line_no", "elem_no"], kind="mergesort")


def _cell(v):
    if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2**53 else float(f"{f:.9g}")
    return v


def as_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_cell(v) for v in row) for row in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
