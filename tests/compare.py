"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pyarrow as pa

TABLES = ("stream_configs", "landed_files", "record_lines", "progress_log", "lifecycle_log")


def _normalize(table: pa.Table) -> pd.DataFrame:
    cols = {}
    for name in table.column_names:
        col = table.column(name)
        t = col.type
        if pa.types.is_timestamp(t):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(t):
            col = col.cast(pa.string())
        elif pa.types.is_decimal(t) or pa.types.is_integer(t):
            col = col.cast(pa.float64())
        elif pa.types.is_floating(t):
            col = col.cast(pa.float64())
        cols[name] = col.to_pandas()
    return pd.DataFrame(cols)


def _key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.9g}")
    return (1, str(value))


def rows_of(table: pa.Table, columns: list[str] | None = None) -> list[tuple]:
    df = _normalize(table)
    if columns is not None:
        df = df[columns]
    out = []
    for row in df.itertuples(index=False):
        out.append(tuple(_key(None if (v is pd.NA or v is pd.NaT) else v) for v in row))
    return sorted(out)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    return rows_of(df.toArrow(), columns or df.columns)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows_of(con.execute(sql).to_arrow_table(), columns)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
