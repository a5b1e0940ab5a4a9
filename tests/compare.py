"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "water_readings relay_readings sensor_lines topic_records text_lines alarm_codes "
    "operator_notes documents"
).split()


def duck(data_dir: str):
    """DuckDB connection with a view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.generic):
        return v.item()
    return v


def _sort_key(row):
    return tuple(
        (x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return rows_of(pd.DataFrame(df.collect(), columns=df.columns))


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchdf())


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        assert _same(a, b), (i, a, b)
