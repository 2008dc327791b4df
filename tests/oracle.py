"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("weather_series", "element_codes", "digit_images", "mixture_points", "access_latencies", "traversal_timings")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, str) and isinstance(b, str) and (a + "T00:00:00" == b or b + "T00:00:00" == a):
        return True
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def compare(spark_frame: pd.DataFrame, sql_frame: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between two results: columns, row counts, then rows (sorted unless ``ordered``)."""
    problems = []
    if list(spark_frame.columns) != list(sql_frame.columns):
        problems.append(f"columns {list(spark_frame.columns)} != {list(sql_frame.columns)}")
        return problems
    a, b = rows_of(spark_frame), rows_of(sql_frame)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
        return problems
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            problems.append(f"row {x} != {y}")
            if len(problems) > 5:
                break
    return problems
