"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


# The trips table as it is stored, with the file that each row came from.
TRIPS_SCHEMA = (
    "pickup_datetime date, dropoff_datetime date, passenger_count bigint, trip_distance double, "
    "start_lon double, start_lat double, end_lon double, end_lat double, pulocationid bigint, "
    "dolocationid bigint, file_name string, start_date date"
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """``None`` when both multisets match, else a short description of the first difference."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        if len(ra) != len(re):
            return f"width {len(ra)} != {len(re)}"
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return f"{ra} != {re}"
            elif x != y:
                return f"{ra} != {re}"
    return None
