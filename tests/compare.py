"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table exports."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6, ordered: bool = False):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> int:
    """Same columns and the same rows (as a multiset unless ``ordered``); doubles
    compare within 1e-9 relative, so engines may differ in the last bits."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits, ordered), normalise(d_rows, digits, ordered)
    if a == b:
        return len(a)
    # Rounded values can straddle a rounding boundary; pair rows on coarser keys instead.
    coarse = max(digits - 3, 0)
    a = normalise(s_rows, 15, ordered) if ordered else sorted(
        normalise(s_rows, 15), key=lambda r: repr(normalise([r], coarse)))
    b = normalise(d_rows, 15, ordered) if ordered else sorted(
        normalise(d_rows, 15), key=lambda r: repr(normalise([r], coarse)))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences {bad[:3]}")
    return len(a)
